"""Nearest neighbours by cosine with an adaptive dimension scan.

Vectors are dealt into lists around centres fitted on a sample, and a query looks
only into the lists nearest to it. How many it needs is measured on the sample:
enough to hold nearly all true neighbours.

Inside a list, vectors are rotated at random, so that any few columns estimate the
whole distance. Columns are added block by block. After each block a test drops the
candidates whose partial distance shows, at a chosen certainty, that they are
further away than the neighbours found so far; the rest get their exact cosine.

Large lists, and lists that many queries look into, are split into cells of bounded
size. Null or zero vectors, and those with null or non-finite components, take no
part. Vectors of different lengths are searched apart, each length with an index of
its own. A query that finds too few vectors in its lists looks into all of them. Rows
that share an id count as one vector. Ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.staging import Staging
from farebox.llm.vectors import matrix, one_row_per_vector, unit, usable
from farebox.operators.topk import top_per_group
from farebox.sources.tables import read_table

SAMPLE_ROWS = 10_000      # vectors that centres and probes are fitted on
MOST_LISTS = 256
COVERED = 0.985           # share of true neighbours that probed lists must hold
COLUMNS = 16              # per block
CERTAINTY = 2.1           # standard errors of a partial distance before a candidate is dropped
MANY_LEFT = 1 / 16        # share of pairs from which whole blocks are multiplied
TIE = 1e-8                # more than the rounding with which cosines are compared
CELL_VECTORS, CELL_QUERIES = 4096, 1024
NEAREST = 5


@dataclass
class VectorIndex:
    centres: np.ndarray
    probes: int
    rotation: np.ndarray

    def lists(self, rows: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists nearest to each row."""
        nearness = rows @ self.centres.T
        if n >= nearness.shape[1]:
            return np.broadcast_to(np.arange(nearness.shape[1]), nearness.shape)
        return np.argpartition(-nearness, n - 1, axis=1)[:, :n]


def fit_index(sample: np.ndarray, total: int, neighbours: int = NEAREST) -> VectorIndex:
    """Centres by k-means on unit vectors, and the probes that cover true neighbours."""
    random = np.random.default_rng(11)
    width = sample.shape[1]
    lists = int(max(1, min(MOST_LISTS, total ** 0.5, len(sample) / 8)))
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    home = np.argmax(sample @ centres.T, axis=1)
    asked = random.choice(len(sample), min(400, len(sample)), replace=False)
    near = sample[asked] @ sample.T
    near[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-near, axis=1)[:, :min(neighbours, len(sample) - 1)]
    place = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)
    ranks = np.take_along_axis(place, home[true], axis=1)
    probes = int(np.quantile(ranks, COVERED)) + 1 if ranks.size else lists
    return VectorIndex(centres, min(lists, probes), np.linalg.qr(random.standard_normal((width, width)))[0])


def _squared_distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (queries ** 2).sum(1)[:, None] + (rows ** 2).sum(1)[None, :] - 2 * queries @ rows.T


def _allowed(limit: np.ndarray, columns: int, width: int) -> np.ndarray:
    """Each query's largest squared distance over so many columns with which a candidate stays."""
    factor = 1.0 + 1e-9 if columns == width else columns / width * (1 + CERTAINTY / columns ** 0.5) ** 2
    return limit * factor + 1e-12


def adaptive_scan(queries: np.ndarray, rows: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates (query, row, cosine) that may be among the ``keep`` nearest of each query.

    Both inputs are rotated unit vectors, so a squared distance is 2 - 2 * cosine. While many
    pairs are left, a block of columns is added for all pairs at once, as one matrix product
    costs less than picking the pairs out.
    """
    width = rows.shape[1]
    first = min(len(rows), 8 * keep)
    known = queries @ rows[:first].T
    kth = np.partition(known, first - min(keep, first), axis=1)[:, first - min(keep, first)]
    found = []
    for start in range(first, len(rows), 1024):
        part = rows[start:start + 1024]
        limit = np.maximum(1e-12, 2 - 2 * kth)
        columns = min(COLUMNS, width)
        partial = _squared_distances(queries[:, :columns], part[:, :columns])
        near = partial <= (limit * columns / width * (1 + CERTAINTY / columns ** 0.5) ** 2)[:, None]
        while columns < width and near.mean() > MANY_LEFT:
            stop = min(width, columns + COLUMNS)
            partial += _squared_distances(queries[:, columns:stop], part[:, columns:stop])
            columns = stop
            near &= partial <= _allowed(limit, columns, width)[:, None]
        q, r = np.nonzero(near)
        distance = partial[q, r]
        while columns < width:
            stop = min(width, columns + COLUMNS)
            distance = distance + ((queries[q, columns:stop] - part[r, columns:stop]) ** 2).sum(1)
            columns = stop
            alive = distance <= _allowed(limit, columns, width)[q]
            q, r, distance = q[alive], r[alive], distance[alive]
        found.append((q, r + start, 1 - distance / 2))
        if len(q):  # tighten the limits with what this part has brought
            order = np.lexsort((distance, q))
            ranks = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            best = order[ranks == keep - 1]
            kth[q[best]] = np.maximum(kth[q[best]], 1 - distance[best] / 2)
    # At least ``keep`` candidates reach the final limit, so those below it need no sorting. Ties stay.
    q, r = np.nonzero(known >= kth[:, None] - TIE)
    found.append((q, r, known[q, r]))
    q, r, near = (np.concatenate(column) for column in zip(*found))
    reach = near >= kth[q] - TIE
    return q[reach], r[reach], near[reach]


def _search_cell(index: VectorIndex, neighbours: int):
    """The nearest vectors of one cell for each of its queries, with exact cosines."""
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return schema.empty_table()
        ids, asked = vectors["id"].to_numpy(), queries["id"].to_numpy()
        x, y = unit(matrix(vectors["vector"])), unit(matrix(queries["vector"]))
        q, r, near = adaptive_scan(y @ index.rotation, x @ index.rotation, neighbours + 1)  # the query may be there too
        other = ids[r] != asked[q]
        q, r, near = q[other], r[other], near[other]
        order = np.lexsort((ids[r], -np.round(near, 9), q))
        q, r = q[order], r[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < neighbours
        q, r = q[best], r[best]
        return pa.table([asked[q], ids[r], np.einsum("ij,ij->i", y[q], x[r])], schema=schema)
    return run


def nearest_vectors(df: DataFrame, queries: DataFrame, neighbours: int = NEAREST, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id_col`` and ``score`` of each query's nearest other vectors."""
    staging = Staging(df.sparkSession, "vector-search")

    def prepared(table: DataFrame) -> DataFrame:
        return (one_row_per_vector(table, id_col, vector_col).where(usable(vector_col))
                .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))

    rows, asked = staging.store(prepared(df)), staging.store(prepared(queries))
    totals = rows.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()  # a row per kind of embedding
    found = [_nearest_of_one_length(*(t.where(F.size("vector") == width) for t in (rows, asked)), width, total, neighbours, staging)
             for width, total in totals]
    empty = df.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    return reduce(DataFrame.unionByName, found or [empty]).withColumnRenamed("id", id_col)


def _nearest_of_one_length(rows: DataFrame, asked: DataFrame, width: int, total: int, neighbours: int, staging: Staging) -> DataFrame:
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE_ROWS / total)))
    sample = np.array([r["vector"] for r in drawn.orderBy("id").collect()]).reshape(-1, width)
    if not len(sample):
        sample = np.array([r["vector"] for r in rows.orderBy("id").limit(1).collect()])
    index = fit_index(unit(sample), total, neighbours)

    def listed(n: int):
        def run(batches):
            for batch in batches:
                lists = index.lists(unit(matrix(batch.column(1))), n) if batch.num_rows else np.zeros((0, n), int)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32()))],
                                                 names=["id", "vector", "lists"])
        return run

    def cells(table: DataFrame, size: int, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    kind = "id long, vector array<double>, lists array<int>"
    placed = staging.store(rows.mapInArrow(listed(1), kind).select("id", "vector", F.col("lists")[0].alias("list")))

    def search(some: DataFrame, probes: int) -> DataFrame:
        probed = staging.store(some.mapInArrow(listed(probes), kind)).select("id", "vector", F.explode("lists").alias("list"))
        splits = F.broadcast(cells(placed, CELL_VECTORS, "v_cells").join(cells(probed, CELL_QUERIES, "q_cells"), "list"))  # one row per list
        own_v, own_q = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("v_cells", "q_cells"))
        every_v, every_q = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("v_cells", "q_cells"))
        left = placed.join(splits, "list").select("id", "vector", "list", own_v.alias("v"), every_q.alias("q"))
        right = probed.join(splits, "list").select("id", "vector", "list", own_q.alias("q"), every_v.alias("v"))
        found = (left.groupBy("list", "v", "q").cogroup(right.groupBy("list", "v", "q"))
                 .applyInArrow(_search_cell(index, neighbours), "query_id long, id long, score double"))
        best = top_per_group(found, ["query_id"], [F.col("score").desc(), F.col("id")], neighbours, "rank")
        return staging.store(best.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score"))

    best = search(asked, index.probes)
    if index.probes == len(index.centres):
        return best
    full = best.where(F.col("rank") == min(neighbours, total - 1)).select("query_id")
    short = asked.join(full, F.col("id") == F.col("query_id"), "left_anti")
    return best if short.isEmpty() else best.join(full, "query_id", "left_semi").unionByName(search(short, len(index.centres)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
