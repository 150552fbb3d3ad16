"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a string of random hash bits, the sides of random
planes that it lies on. The planes go through the mean of the vectors of its label,
because vectors that share a direction would lie on the same side of most others.
Sorted by these bits, vectors with a small angle between them tend to stand close
together, and each is compared with a fixed number of neighbours. Passes with other
planes repeat this. A label gets as many as its size and the spread around its mean
ask for, so that a pair right at the limit is missed about once in a thousand times.

Equal vectors are one row with a weight until the end. Each task unites the pairs that
it has verified and passes on no more than one link per vector, however dense a group
is. Links are counted at the end, inside the components that the links form, in blocks
of bounded size.

Only vectors with the same label are compared. Vectors without label, null or zero
vectors, and those with null or non-finite components link with nothing. Vectors of
different length never link. Rows that share an id count as one vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.components import connected_components
from farebox.llm.staging import Staging
from farebox.llm.vectors import matrix, one_row_per_vector, unit, usable
from farebox.sources.tables import read_table

COSINE = 0.93
NEIGHBOURS = 64
MISSED = 0.001
KEY_BITS = 48
LEAST_COSINE = 0.5        # around the mean; in a label that is denser yet, most vectors link and chains unite them
BLOCK = 1024              # vectors of one component that a task compares with each other


def passes_needed(vectors: int, cosine: float, spread: float = 1.0, neighbours: int = NEIGHBOURS, missed: float = MISSED) -> int:
    """Passes after which a pair at the limit has met in a window, but for ``missed`` cases.

    ``spread`` is the mean squared distance of the unit vectors from their mean. Seen from
    there, the same distance between two vectors is a larger angle.
    """
    seen = max(LEAST_COSINE, 1 - (1 - cosine) / max(spread, 1e-9))
    depth = max(0.0, math.log2(max(1, vectors) / neighbours))  # leading bits that neighbours share
    meets = (1 - math.acos(seen) / math.pi) ** (depth + 1)
    return max(2, math.ceil(math.log(missed) / math.log(1 - meets)))


def _label_sums(batches):
    """Number and sum of the unit vectors of each label in this task."""
    sums: dict[int, list] = {}
    for batch in batches:
        if batch.num_rows:
            groups = batch.column(0).to_numpy()
            order = np.argsort(groups, kind="stable")
            names, starts, counts = np.unique(groups[order], return_index=True, return_counts=True)
            totals = np.add.reduceat(unit(matrix(batch.column(1)))[order], starts)
            for group, n, total in zip(names.tolist(), counts.tolist(), totals):
                held = sums.setdefault(group, [0, 0.0])
                held[0], held[1] = held[0] + n, held[1] + total
    yield pa.RecordBatch.from_arrays([
        pa.array(list(sums), pa.int64()), pa.array([n for n, _ in sums.values()], pa.int64()),
        pa.array([total.tolist() for _, total in sums.values()], pa.list_(pa.float64()))], names=["grp", "n", "total"])


def _centre(cosine: float):
    """The mean of a label's unit vectors and its number of passes, from the sums of all tasks."""
    def run(table: pa.Table) -> pa.Table:
        n = sum(table["n"].to_pylist())
        mean = matrix(table["total"]).sum(0) / n
        passes = passes_needed(n, cosine, 1 - float(mean @ mean))
        return pa.table({"grp": table["grp"][:1], "centre": pa.array([mean.tolist()]), "passes": pa.array([passes], pa.int32())})
    return run


def _keyed(batches):
    """Every vector once per pass of its label, with its hash bits as a number."""
    weights = 1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, passes = unit(matrix(batch.column(2))) - matrix(batch.column(3)), batch.column(4).to_numpy()
        for turn in range(passes.max()):
            due = np.flatnonzero(passes > turn)
            planes = np.random.default_rng(turn).standard_normal((rows.shape[1], KEY_BITS))
            keys = (rows[due] @ planes > 0) @ weights
            columns = [column.take(pa.array(due)) for column in batch.columns[:3]]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(due), turn, np.int32)), pa.array(keys), *columns],
                                             names=["pass", "key", "id", "grp", "vector"])


def _window_links(cosine: float, neighbours: int):
    """Links that unite the verified pairs within each sorted partition."""
    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(), unit(matrix(batch.column(3))))
            if held is not None and held[3].shape[1] == rows[3].shape[1]:
                rows = tuple(np.concatenate(pair) for pair in zip(held, rows))
            held = tuple(column[-neighbours:] for column in rows)
            turn, group, ids, x = rows
            root = np.arange(len(ids))
            for step in range(1, min(neighbours, len(ids) - 1) + 1):
                same = (turn[step:] == turn[:-step]) & (group[step:] == group[:-step]) & (root[step:] != root[:-step])
                later = np.flatnonzero(same) + step
                later = later[np.einsum("ij,ij->i", x[later], x[later - step]) >= cosine]
                for row in later.tolist():
                    a, b = row, row - step
                    while root[a] != a:
                        a = root[a]
                    while root[b] != b:
                        b = root[b]
                    root[max(a, b)] = min(a, b)
                while (root[root] != root).any():
                    root = root[root]
            linked = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])
    return run


def _count_links(cosine: float):
    """Links between the vectors of one cell; a cell of two blocks counts those across."""
    def run(table: pa.Table) -> pa.Table:
        x = unit(matrix(table["vector"]))
        component, block, copies = (table[c].to_numpy() for c in ("component", "block", "copies"))
        linked = (x @ x.T >= cosine) & (component[:, None] == component[None, :])
        across = table["low"][0].as_py() != table["high"][0].as_py()
        if across:
            linked &= block[:, None] != block[None, :]
        else:
            np.fill_diagonal(linked, True)
        return pa.table({"id": table["id"], "n": pa.array(linked @ copies - (not across), pa.int64())})
    return run


def link_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """``n_links`` and ``component_id`` (its smallest id) for every id that is linked at all."""
    staging = Staging(df.sparkSession, "near-vectors")
    rows = one_row_per_vector(df, id_col, vector_col, label_col).where(usable(vector_col) & F.col(label_col).isNotNull())
    # Labels and lengths as one number: both must agree. Two hashes stand for a vector.
    vector = F.col(vector_col).cast("array<double>")
    rows = staging.store(rows.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(label_col), F.size(vector_col)).alias("grp"),
                                     vector.alias("vector"), F.size(vector_col).alias("width"),
                                     F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)).alias("same")))
    copies = rows.groupBy("grp", "same", "width").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "vector")).alias("first"))
    different = staging.store(copies.select("first.*", "grp", "same", "width", "copies"))
    widths = [r["width"] for r in different.select("width").distinct().collect()]  # one per embedding model
    links = None
    for width in widths or [0]:
        own = different.where(F.col("width") == width).select("id", "grp", "vector")
        centres = (own.select("grp", "vector").mapInArrow(_label_sums, "grp long, n long, total array<double>")
                   .groupBy("grp").applyInArrow(_centre(cosine), "grp long, centre array<double>, passes int"))
        keyed = (own.join(staging.store(centres), "grp").select("id", "grp", "vector", "centre", "passes")
                 .mapInArrow(_keyed, "pass int, key long, id long, grp long, vector array<double>"))
        order = ["pass", "grp", "key", "id"]
        found = (keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("pass", "grp", "id", "vector")
                 .mapInArrow(_window_links(cosine, NEIGHBOURS), "a long, b long"))
        links = found if links is None else links.union(found)
    components = connected_components(links, staging).withColumnRenamed("node", "id")
    sizes = components.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    small = components.count() // BLOCK + 1  # cells that components of one block share
    members = (components.join(sizes, "component").join(different, "id")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "component", "block", "vector", "width", "copies", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"),
                       F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(small)))
                       .otherwise(F.col("component")).alias("cell"), (F.col("blocks") == 1).alias("shared")))
    counted = (members.groupBy("shared", "cell", "low", "high", "width").applyInArrow(_count_links(cosine), "id long, n long")
               .groupBy("id").agg(F.sum("n").alias("n_links")))
    found = (different.join(counted.join(components, "id"), "id", "left")
             .select("id", "grp", "same", "copies", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")).where(F.col("n_links") > 0))
    found = staging.store(found)
    # Copies of a vector share its answer.
    repeated = rows.select("id", "grp", "same").join(found.where(F.col("copies") > 1).drop("id"), ["grp", "same"])
    answer = ["id", "n_links", "component_id"]
    return found.where(F.col("copies") == 1).select(*answer).union(repeated.select(*answer)).withColumnRenamed("id", id_col)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    embeddings = read_table(spark, root, "embeddings")
    linked = link_vectors(embeddings)
    component = F.coalesce("component_id", "vec_id")
    return embeddings.select("vec_id").distinct().join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
