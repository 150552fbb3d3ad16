"""Near-duplicate documents by order MinHash.

A document is the sequence of its five-word shingles, repeats told apart by their
count so far. Each of several random orders picks a document's few smallest
shingles, and their hash in the order of the text is one key. Documents that share
much text in the same order are very likely to share a key; the same sentences in
another order are not.

Documents that share a key are first compared with the smallest of them, which settles
most keys. Where the others are still apart, every pair of them is linked, found in one
class already or ruled out, in blocks of bounded size. The text that has most in common
with the rest goes first, so edited copies meet their original early. A comparison
aligns the two shingle sequences inside the band that similar documents cannot leave,
and links them when the aligned shingles make up 0.8 of all their shingles.

Words are runs of letters and digits without regard to case. Documents with equal
words are one from the start. Shorter documents count as a single shingle. Texts
without any word are alike only if equal; null texts are never alike.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.components import connected_components
from farebox.llm.staging import Staging
from farebox.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ORDERS = 16               # keys of a document
SMALLEST = 4              # shingles that make up a key
BLOCK_SHINGLES = 1 << 18  # shingles of documents with one key that a task compares with each other
# At 0.8 a pair shares a key with probability 0.41, and one of 16 keys with 0.9998.

_ROW = "_near_documents_row"
_WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, size=ORDERS + SHINGLE_WORDS, dtype=np.uint64) * 2 + 1


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    inside = _WORD_BYTES[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(data) else np.zeros(0, int)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    coded = _mix(data[starts[0]:].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1))
    return _mix(np.add.reduceat(coded * inside[starts[0]:], starts - starts[0]))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles in order, each repeat with its own."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    joined = sum(words[k:len(words) - size + 1 + k] * _MULTIPLIERS[ORDERS + k] for k in range(size))
    order = np.argsort(joined, kind="stable")
    ranked = joined[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not first.all():
        runs = np.flatnonzero(first)
        repeat = np.arange(len(ranked)) - np.repeat(runs, np.diff(runs, append=len(ranked)))
        joined[order] += repeat.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return _mix(joined)


def order_keys(marks: np.ndarray) -> np.ndarray:
    """One key per random order: its smallest shingles, hashed in text order."""
    kept = min(SMALLEST, len(marks))
    keys = np.empty(ORDERS, np.uint64)
    for k in range(ORDERS):
        places = np.sort(np.argpartition(marks * _MULTIPLIERS[k], kept - 1)[:kept])
        keys[k] = (marks[places] * _MULTIPLIERS[ORDERS:][:kept]).sum()
    return _mix(keys + np.arange(ORDERS, dtype=np.uint64))


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles over all shingles of both; 0 when it cannot reach ``least``."""
    common, here, there = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    total = len(one) + len(other)
    if len(common) < least * (total - len(common)):
        return 0.0
    # Similar documents have no more shingles of their own than this, so matches stay near the diagonal.
    band = (1 - least) / least * min(len(one), len(other)) + 1
    near = np.abs(here - there) <= band
    places = there[near][np.argsort(here[near])]
    if (np.diff(places) > 0).all():
        aligned = len(places)
    else:
        tails: list[int] = []  # longest rising run of places, as every shingle is unique
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        aligned = len(tails)
    return aligned / (total - aligned)


def _sketches(batches):
    """Id, two halves of a fingerprint of the words, the keys and the number of shingles of each document."""
    for batch in batches:
        marks, keys, sizes = ([], []), [], []
        for doc_id, text in zip(*batch.columns):
            text = text.as_py()
            words = word_hashes(text or "")
            if len(words):
                places = np.arange(1, len(words) + 1, dtype=np.uint64)
                pair = [int(_mix(words + places * m).sum(dtype=np.uint64).view(np.int64)) for m in _MULTIPLIERS[:2]]
                own = shingles(words)
                keys.append(order_keys(own).view(np.int64))
                sizes.append(len(own))
            else:
                raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint64)
                places = np.arange(1, len(raw) + 1, dtype=np.uint64) << np.uint64(8)
                pair = [int(_mix(raw + places).sum(dtype=np.uint64).view(np.int64)), -2]
                if text is None:  # a fingerprint of its own
                    pair = [doc_id.as_py(), -1]
                keys.append(np.zeros(0, np.int64))
                sizes.append(0)
            marks[0].append(pair[0])
            marks[1].append(pair[1])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks[0], pa.int64()), pa.array(marks[1], pa.int64()),
                                          pa.array(keys, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
                                         names=["id", "mark_a", "mark_b", "keys", "size"])


def _linked(batches):
    """Pairs whose texts are similar enough."""
    for batch in batches:
        rows = [(a, b) for a, b, text_a, text_b in zip(*(c.to_pylist() for c in batch.columns))
                if aligned_similarity(shingles(word_hashes(text_a)), shingles(word_hashes(text_b))) >= SIMILARITY]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], names=["a", "b"])


def linked_texts(ids: np.ndarray, classes: np.ndarray, blocks: np.ndarray, marks: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that unite all similar documents, given their shingles and the classes known so far.

    With two blocks, only pairs across them are compared.
    """
    order = np.argsort([len(m) for m in marks], kind="stable")
    ids, blocks, marks = ids[order], blocks[order], [marks[i] for i in order]
    label = np.unique(classes[order], return_inverse=True)[1]
    across = len(np.unique(blocks)) > 1
    sizes = np.array([len(m) for m in marks])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, codes, counts = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    central = np.add.reduceat(counts[codes], starts[:-1]) / sizes
    own, waiting, links = np.zeros(len(counts), bool), np.ones(len(ids), bool), []
    for pivot in np.argsort(-central, kind="stable"):
        if (label == label[0]).all():
            break
        waiting[pivot] = False
        # Similar documents differ in length by no more than this.
        low = np.searchsorted(sizes, SIMILARITY * sizes[pivot] - 1)
        high = np.searchsorted(sizes, sizes[pivot] / SIMILARITY + 1, "right")
        open_ = waiting[low:high] & (label[low:high] != label[pivot])
        if across:
            open_ &= blocks[low:high] != blocks[pivot]
        if not open_.any():
            continue
        own[codes[starts[pivot]:starts[pivot + 1]]] = True
        common = np.add.reduceat(own[codes[starts[low]:starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
        own[codes[starts[pivot]:starts[pivot + 1]]] = False
        near = open_ & (common >= SIMILARITY * (sizes[low:high] + sizes[pivot] - common))
        for other in (np.flatnonzero(near) + low).tolist():
            if label[other] != label[pivot] and aligned_similarity(marks[pivot], marks[other]) >= SIMILARITY:
                label[label == label[other]] = label[pivot]
                links.append((int(ids[pivot]), int(ids[other])))
    return links


def _link_block(table: pa.Table) -> pa.Table:
    """Links between the documents of one block, or across two."""
    links = []
    if table["low"][0].as_py() == table["high"][0].as_py() or len(table["block"].unique()) > 1:
        marks = [shingles(word_hashes(text.as_py())) for text in table["text"]]
        links = linked_texts(*(table[c].to_numpy() for c in ("id", "component", "block")), marks)
    return pa.table({name: pa.array([link[k] for link in links], pa.int64()) for k, name in enumerate("ab")})


def _links_of_the_rest(buckets: DataFrame, pivots: DataFrame, components: DataFrame, texts: DataFrame, staging: Staging) -> DataFrame:
    """Links among the documents of a key that were so far compared only with its pivot."""
    members = staging.store(buckets.join(pivots.where("n > 2"), ["k", "key"]).where("id <> pivot")
                            .join(components.withColumnRenamed("node", "id"), "id", "left")
                            .select("k", "key", "id", "size", F.coalesce("component", "id").alias("component")))
    apart = (members.groupBy("k", "key").agg(F.min("component").alias("first"), F.max("component").alias("last"),
                                             F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                                             F.bit_xor(F.xxhash64("id")).alias("members"), F.count(F.lit(1)).alias("n"))
             .where("first < last")
             .groupBy("members", "n").agg(F.min(F.struct("k", "key", "blocks")).alias("one"))  # keys of the same documents
             .select("one.*"))
    dealt = (members.join(apart, ["k", "key"])
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("k", "key", "id", "component", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    return staging.store(dealt.join(texts, "id").groupBy("k", "key", "low", "high").applyInArrow(_link_block, "a long, b long"))


def document_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id`` (the smallest id of its near-duplicates) for every row with an id."""
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    if not _repeats(rows, "id"):
        return _classes(rows).withColumnRenamed("id", id_col)
    numbered = _numbered(rows, "id")
    ids = numbered.select(F.col(_ROW).alias("row"), F.col("id").alias(id_col))
    classes = _classes(numbered.select(F.col(_ROW).alias("id"), "text")).withColumnRenamed("id", "row")
    firsts = ids.select(F.col("row").alias("class_row"), F.col(id_col).alias("first"))
    return (classes.withColumnRenamed("class_id", "class_row").join(ids, "row").join(firsts, "class_row")
            .select(id_col, F.col("first").alias("class_id")))


def _numbered(rows: DataFrame, id_col: str) -> DataFrame:
    """A stored copy of ``rows`` in which each has a number of its own, rising with the id."""
    return Staging(rows.sparkSession, "numbered-documents").store(rows.orderBy(id_col).withColumn(_ROW, F.monotonically_increasing_id()))


def _classes(rows: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` of documents with unique ids."""
    staging = Staging(rows.sparkSession, "near-documents")
    sketches = staging.store(rows.mapInArrow(_sketches, "id long, mark_a long, mark_b long, keys array<long>, size long"))
    # Documents with equal words count as the one with the smallest id.
    same = sketches.groupBy("mark_a", "mark_b").agg(F.min(F.struct("id", "keys", "size")).alias("first"))
    same = staging.store(same.select("mark_a", "mark_b", "first.*"))
    buckets = staging.store(same.select("id", "size", F.posexplode("keys").alias("k", "key")))

    pivots = staging.store(buckets.groupBy("k", "key").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    pairs = buckets.join(pivots, ["k", "key"]).where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = staging.store(pairs.join(rows.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
                          .join(rows.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
                          .select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long"))
    components = connected_components(links, staging)
    rest = _links_of_the_rest(buckets, pivots, components, rows, staging)
    if not rest.isEmpty():
        components = connected_components(links.union(rest), staging)
    first = same.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "mark_a", "mark_b", F.coalesce("component", "id").alias("class_id"))
    return sketches.join(first, ["mark_a", "mark_b"]).select("id", "class_id")


def _repeats(rows: DataFrame, id_col: str) -> bool:
    """Whether any id stands on more than one row."""
    return not rows.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty()


def distinct_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id. Rows without an id stay.

    Different texts that share an id are documents of their own; repeated rows count once.
    """
    if not _repeats(documents, id_col):
        classes = document_classes(documents, id_col, text_col)
        return documents.join(classes.where(F.col(id_col) != F.col("class_id")).select(id_col), id_col, "left_anti")
    numbered = _numbered(documents.where(F.col(id_col).isNotNull()), id_col)
    classes = _classes(numbered.select(F.col(_ROW).alias("id"), F.col(text_col).alias("text")))
    copies = classes.where("id <> class_id").select(F.col("id").alias(_ROW))
    kept = numbered.join(copies, _ROW, "left_anti").drop(_ROW).dropDuplicates([id_col, text_col])  # null texts are never alike
    return kept.unionByName(documents.where(F.col(id_col).isNull()))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of every document, and whether it is the one to keep."""
    classes = document_classes(read_table(spark, root, "documents").select("doc_id", "text"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
