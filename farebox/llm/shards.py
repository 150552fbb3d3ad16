"""Contiguous shards of equal byte size from global prefix sums.

Rows are put in one global order by the hash of their text, so equal texts stand
together and sources mix. Each range partition sums the sizes of its own rows;
the partitions' totals, one small row each, turn these into offsets in the whole
order. Cutting the order at equal byte targets gives the shards.

Rows with equal texts go to one shard together while all of them take no more
bytes than the largest single row; a larger group is divided like other rows. So
no shard's size is further from the others' than the largest row's size. Null and
empty texts hold no bytes of text and count as one byte for the row itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.llm.staging import Staging
from farebox.sources.tables import read_table


def _running(batches):
    """Bytes and rows of the partition before each row."""
    size_before, rows_before = 0, 0
    for batch in batches:
        sizes = batch.column(batch.schema.get_field_index("size")).to_numpy(zero_copy_only=False)
        ends = size_before + np.cumsum(sizes)
        columns = [*batch.columns, pa.array(ends - sizes), pa.array(np.arange(rows_before, rows_before + len(sizes)))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "byte_start", "row_start"])
        if len(sizes):
            size_before, rows_before = int(ends[-1]), rows_before + len(sizes)


def balanced_shards(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its id, ``size``, ``text_crc32``, ``shard`` and gapless ``slot``."""
    staging = Staging(df.sparkSession, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                     F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    order = ["text_hash", "text_crc32", id_col]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    # Written once: the range bounds come from a sample, so a second evaluation might cut elsewhere.
    ranged = staging.store(ranged.mapInArrow(_running, f"{id_col} {df.schema[id_col].dataType.simpleString()}, "
                                                       "size long, text_crc32 long, text_hash long, part int, "
                                                       "byte_start long, row_start long"))
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"),
                                        F.max("size").alias("largest"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(whole).alias("all_bytes"), F.max("largest").over(whole).alias("largest"))
    placed = (ranged.join(F.broadcast(offsets), "part")  # one row per partition
              .withColumn("byte_start", F.col("byte_start") + F.col("bytes_before"))
              .withColumn("row_start", F.col("row_start") + F.col("rows_before")))
    groups = (placed.groupBy("text_hash", "text_crc32")
              .agg(F.min("byte_start").alias("group_start"), F.sum("size").alias("group_size"),
                   F.max("largest").alias("largest"), F.count(F.lit(1)).alias("n"))
              .where((F.col("n") > 1) & (F.col("group_size") <= F.col("largest")))
              .select("text_hash", "text_crc32", "group_start", "group_size"))
    middle = (F.coalesce("group_start", "byte_start") * 2 + F.coalesce("group_size", "size"))
    sharded = placed.join(groups, ["text_hash", "text_crc32"], "left").withColumn(
        "shard", F.least(F.floor(middle / 2 * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
    sharded = staging.store(sharded.select(id_col, "size", "text_crc32", "shard", "row_start"))
    firsts = sharded.groupBy("shard").agg(F.min("row_start").alias("first"))
    return (sharded.join(F.broadcast(firsts), "shard")  # one row per shard
            .select(id_col, "size", "text_crc32", "shard", (F.col("row_start") - F.col("first")).alias("slot")))


def sharded_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Put all documents into shards of nearly equal bytes."""
    placed = balanced_shards(read_table(spark, root, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
