"""Gap-free 0-based ordinals within groups, without one task per group.

A window ``row_number() OVER (PARTITION BY file ORDER BY line_no)`` sends a whole
group to one task; a file holding a third of all rows would stall the job. This
operator numbers rows the way a distributed ``zipWithIndex`` does:

1. range-partition on ``(group, order)`` so a large group spreads over many
   tasks, each holding a contiguous, sorted slice;
2. tag rows with their partition and a per-partition position
   (``monotonically_increasing_id``) and checkpoint, which fixes both;
3. count rows per ``(partition, group)`` - a table of at most
   partitions + groups rows - and turn the counts into starting offsets with a
   running sum;
4. join the offsets back: ordinal = offset + position within the slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from farebox.operators.joins import bounded_broadcast
from farebox.session import checkpoint_root


def dense_ordinal(df: DataFrame, group_col: str, order_cols: list[str], out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... within each ``group_col`` in ``order_cols`` order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [group_col, *order_cols]
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_pos", F.monotonically_increasing_id())
                    .checkpoint(eager=True))
    slices = tagged.groupBy("_pid", group_col).agg(F.min("_pos").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = bounded_broadcast(offsets.select(F.col("_pid").alias("_opid"), F.col(group_col).alias("_g"),
                                                "_first", "_before"))
    joined = tagged.join(offsets, (F.col("_pid") == F.col("_opid")) &
                         F.col(group_col).eqNullSafe(F.col("_g")))
    ordinal = (F.col("_pos") - F.col("_first") + F.col("_before")).cast("long")
    return joined.select(*df.columns, ordinal.alias(out_col))
