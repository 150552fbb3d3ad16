"""Merging the small files that repeated loads leave in a day-partitioned table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.functions.time_parts import month_list
from farebox.operators.joins import bounded_broadcast
from farebox.plans.loads import load_month, new_target
from farebox.session import run_folder
from farebox.sinks.tables import read_back, replace_partitions, replace_table

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024


def stored_files(table: DataFrame, partition: str) -> DataFrame:
    """Rows, data files and their bytes in each partition; reads no data column."""
    files = table.groupBy(partition, F.col("_metadata.file_path"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("n"))
    return files.groupBy(partition).agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _content(table: DataFrame, partition: str) -> DataFrame:
    """One row per partition that changes when any of its rows does, whatever their order."""
    row = F.xxhash64(*table.columns).cast("decimal(38,0)")
    return table.groupBy(partition).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest"),
                                        F.sum(F.hash(*table.columns).cast("long")).alias("second"))


def _same_content(one: DataFrame, other: DataFrame, partition: str) -> bool:
    a, b = _content(one, partition), _content(other, partition)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def writing_tasks(partitions: list[tuple[int, int]], target_bytes: int) -> tuple[list[int], int]:
    """The first task of each partition, given as bytes and files, and the number of tasks.

    A partition of several files gets a task for each; small partitions share tasks of about ``target_bytes``.
    """
    first, tasks, shared, filled = [], 0, None, 0
    for size, files in partitions:
        if files > 1:
            first.append(tasks)
            tasks += files
            continue
        if shared is None or filled + size > target_bytes:
            shared, filled, tasks = tasks, 0, tasks + 1
        first.append(shared)
        filled += size
    return first, tasks


def compact_partitions(spark: SparkSession, path: str, schema, partition: str, key: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge files within each partition up to about ``target_bytes``; return how many partitions changed.

    Only partitions with more files than their bytes need are rewritten. Their rows are first
    merged into a copy, which replaces them once it is found to hold the same rows. Rows are
    spread over a large partition's files by ``key``. Nobody else may write the table meanwhile.
    """
    changed = 0
    wanted = F.ceil(F.col("bytes") / target_bytes)
    while True:  # merged files can be smaller than their parts, so that fewer are enough
        # One row per partition folder, as many as any reader of the table lists.
        due = stored_files(read_back(spark, path, schema), partition).where(F.col("files") > wanted).select(
            F.col(partition).alias("_part"), "bytes", wanted.alias("_files")).collect()
        if not due:
            return changed
        known = [row["_part"] for row in due if row["_part"] is not None]
        chosen: Column = F.col(partition).isin(known)
        if len(known) < len(due):
            chosen = F.coalesce(chosen, F.lit(True))
        rows = read_back(spark, path, schema).where(chosen)
        tasks, n_tasks = writing_tasks([(row["bytes"], row["_files"]) for row in due], target_bytes)
        pieces = bounded_broadcast(spark.createDataFrame(
            [(row["_part"], row["_files"], task) for row, task in zip(due, tasks)],
            f"_part {schema[partition].dataType.simpleString()}, _files long, _task long"))

        def laid_out(table: DataFrame) -> DataFrame:
            spread = table.join(pieces, F.col(partition).eqNullSafe(F.col("_part")))
            task = F.col("_task") + F.pmod(F.xxhash64(key), F.col("_files"))
            return spread.repartitionById(n_tasks, task.cast("int")).select(*table.columns)

        copy = run_folder(spark, "compacted")
        replace_table(laid_out(rows), copy, [partition])
        merged = read_back(spark, copy, schema)
        if not _same_content(rows, merged, partition):
            raise RuntimeError(f"merged files of {path} differ from the stored ones; nothing was replaced")
        replace_partitions(laid_out(merged), path, [partition])
        changed += len(due)
        log.info("merged the files of %d partitions of %s", len(due), path)


def compact_trip_partitions(spark: SparkSession, root: str, taxi: str = "green", first: str = "2019-01", last: str = "2019-06",
                            target_bytes: int = TARGET_BYTES, target_path: str | None = None) -> DataFrame:
    """Load months one by one into the day-partitioned table, merge its small files, and compare each day.

    Trips of a day arrive with several monthly files, and each load adds files of its own.
    """
    target = new_target(spark, taxi, "warehouse", target_path)
    for month in month_list(first, last):
        load_month(spark, root, target, month)
    before = spark.createDataFrame(stored_files(read_back(spark, target.path, target.schema), "pickup_date").collect(),
                                   "pickup_date date, row_count long, files long, bytes long")
    compact_partitions(spark, target.path, target.schema, "pickup_date", "unique_row_id", target_bytes)
    after = stored_files(read_back(spark, target.path, target.schema), "pickup_date").select(
        F.col("pickup_date").alias("_day"), F.col("files").alias("files_after"))
    return before.join(after, F.col("pickup_date").eqNullSafe(F.col("_day"))).select(
        "pickup_date", "row_count", F.col("files").alias("files_before"), "files_after")
