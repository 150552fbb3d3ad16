"""Loading landed files as a stream into the row-profile trip table.

The landing folder receives the stored lines (``source_file, line_no, line``) of
landed CSV files as Parquet, each file in one or more parts, in any order and mixed
with parts of other files. A file stream picks up the parts that arrived since the last
run; its checkpoint records which were taken, so a restart resumes where the stream
stopped and no part is processed twice.

A file's header and its time of arrival come from the list of landed files, which each
batch reads anew. Lines of a file that is not listed yet wait in a table of their own
and load with the first batch that finds it listed.

Files count in arrival order (``landed_at``, then file name): a row is kept when no
earlier file has its key, and a file's own repeats are all kept, also when they lie in
different parts. If a part of an earlier file arrives late, the rows of later files with
its keys become outdated: they stay in storage, and readers leave them out. No watermark
is used, because a file's name, not its rows' pickup times, decides where it belongs.

Each batch writes its rows, rejected lines, waiting lines and outdated keys to folders
of its own, ``load_batch``. A batch that is replayed after a failure replaces exactly
these, so the tables end the same however the parts are batched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from farebox.functions.fingerprint import key_fields
from farebox.operators.joins import bounded_broadcast
from farebox.plans.loads import (KEY, Target, accepted, batch_pickup_filter, first_arrivals, quarantine_path,
                                 rejected, stage_lines)
from farebox.sinks.tables import ensure_table, read_back, refresh_table, replace_table

LINE_SCHEMA = "source_file string, line_no bigint, line string"
BATCH = "load_batch"
_REJECT_SCHEMA = "source_file string, line_no bigint, reason string, line string"
_RELEASED_SCHEMA = "source_file string"
_OUTDATED_SCHEMA = f"{KEY} string, filename string"


def _side_path(target: Target, name: str) -> str:
    return f"{target.path.rsplit('/', 1)[0]}/{name}"


def _read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All batches' rows of a table, with their batch number."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else StructType([*schema.fields])
    return read_back(spark, path, fields.add(BATCH, LongType()))


def _write_batch(df: DataFrame, path: str, number: int) -> None:
    """Replace one batch's rows, also by none."""
    replace_table(df, f"{path}/{BATCH}={number}")


def _current(stored: DataFrame, outdated: DataFrame) -> DataFrame:
    return stored.join(outdated, [KEY, "filename"], "left_anti")


def streamed_rows(spark: SparkSession, target: Target) -> DataFrame:
    """The rows loaded so far, without outdated ones."""
    stored = _read_batches(spark, target.path, target.schema)
    outdated = _read_batches(spark, _side_path(target, "outdated"), _OUTDATED_SCHEMA)
    return _current(stored, outdated.drop(BATCH)).select(*target.schema.fieldNames())


def streamed_rejects(spark: SparkSession, target: Target) -> DataFrame:
    """The rejected lines of all batches, with their reason."""
    return _read_batches(spark, quarantine_path(target), _REJECT_SCHEMA).drop(BATCH)


def waiting_lines(spark: SparkSession, target: Target) -> DataFrame:
    """Lines whose file was not listed in any batch so far."""
    return _waiting(spark, target, None).drop(BATCH)


def _waiting(spark: SparkSession, target: Target, before: int | None) -> DataFrame:
    """Waiting lines that no batch (before ``before``) has loaded."""
    held = _read_batches(spark, _side_path(target, "waiting"), LINE_SCHEMA)
    released = _read_batches(spark, _side_path(target, "released"), _RELEASED_SCHEMA)
    if before is not None:
        held, released = held.where(F.col(BATCH) < before), released.where(F.col(BATCH) < before)
    released = released.select(F.col("source_file").alias("_file"), F.col(BATCH).alias("_loaded"))
    return held.join(bounded_broadcast(released),
                     (F.col("source_file") == F.col("_file")) & (F.col(BATCH) < F.col("_loaded")), "left_anti")


def _create_tables(spark: SparkSession, target: Target) -> None:
    """Create what is missing: the stored rows and outdated keys, and a view of the current rows."""
    rows, outdated = f"{target.name}_stored", f"{target.name}_outdated"
    with_batch = StructType([*target.schema.fields]).add(BATCH, LongType())
    ensure_table(spark, rows, target.path, with_batch, [BATCH])
    ensure_table(spark, outdated, _side_path(target, "outdated"),
                 StructType.fromDDL(_OUTDATED_SCHEMA).add(BATCH, LongType()), [BATCH])
    for name, schema in (("waiting", LINE_SCHEMA), ("released", _RELEASED_SCHEMA)):
        fields = StructType.fromDDL(schema).add(BATCH, LongType())
        ensure_table(spark, f"{target.name}_{name}", _side_path(target, name), fields, [BATCH])
    columns = ", ".join(f"s.`{name}`" for name in target.schema.fieldNames())
    spark.sql(f"CREATE VIEW IF NOT EXISTS {target.name} AS SELECT {columns} FROM {rows} s "
              f"LEFT ANTI JOIN {outdated} o ON s.{KEY} = o.{KEY} AND s.filename = o.filename")


def _load_lines(lines: DataFrame, files: DataFrame, target: Target, number: int) -> None:
    """Load one batch of lines, and those that waited for their file to be listed."""
    spark = lines.sparkSession
    listed = bounded_broadcast(files.select(F.col("file_name").alias("_file")).distinct())
    known = F.col("source_file") == F.col("_file")
    due = _waiting(spark, target, number).join(listed, known, "left_semi").drop(BATCH)
    # One row without a name records that the batch took place.
    names = due.select("source_file").distinct().union(spark.createDataFrame([(None,)], _RELEASED_SCHEMA))
    _write_batch(names, _side_path(target, "released"), number)
    unnamed = F.col("source_file").isNull()  # never listed: rejected at once
    _write_batch(lines.where(~unnamed).join(listed, known, "left_anti"), _side_path(target, "waiting"), number)

    ready = lines.join(listed, known, "left_semi").union(lines.where(unnamed)).unionByName(due)
    parsed = stage_lines(ready, files, target)
    # Two places in turn hold the staged lines, so staging does not pile up.
    staging = _side_path(target, f"staging/batch_{number // 2 % 2}")
    replace_table(parsed, staging)
    staged = spark.read.schema(parsed.schema).parquet(staging)
    _write_batch(rejected(staged), quarantine_path(target), number)

    # Arrival rank of every listed file, over the small file list. Ranks shift when an earlier
    # file is listed late, but two files always stand in the same order.
    arrivals = files.select(F.col("file_name").alias("filename"),
                            F.row_number().over(Window.orderBy("landed_at", "file_name")).alias("rank"))
    ranks = bounded_broadcast(arrivals)
    pickup = key_fields(target.taxi)[1]
    rows = accepted(staged, target)
    earlier = _read_batches(spark, target.path, target.schema).where(F.col(BATCH) < number)
    reachable = batch_pickup_filter(rows, pickup, None)
    if reachable is not None:
        earlier = earlier.where(reachable)
    outdated = _read_batches(spark, _side_path(target, "outdated"), _OUTDATED_SCHEMA).where(F.col(BATCH) < number)
    # One row per key: only one file's rows are current.
    owners = (_current(earlier.select(KEY, "filename"), outdated).distinct().join(ranks, "filename")
              .select(F.col(KEY).alias("_key"), F.col("filename").alias("_owner"), F.col("rank").alias("_owner_rank")))
    same_key = F.col(KEY) == F.col("_key")
    earliest = rows.join(ranks, "filename").groupBy(KEY).agg(F.min("rank").alias("rank"))
    replaced = owners.join(earliest, same_key & (F.col("_owner_rank") > F.col("rank")), "left_semi")
    _write_batch(replaced.select(F.col("_key").alias(KEY), F.col("_owner").alias("filename")),
                 _side_path(target, "outdated"), number)
    fresh = first_arrivals(rows, arrivals).join(ranks, "filename").join(
        owners, same_key & (F.col("_owner_rank") < F.col("rank")), "left_anti")
    laid_out = fresh.select(*target.schema.fieldNames()).repartitionByRange(pickup, KEY).sortWithinPartitions(pickup)
    _write_batch(laid_out, target.path, number)
    for name in ("stored", "outdated"):
        refresh_table(spark, f"{target.name}_{name}", [BATCH])


def start_file_stream(spark: SparkSession, landing_dir: str, list_files: Callable[[SparkSession], DataFrame],
                      target: Target, checkpoint: str, max_files_per_trigger: int = 1,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the landed files are loaded.

    Otherwise it looks for new files once per ``interval``. ``list_files`` reads the list of
    landed files; it is called for every batch.
    """
    _create_tables(spark, target)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Odd numbers are left for lines that are loaded between two batches.
        _load_lines(batch, list_files(batch.sparkSession), target, 2 * batch_id)

    stream = (spark.readStream.schema(LINE_SCHEMA)
                   .option("maxFilesPerTrigger", max_files_per_trigger)
                   .parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def load_waiting(spark: SparkSession, list_files: Callable[[SparkSession], DataFrame], target: Target) -> None:
    """Load waiting lines of files that are listed by now, without waiting for another batch.

    Only while no stream loads into the target. Called again before the next batch, it loads
    the same lines in the same place, and those of files listed since.
    """
    batches = _read_batches(spark, _side_path(target, "released"), _RELEASED_SCHEMA).where(F.col(BATCH) % 2 == 0)
    last = batches.agg(F.max(BATCH)).first()[0]
    if last is None:  # no batch yet
        return
    files = list_files(spark)
    held = _waiting(spark, target, last + 1)
    if not held.join(files, held["source_file"] == files["file_name"], "left_semi").isEmpty():
        _load_lines(spark.createDataFrame([], LINE_SCHEMA), files, target, last + 1)


def run_file_stream(spark: SparkSession, landing_dir: str, list_files: Callable[[SparkSession], DataFrame],
                    target: Target, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Load every file landed so far and return when done."""
    query = start_file_stream(spark, landing_dir, list_files, target, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    load_waiting(spark, list_files, target)
