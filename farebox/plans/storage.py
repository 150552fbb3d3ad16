"""Table layouts: external and native tables, day partitions, month folders.

* An external table reads Parquet files where they lie; a native copy is
  materialized next to the session's work data and must give the same counts.
* Trips partitioned by drop-off day and sorted by vendor inside each partition
  let a day-range question open only the days it names: the range predicate on
  the day column becomes a partition filter.
* Month folders are written with dynamic partition overwrite, so rewriting one
  month replaces that folder and no other.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField

from farebox.functions.time_parts import in_days
from farebox.session import run_folder, table_folder
from farebox.sinks.tables import (read_back, read_jdbc, replace_partitions, replace_table, safe_name,
                                  write_jdbc)
from farebox.sinks.versions import newest_files, publish_table
from farebox.sources.tables import table_path, yellow_trips

log = logging.getLogger(__name__)


def external_to_native_trips(spark: SparkSession, root: str, external: str = "yellow_trips_external",
                             native: str = "yellow_trips_native") -> DataFrame:
    """Register the yellow files as an external table, copy it to a native one, compare counts."""
    spark.sql(f"DROP TABLE IF EXISTS {safe_name(external)}")
    spark.catalog.createTable(safe_name(external), path=table_path(root, "yellow_trips"), source="parquet")
    folder = table_folder(spark, safe_name(native))
    publish_table(spark.table(safe_name(external)), folder)
    spark.sql(f"DROP TABLE IF EXISTS {safe_name(native)}")
    spark.catalog.createTable(safe_name(native), path=folder, source="parquet", **newest_files(spark, folder))
    counts = {}
    for name in (external, native):
        row = spark.table(safe_name(name)).agg(F.count(F.lit(1)).alias("rows"),
                                               F.countDistinct("PULocationID").alias("zones")).first()
        counts[name] = (row["rows"], row["zones"])
        log.warning("%s: %d rows, %d distinct pickup zones", name, row["rows"], row["zones"])
    if counts[external] != counts[native]:
        raise AssertionError(f"native copy differs from the external table: {counts}")
    return spark.table(safe_name(native))


def partitioned_clustered_trips(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store yellow trips partitioned by drop-off day and sorted by vendor in each day.

    Rows are range-partitioned on ``(dropoff_date, VendorID, pickup time)``, so a
    day holding a third of all rows is spread over several writers while each
    writer covers a contiguous run of days and writes few files.
    """
    path = path or f"{run_folder(spark, 'partitioned_trips')}/table"
    t = yellow_trips(spark, root)
    rows = t.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    laid_out = (rows.repartitionByRange("dropoff_date", "VendorID", "tpep_pickup_datetime")
                    .sortWithinPartitions("dropoff_date", "VendorID"))
    replace_table(laid_out, path, ["dropoff_date"])
    return read_back(spark, path, rows.schema)


def vendors_in_dropoff_days(table: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct vendors with a drop-off on the days given, pruned to their partitions."""
    days = (F.col("dropoff_date") >= F.to_date(F.lit(first_day))) & \
           (F.col("dropoff_date") <= F.to_date(F.lit(last_day)))
    exact = in_days(F.col("tpep_dropoff_datetime"), first_day, last_day)
    return table.where(days & exact).select("VendorID").distinct()


def write_month_partition(spark: SparkSession, root: str, months: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 3),
                          year: int = 2019, path: str | None = None) -> DataFrame:
    """Write each month's file into folder ``month=m``; a rewrite replaces that folder only."""
    path = path or f"{run_folder(spark, 'monthly_folders')}/trips"
    t = yellow_trips(spark, root)
    for m in months:
        rows = t.where(F.col("source_file") == f"yellow_tripdata_{year}-{m:02d}.parquet")
        replace_partitions(rows.withColumn("month", F.lit(m)), path, ["month"])
    schema = t.schema.add(StructField("month", IntegerType()))
    return read_back(spark, path, schema)


def trips_to_database(spark: SparkSession, root: str, url: str, table: str = "yellow_trips",
                      batch_size: int = 100_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Write the typed yellow trips into a relational database table and read it back.

    The table is recreated from the data's columns and types on every run (so a
    rerun never doubles it) and every task inserts its rows in JDBC batches of
    at most ``batch_size``. ``url`` names a database the executors can reach;
    timestamps are read back without a time zone.
    """
    trips = yellow_trips(spark, root)
    write_jdbc(trips, url, table, batch_size, properties)
    return read_jdbc(spark, url, table, properties).select(*trips.columns)


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

EXTERNAL_TO_NATIVE_TRIPS_SQL = "SELECT * FROM yellow_trips"

PARTITIONED_CLUSTERED_TRIPS_SQL = (
    "SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips")

WRITE_MONTH_PARTITION_SQL = r"""
SELECT *, CAST(regexp_extract(source_file, '^yellow_tripdata_2019-(\d{2})\.parquet$', 1) AS INTEGER) AS month
FROM yellow_trips
WHERE regexp_full_match(source_file, 'yellow_tripdata_2019-0[1-6]\.parquet')
"""
