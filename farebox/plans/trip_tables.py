"""Cleaned trip tables for analysis: corrected yellow trips, and both taxis in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.operators.joins import attach_zone
from farebox.session import table_folder
from farebox.sinks.versions import publish_table
from farebox.sources.tables import green_trips, taxi_zones, yellow_trips

# These columns together identify a trip, whichever file it came in.
TRIP_KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]

COMBINED_COLUMNS = [
    "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "trip_type", "ehail_fee", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "source_file"]


def latest_versions(trips: DataFrame) -> DataFrame:
    """Each trip's rows from the last file that holds it, equal rows once.

    The last file per trip is a grouped maximum, so a trip that many rows share costs
    one row per task; the semi join keeps its rows spread over tasks.
    """
    last = trips.groupBy(*[F.col(c).alias(f"_{c}") for c in TRIP_KEY]).agg(F.max("source_file").alias("_last"))
    same: Column = F.col("source_file").eqNullSafe(F.col("_last"))
    for c in TRIP_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return trips.join(last, same, "left_semi").distinct()


def corrected_trip_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Store yellow trips with re-sent trips in their latest version only, replacing the table.

    Monthly files repeat rows and send some trips again, at times with another fare.
    Rows of the latest file that differ, such as a fare and its refund, all stay.
    """
    path = table_path or table_folder(spark, "corrected_yellow_trips")
    return publish_table(latest_versions(yellow_trips(spark, root)), path)


def _whole(name: str) -> Column:
    """A code stored as a decimal as an integer; null when it is no whole number."""
    return F.when(F.col(name) == F.rint(name), F.col(name).try_cast("bigint")).alias(name)


def _common_columns(trips: DataFrame, taxi: str) -> DataFrame:
    """Trips of one taxi under the names and types of the combined table."""
    prefix = "tpep" if taxi == "yellow" else "lpep"
    named = trips.withColumnsRenamed({f"{prefix}_pickup_datetime": "pickup_datetime",
                                      f"{prefix}_dropoff_datetime": "dropoff_datetime"})
    if taxi == "yellow":
        named = named.withColumns({"trip_type": F.lit(None).cast("bigint"), "ehail_fee": F.lit(None).cast("double")})
    codes = {"VendorID", "passenger_count", "payment_type", "trip_type"} if taxi == "green" else set()
    return named.select(F.lit(taxi).alias("taxi_type"), *[_whole(c) if c in codes else c for c in COMBINED_COLUMNS])


def combined_trip_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Store all yellow and green trips with the zone names of both ends, by pickup day.

    Every trip stays, also with a zone that the lookup lacks (its names are null). The
    range layout spreads a day that holds many trips over several writers.
    """
    path = table_path or table_folder(spark, "combined_trips")
    trips = _common_columns(yellow_trips(spark, root), "yellow").unionByName(
        _common_columns(green_trips(spark, root), "green"))
    zones = taxi_zones(spark, root)
    for end, zone_id in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        trips = attach_zone(trips, zones, zone_id, {"Borough": f"{end}_borough", "Zone": f"{end}_zone"}, "left")
    stored = trips.withColumn("pickup_date", F.to_date("pickup_datetime"))
    laid_out = stored.repartitionByRange("pickup_date", "pickup_datetime", "PULocationID", "DOLocationID")
    return publish_table(laid_out.sortWithinPartitions("pickup_date"), path, ["pickup_date"]).select(*trips.columns)


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

CORRECTED_TRIP_TABLE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT * FROM yellow_trips
  QUALIFY source_file IS NOT DISTINCT FROM max(source_file) OVER (PARTITION BY {", ".join(TRIP_KEY)}))
"""

COMBINED_TRIP_TABLE_SQL = """
WITH trips AS (
  SELECT 'yellow' AS taxi_type, VendorID, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
         PULocationID, DOLocationID, payment_type, CAST(NULL AS BIGINT) AS trip_type,
         CAST(NULL AS DOUBLE) AS ehail_fee, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, source_file
  FROM yellow_trips
  UNION ALL
  SELECT 'green', CASE WHEN VendorID = trunc(VendorID) THEN TRY_CAST(VendorID AS BIGINT) END,
         lpep_pickup_datetime, lpep_dropoff_datetime,
         CASE WHEN passenger_count = trunc(passenger_count) THEN TRY_CAST(passenger_count AS BIGINT) END,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
         CASE WHEN payment_type = trunc(payment_type) THEN TRY_CAST(payment_type AS BIGINT) END,
         CASE WHEN trip_type = trunc(trip_type) THEN TRY_CAST(trip_type AS BIGINT) END,
         ehail_fee, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, source_file
  FROM green_trips)
SELECT t.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM trips t LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
"""
