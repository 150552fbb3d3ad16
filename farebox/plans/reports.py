"""Trip, zone and revenue reports over the typed trip tables.

Every report is one lazy plan: filters are range predicates on the raw columns
so they reach the Parquet scan, trips are aggregated by zone ID before the zone
lookup is joined (the join then touches hundreds of rows, not millions), and
money is summed exactly in cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.functions.money import cents, cents_to_amount, exact_sum
from farebox.functions.time_parts import (file_name_for, file_period, file_taxi, in_days, in_period,
                                          month_label, month_list, table_name_for)
from farebox.operators.joins import attach_zone, bounded_broadcast
from farebox.operators.topk import top_per_group, top_rows
from farebox.sources.tables import green_trips, taxi_zones, trips, yellow_trips

GREEN_PICKUP = "lpep_pickup_datetime"
YELLOW_PICKUP = "tpep_pickup_datetime"
YELLOW_DROPOFF = "tpep_dropoff_datetime"


def _next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


# ---------------------------------------------------------------- counts

def count_trips(spark: SparkSession, root: str) -> DataFrame:
    """Number of typed yellow trip rows, repeats and null-bearing rows included."""
    return yellow_trips(spark, root).agg(F.count(F.lit(1)).alias("total_rows"))


def short_trip_count(spark: SparkSession, root: str, start: str = "2019-02-01 00:00:00",
                     end: str = "2019-03-01 00:00:00", max_miles: float = 1.0) -> DataFrame:
    """Green trips picked up in ``[start, end)`` with distance at most ``max_miles``."""
    t = green_trips(spark, root)
    cond = in_period(F.col(GREEN_PICKUP), start, end) & (F.col("trip_distance") <= max_miles)
    return t.where(cond).agg(F.count(F.lit(1)).alias("trips_leq_1_mile"))


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero (negative zero too)."""
    t = yellow_trips(spark, root)
    return t.where(F.col("fare_amount") == 0.0).agg(F.count(F.lit(1)).alias("zero_fare_trips"))


def trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Trips per calendar month number of the pickup; years fold together."""
    t = yellow_trips(spark, root)
    return (t.groupBy(F.month(YELLOW_PICKUP).alias("month"))
             .agg(F.count(F.lit(1)).alias("record_count"))
             .orderBy(F.col("month").asc_nulls_last()))


def distinct_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-null pickup zone IDs."""
    t = yellow_trips(spark, root)
    return t.agg(F.countDistinct("PULocationID").alias("distinct_pu_locations"))


def vendors_in_dropoff_range(spark: SparkSession, root: str, first_day: str = "2019-03-01",
                             last_day: str = "2019-03-15") -> DataFrame:
    """Distinct vendors with a drop-off on the whole days ``first_day``..``last_day``."""
    t = yellow_trips(spark, root)
    return t.where(in_days(F.col(YELLOW_DROPOFF), first_day, last_day)).select("VendorID").distinct()


# ---------------------------------------------------------------- green day reports

def longest_trip_per_day(spark: SparkSession, root: str, cap: float = 100.0) -> DataFrame:
    """Per green pickup date, the longest distance strictly under ``cap``."""
    t = green_trips(spark, root)
    return (t.where(F.col(GREEN_PICKUP).isNotNull() & (F.col("trip_distance") < cap))
             .groupBy(F.to_date(GREEN_PICKUP).alias("pickup_day"))
             .agg(F.max("trip_distance").alias("longest_trip_distance")))


def longest_trip_day(spark: SparkSession, root: str, cap: float = 100.0) -> DataFrame:
    """The pickup day of the single longest green trip under ``cap``; earliest day on ties."""
    return top_rows(longest_trip_per_day(spark, root, cap), "longest_trip_distance", ["pickup_day"])


def revenue_by_pickup_zone(spark: SparkSession, root: str, day: str = "2019-02-18") -> DataFrame:
    """Exact total amount per pickup zone name for green trips picked up on ``day``."""
    t = green_trips(spark, root)
    per_id = (t.where(in_period(F.col(GREEN_PICKUP), f"{day} 00:00:00", f"{_next_day(day)} 00:00:00"))
               .groupBy("PULocationID")
               .agg(F.sum(cents(F.col("total_amount"))).alias("_cents")))
    named = attach_zone(per_id, taxi_zones(spark, root), "PULocationID", {"Zone": "pickup_zone"})
    return (named.groupBy("pickup_zone")
                 .agg(cents_to_amount(F.sum("_cents")).alias("total_amount_sum")))


def top_revenue_pickup_zone(spark: SparkSession, root: str, day: str = "2019-02-18") -> DataFrame:
    """The pickup zone name that took the most money on ``day``; smaller name on ties."""
    return top_rows(revenue_by_pickup_zone(spark, root, day), "total_amount_sum", ["pickup_zone"])


def tips_by_dropoff_zone(spark: SparkSession, root: str,
                         pickup_zone: str = "Harborfield Terminal Plaza",
                         start: str = "2019-02-01 00:00:00",
                         end: str = "2019-03-01 00:00:00") -> DataFrame:
    """Sum and largest tip per drop-off zone name, for trips from a named pickup zone."""
    zones = taxi_zones(spark, root)
    pickup_ids = bounded_broadcast(zones.where(F.col("Zone") == pickup_zone)
                                        .select(F.col("LocationID").alias("_pu")))
    t = green_trips(spark, root).where(in_period(F.col(GREEN_PICKUP), start, end))
    t = t.join(pickup_ids, t["PULocationID"] == pickup_ids["_pu"], "left_semi")
    per_id = t.groupBy("DOLocationID").agg(F.sum(cents(F.col("tip_amount"))).alias("_cents"),
                                           F.max("tip_amount").alias("_max"))
    named = attach_zone(per_id, zones, "DOLocationID", {"Zone": "drop_off_zone"})
    return (named.groupBy("drop_off_zone")
                 .agg(cents_to_amount(F.sum("_cents")).alias("total_tip_amount"),
                      F.max("_max").alias("max_tip_amount")))


def top_tip_dropoff_zone(spark: SparkSession, root: str,
                         pickup_zone: str = "Harborfield Terminal Plaza",
                         start: str = "2019-02-01 00:00:00",
                         end: str = "2019-03-01 00:00:00") -> DataFrame:
    """The drop-off zone with the largest total tips; smaller name on ties."""
    return top_rows(tips_by_dropoff_zone(spark, root, pickup_zone, start, end),
                    "total_tip_amount", ["drop_off_zone"])


# ---------------------------------------------------------------- row selections

def trips_in_period(spark: SparkSession, root: str, start: str = "2019-03-01 00:00:00",
                    end: str = "2019-03-16 00:00:00") -> DataFrame:
    """Yellow trips picked up in ``[start, end)``, whatever their source file."""
    t = yellow_trips(spark, root)
    return t.where(in_period(F.col(YELLOW_PICKUP), start, end))


def monthly_file_scan(spark: SparkSession, root: str, taxi: str = "yellow",
                      first: str = "2019-02", last: str = "2019-04") -> DataFrame:
    """Typed rows of the monthly Parquet files for ``first``..``last``, chosen by file name."""
    names = [f"{taxi}_tripdata_{p}.parquet" for p in month_list(first, last)]
    return trips(spark, root, taxi).where(F.col("source_file").isin(names))


def trips_with_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with their pickup zone's borough, name and service zone."""
    return attach_zone(green_trips(spark, root), taxi_zones(spark, root), "PULocationID",
                       {"Borough": "pickup_borough", "Zone": "pickup_zone",
                        "service_zone": "pickup_service_zone"})


def trips_with_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Green trips named at both ends by two lookups of the zone table."""
    zones = taxi_zones(spark, root)
    t = green_trips(spark, root).select(
        GREEN_PICKUP, "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_distance", "tip_amount", "total_amount", "source_file")
    t = attach_zone(t, zones, "PULocationID", {"Borough": "pickup_borough", "Zone": "pickup_zone"})
    return attach_zone(t, zones, "DOLocationID", {"Borough": "dropoff_borough", "Zone": "dropoff_zone"})


def preview_zones(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` zone rows with the smallest IDs; ``n = 0`` keeps only the columns."""
    return taxi_zones(spark, root).orderBy(F.col("LocationID").asc_nulls_last()).limit(n)


# ---------------------------------------------------------------- per-file and per-period counts

def rows_by_source_period(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Rows per taxi type and monthly file of ``year``, by file name, not pickup time."""
    parts = []
    for t in (yellow_trips(spark, root), green_trips(spark, root)):
        parts.append(t.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count")))
    per_file = parts[0].unionByName(parts[1])
    name = F.col("source_file")
    parquet = name.rlike(rf"^(yellow|green)_tripdata_{year:04d}-\d{{2}}\.parquet$")
    # The name pattern is exact, so each file is one (taxi type, period): no regrouping.
    return per_file.where(parquet).select(file_taxi(name).alias("taxi_type"),
                                          file_period(name).alias("period"), "row_count")


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Monthly file and staging table names for each taxi type and pickup month present."""
    parts = []
    for taxi, t, pickup in (("yellow", yellow_trips(spark, root), YELLOW_PICKUP),
                            ("green", green_trips(spark, root), GREEN_PICKUP)):
        parts.append(t.where(F.col(pickup).isNotNull())
                      .groupBy(month_label(F.col(pickup)).alias("period"))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .withColumn("taxi_type", F.lit(taxi)))
    labels = parts[0].unionByName(parts[1])
    return labels.select("taxi_type", "period",
                         file_name_for(F.col("taxi_type"), F.col("period")).alias("file_name"),
                         table_name_for(F.col("taxi_type"), F.col("period")).alias("table_name"),
                         "row_count")


# ---------------------------------------------------------------- zone reports

def zone_pair_trip_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trips, exact money and mean distance per pickup/drop-off zone pair, with names."""
    t = yellow_trips(spark, root).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pairs = t.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum(F.col("total_amount")).alias("total_amount_sum"),
        F.avg("trip_distance").alias("avg_trip_distance"))
    zones = taxi_zones(spark, root)
    named = attach_zone(pairs, zones, "PULocationID", {"Zone": "pickup_zone"}, how="left")
    named = attach_zone(named, zones, "DOLocationID", {"Zone": "dropoff_zone"}, how="left")
    return named.select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone",
                        "trip_count", "total_amount_sum", "avg_trip_distance")


def top_pickup_zone_each_day(spark: SparkSession, root: str) -> DataFrame:
    """For each pickup date, the zone ID that took the most money; smaller ID on ties."""
    t = yellow_trips(spark, root).where(F.col(YELLOW_PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    per_zone = t.groupBy(F.to_date(YELLOW_PICKUP).alias("pickup_day"), "PULocationID").agg(
        F.sum(cents(F.col("total_amount"))).alias("_cents"))
    best = top_per_group(per_zone, ["pickup_day"],
                         [F.col("_cents").desc_nulls_last(), F.col("PULocationID").asc()])
    return best.select("pickup_day", "PULocationID",
                       cents_to_amount(F.col("_cents")).alias("total_amount_sum"))


def borough_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips, exact total amount and tips per pickup borough and pickup month."""
    t = yellow_trips(spark, root).where(F.col(YELLOW_PICKUP).isNotNull())
    per_zone = t.groupBy("PULocationID", month_label(F.col(YELLOW_PICKUP)).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(F.col("total_amount"))).alias("_total"),
        F.sum(cents(F.col("tip_amount"))).alias("_tips"))
    named = attach_zone(per_zone, taxi_zones(spark, root), "PULocationID",
                        {"Borough": "pickup_borough"}, how="left")
    return (named.groupBy("pickup_borough", "pickup_month")
                 .agg(F.sum("_n").alias("trip_count"),
                      cents_to_amount(F.sum("_total")).alias("total_amount_sum"),
                      cents_to_amount(F.sum("_tips")).alias("tip_amount_sum")))


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests
# Plain SQL statements of what each report returns, over views named after the
# input tables; the test suite compares the Spark plans with them.

_CENTS = "CAST(round({c} * 100) AS BIGINT)"

COUNT_TRIPS_SQL = "SELECT count(*) AS total_rows FROM yellow_trips"

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS trips_leq_1_mile FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2019-03-01 00:00:00' AND trip_distance <= 1
"""

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS zero_fare_trips FROM yellow_trips WHERE fare_amount = 0"

TRIPS_BY_MONTH_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS record_count
FROM yellow_trips GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DISTINCT_PICKUP_ZONES_SQL = "SELECT count(DISTINCT PULocationID) AS distinct_pu_locations FROM yellow_trips"

VENDORS_IN_DROPOFF_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2019-03-01 00:00:00'
  AND tpep_dropoff_datetime < TIMESTAMP '2019-03-16 00:00:00'
"""

LONGEST_TRIP_PER_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS longest_trip_distance
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance < 100 GROUP BY 1
"""

LONGEST_TRIP_DAY_SQL = f"""
SELECT * FROM ({LONGEST_TRIP_PER_DAY_SQL}) ORDER BY longest_trip_distance DESC, pickup_day LIMIT 1
"""

REVENUE_BY_PICKUP_ZONE_SQL = f"""
SELECT z.Zone AS pickup_zone, CAST(sum({_CENTS.format(c='t.total_amount')}) AS DOUBLE) / 100 AS total_amount_sum
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-02-18 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '2019-02-19 00:00:00'
GROUP BY z.Zone
"""

TOP_REVENUE_PICKUP_ZONE_SQL = f"""
SELECT * FROM ({REVENUE_BY_PICKUP_ZONE_SQL}) WHERE total_amount_sum IS NOT NULL
ORDER BY total_amount_sum DESC, pickup_zone LIMIT 1
"""

TIPS_BY_DROPOFF_ZONE_SQL = f"""
SELECT d.Zone AS drop_off_zone,
       CAST(sum({_CENTS.format(c='t.tip_amount')}) AS DOUBLE) / 100 AS total_tip_amount,
       max(t.tip_amount) AS max_tip_amount
FROM green_trips t JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '2019-03-01 00:00:00'
  AND t.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Harborfield Terminal Plaza')
GROUP BY d.Zone
"""

TOP_TIP_DROPOFF_ZONE_SQL = f"""
SELECT * FROM ({TIPS_BY_DROPOFF_ZONE_SQL}) WHERE total_tip_amount IS NOT NULL
ORDER BY total_tip_amount DESC, drop_off_zone LIMIT 1
"""

TRIPS_IN_PERIOD_SQL = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-03-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-03-16 00:00:00'
"""

MONTHLY_FILE_SCAN_SQL = """
SELECT * FROM yellow_trips WHERE source_file IN
  ('yellow_tripdata_2019-02.parquet', 'yellow_tripdata_2019-03.parquet', 'yellow_tripdata_2019-04.parquet')
"""

TRIPS_WITH_PICKUP_ZONE_SQL = """
SELECT t.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone, z.service_zone AS pickup_service_zone
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""

TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.lpep_pickup_datetime, t.lpep_dropoff_datetime, t.PULocationID, t.DOLocationID,
       t.trip_distance, t.tip_amount, t.total_amount, t.source_file,
       p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM green_trips t JOIN taxi_zones p ON t.PULocationID = p.LocationID
JOIN taxi_zones d ON t.DOLocationID = d.LocationID
"""

PREVIEW_ZONES_SQL = "SELECT * FROM taxi_zones ORDER BY LocationID LIMIT 5"

ROWS_BY_SOURCE_PERIOD_SQL = r"""
SELECT regexp_extract(source_file, '^(yellow|green)_', 1) AS taxi_type,
       regexp_extract(source_file, '_(\d{4}-\d{2})\.parquet$', 1) AS period,
       count(*) AS row_count
FROM (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM green_trips)
WHERE regexp_full_match(source_file, '(yellow|green)_tripdata_2019-\d{2}\.parquet')
GROUP BY 1, 2
"""

PERIOD_LABELS_SQL = """
SELECT taxi_type, period, taxi_type || '_tripdata_' || period || '.csv' AS file_name,
       taxi_type || '_tripdata_' || replace(period, '-', '_') AS table_name, count(*) AS row_count
FROM (SELECT 'yellow' AS taxi_type, strftime(tpep_pickup_datetime, '%Y-%m') AS period
      FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
      UNION ALL
      SELECT 'green', strftime(lpep_pickup_datetime, '%Y-%m')
      FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL)
GROUP BY 1, 2
"""

ZONE_PAIR_TRIP_STATS_SQL = f"""
SELECT t.PULocationID, t.DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone,
       count(*) AS trip_count,
       CAST(sum({_CENTS.format(c='t.total_amount')}) AS DOUBLE) / 100 AS total_amount_sum,
       avg(t.trip_distance) AS avg_trip_distance
FROM yellow_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE t.PULocationID IS NOT NULL AND t.DOLocationID IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TOP_PICKUP_ZONE_EACH_DAY_SQL = f"""
SELECT pickup_day, PULocationID, CAST(cents AS DOUBLE) / 100 AS total_amount_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_day ORDER BY cents DESC NULLS LAST, PULocationID) AS rn
  FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, PULocationID,
               sum({_CENTS.format(c='total_amount')}) AS cents
        FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
        GROUP BY 1, 2))
WHERE rn = 1
"""

BOROUGH_MONTHLY_REVENUE_SQL = f"""
SELECT z.Borough AS pickup_borough, strftime(t.tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       count(*) AS trip_count,
       CAST(sum({_CENTS.format(c='t.total_amount')}) AS DOUBLE) / 100 AS total_amount_sum,
       CAST(sum({_CENTS.format(c='t.tip_amount')}) AS DOUBLE) / 100 AS tip_amount_sum
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""
