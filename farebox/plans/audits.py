"""Per-file audits of typed trip files, to check a monthly file before loading it.

Each audit is a single grouped aggregation per file (or two, for repeats), so
the work is one scan with map-side partial aggregation; a file holding a third
of all rows is split across every task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.functions.fingerprint import fingerprint_binary, key_fields
from farebox.functions.time_parts import FILE_NAME_PATTERN, period_start
from farebox.operators.joins import bounded_broadcast
from farebox.schemas import YELLOW_COLUMNS
from farebox.sources.tables import taxi_zones, yellow_trips

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def duplicate_trips_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats within each file and rows already present in an earlier file.

    Rows are compared on all 18 trip columns, null matching null. Equal rows have equal
    hashes, so rows whose hash occurs once are only counted, and tasks keep no table of
    whole rows that hardly ever repeat. Of the others, the first aggregation collapses
    identical rows per file (a hot row value costs one row per task); the earliest file of
    each row value is then found over groups that hold at most one row per file.
    """
    t = yellow_trips(spark, root)
    hashed = t.withColumn("_hash", F.xxhash64(*YELLOW_COLUMNS))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    per_value = (hashed.join(shared, "_hash", "left_semi")
                       .groupBy(*YELLOW_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*YELLOW_COLUMNS)
    with_first = per_value.withColumn("_first_file", F.min("source_file").over(w))
    seen_earlier = F.when(F.col("_first_file") < F.col("source_file"), F.col("_n")).otherwise(0)
    counts = (t.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
               .withColumns({"repeated_rows": F.lit(0).cast("long"), "rows_seen_earlier": F.lit(0).cast("long")}))
    repeats = with_first.groupBy("source_file").agg(
        F.lit(0).cast("long").alias("row_count"), F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum(seen_earlier).alias("rows_seen_earlier"))
    return (counts.unionByName(repeats).groupBy("source_file")
                  .agg(*[F.sum(c).alias(c) for c in ("row_count", "repeated_rows", "rows_seen_earlier")])
                  .select("source_file", "row_count", (F.col("row_count") - F.col("repeated_rows")).alias("distinct_rows"),
                          "repeated_rows", "rows_seen_earlier"))


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose pickup lies outside the month each file is named for."""
    t = yellow_trips(spark, root)
    period = F.concat(F.regexp_extract("source_file", FILE_NAME_PATTERN, 2), F.lit("-"),
                      F.regexp_extract("source_file", FILE_NAME_PATTERN, 3))
    start = period_start(period)
    pickup = F.col(PICKUP)
    staged = t.select("source_file", pickup.alias("p"), start.alias("s"),
                      F.add_months(start, 1).cast("timestamp_ntz").alias("e"),
                      F.regexp_extract("source_file", FILE_NAME_PATTERN, 2).cast("int").alias("y"))
    return staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(F.col("p").isNull()).alias("null_pickup"),
        _count_if(F.col("p") < F.col("s")).alias("before_month"),
        _count_if(F.col("p") >= F.col("e")).alias("after_month"),
        _count_if(F.year("p") != F.col("y")).alias("other_year"))


def trip_quality_by_file(spark: SparkSession, root: str,
                         placeholder_zones: tuple[int, ...] = (264, 265)) -> DataFrame:
    """Counts of suspect values per file; a row may count in several columns."""
    t = yellow_trips(spark, root)
    zone_ids = bounded_broadcast(taxi_zones(spark, root).select(F.col("LocationID").alias("_zid")).distinct())
    pu = zone_ids.select(F.col("_zid").alias("_pu"))
    do = zone_ids.select(F.col("_zid").alias("_do"))
    t = (t.join(pu, t["PULocationID"] == pu["_pu"], "left")
          .join(do, t["DOLocationID"] == do["_do"], "left"))
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "congestion_surcharge"]
    parts_sum = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts[1:]),
                    F.coalesce(F.col(parts[0]), F.lit(0.0)))
    mismatch = F.col("total_amount").isNotNull() & (F.abs(F.col("total_amount") - parts_sum) > 0.005)

    def unknown(id_col: str, hit: str):
        return F.col(id_col).isNull() | F.col(id_col).isin(*placeholder_zones) | F.col(hit).isNull()

    return t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(F.col("passenger_count").isNull()).alias("no_meter_data"),
        _count_if(F.col("fare_amount") == 0).alias("zero_fare"),
        _count_if(F.col("total_amount") < 0).alias("negative_total"),
        _count_if(F.col(DROPOFF) < F.col(PICKUP)).alias("dropoff_before_pickup"),
        _count_if(F.col("trip_distance") >= 100).alias("long_distance"),
        _count_if(mismatch).alias("total_mismatch"),
        _count_if(unknown("PULocationID", "_pu") | unknown("DOLocationID", "_do")).alias("unknown_zone"))


def approx_distinct_trip_keys(spark: SparkSession, root: str, sketch_bits: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct five-field keys per file.

    Each task keeps a fixed-size sketch per file, so memory does not grow with
    the data. With 16 bits the standard error is 0.4%; the estimate is clipped to
    ``[1, row_count]`` for non-empty files.
    """
    t = yellow_trips(spark, root)
    keyed = t.select("source_file", fingerprint_binary(t, key_fields("yellow")[:5]).alias("k"))
    agg = keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("k", F.lit(sketch_bits))).alias("_est"))
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("row_count"))
    return agg.select("source_file", "row_count", est.cast("long").alias("approx_distinct_keys"))


def approx_fare_distance_quantiles(spark: SparkSession, root: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of distance and fare per file.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    present in the data, within ``1 / accuracy`` of the exact rank.
    """
    t = yellow_trips(spark, root)
    qs = [0.5, 0.9, 0.99]
    agg = t.groupBy("source_file").agg(
        F.percentile_approx("trip_distance", qs, accuracy).alias("_d"),
        F.percentile_approx("fare_amount", qs, accuracy).alias("_f"))
    names = ["p50", "p90", "p99"]
    return agg.select("source_file",
                      *[F.col("_d")[i].alias(f"distance_{n}") for i, n in enumerate(names)],
                      *[F.col("_f")[i].alias(f"fare_{n}") for i, n in enumerate(names)])


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

_ALL = ", ".join(YELLOW_COLUMNS)

DUPLICATE_TRIPS_BY_FILE_SQL = f"""
WITH per_value AS (
  SELECT {_ALL}, source_file, count(*) AS n FROM yellow_trips GROUP BY ALL),
firsts AS (
  SELECT *, min(source_file) OVER (PARTITION BY {_ALL}) AS first_file FROM per_value)
SELECT source_file, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows,
       CAST(sum(CASE WHEN first_file < source_file THEN n ELSE 0 END) AS BIGINT) AS rows_seen_earlier
FROM firsts GROUP BY source_file
"""

LATE_ROWS_BY_FILE_SQL = r"""
WITH t AS (
  SELECT source_file, tpep_pickup_datetime AS p,
         CAST(regexp_extract(source_file, '_(\d{4}-\d{2})\.', 1) || '-01' AS TIMESTAMP) AS s,
         CAST(regexp_extract(source_file, '_(\d{4})-', 1) AS INTEGER) AS y
  FROM yellow_trips)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE p IS NULL) AS null_pickup,
       count(*) FILTER (WHERE p < s) AS before_month,
       count(*) FILTER (WHERE p >= s + INTERVAL 1 MONTH) AS after_month,
       count(*) FILTER (WHERE year(p) <> y) AS other_year
FROM t GROUP BY source_file
"""

TRIP_QUALITY_BY_FILE_SQL = """
SELECT t.source_file, count(*) AS row_count,
  count(*) FILTER (WHERE passenger_count IS NULL) AS no_meter_data,
  count(*) FILTER (WHERE fare_amount = 0) AS zero_fare,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE trip_distance >= 100) AS long_distance,
  count(*) FILTER (WHERE total_amount IS NOT NULL AND abs(total_amount - (
      coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
      + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
      + coalesce(congestion_surcharge, 0))) > 0.005) AS total_mismatch,
  count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
      OR PULocationID IN (264, 265) OR DOLocationID IN (264, 265)
      OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
      OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
      AS unknown_zone
FROM yellow_trips t GROUP BY t.source_file
"""
