"""How trips and their totals change over time: fleet use, restated revenue, withdrawn files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from farebox.functions.fingerprint import with_row_key_hex
from farebox.functions.money import cents_to_amount, sum_cents
from farebox.operators.joins import bounded_broadcast
from farebox.plans.loads import file_ranks
from farebox.plans.trip_keys import TRIP_FINGERPRINT_HEX_SQL
from farebox.plans.trip_tables import TRIP_KEY
from farebox.session import run_folder, table_folder
from farebox.sinks.versions import current_table, publish_table
from farebox.sources.tables import green_trips, landed_files, yellow_trips

KEY = "unique_row_id"


# ---------------------------------------------------------------- trips under way

def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def busiest_moments(trips: DataFrame, start: str, end: str) -> DataFrame:
    """For each ``day``, the most trips under way at once and the first moment with that many.

    Trips are cut at midnight, so that each day is counted on its own. Starts and ends at the
    same moment are summed up before the running count, which thus sorts at most one row per
    distinct moment of a day, however many trips there are.
    """
    last_day = F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    days = trips.withColumn("day", F.explode(F.sequence(F.to_date(start), last_day)))
    begin = F.greatest(F.col(start), _midnight(F.col("day")))
    stops = F.when(F.col(end) < _midnight(F.date_add("day", 1)), F.struct(F.col(end).alias("moment"), F.lit(-1).alias("change")))
    changes = F.array_compact(F.array(F.struct(begin.alias("moment"), F.lit(1).alias("change")), stops))
    moments = days.select("day", F.inline(changes)).groupBy("day", "moment").agg(F.sum("change").alias("change"))
    under_way = moments.withColumn("trips", F.sum("change").over(Window.partitionBy("day").orderBy("moment")))
    peak = under_way.groupBy("day").agg(F.max("trips").alias("peak_trips"))
    return (under_way.withColumnRenamed("day", "_day").join(peak, (F.col("_day") == F.col("day")) & (F.col("trips") == F.col("peak_trips")))
            .groupBy("day", "peak_trips").agg(F.min("moment").alias("peak_at")))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Each day's largest number of taxis of each type on a trip at once, to size the fleet.

    Repeated, re-sent and refunded rows of a trip count once; trips that do not end after
    their start are left out.
    """
    found = None
    for taxi, trips, prefix in (("yellow", yellow_trips(spark, root), "tpep"), ("green", green_trips(spark, root), "lpep")):
        start, end = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
        different = trips.where(F.col(end) > F.col(start)).select("VendorID", start, end, "PULocationID", "DOLocationID").distinct()
        peaks = busiest_moments(different, start, end).select(F.lit(taxi).alias("taxi_type"), "day", "peak_trips", "peak_at")
        found = peaks if found is None else found.union(peaks)
    return found


# ---------------------------------------------------------------- restated revenue

def revenue_restatement_history(spark: SparkSession, root: str) -> DataFrame:
    """Yellow revenue of each pickup month as it stood after each monthly file arrived.

    A trip counts with its rows from the last file, by name, of those that arrived so far.
    So each file's rows of a trip are known from the file's arrival until a later file with
    the same trip arrives. One pass finds both, and the sums per such period are few enough
    to add up for every arrival.
    """
    landed = landed_files(spark, root).where((F.col("taxi_type") == "yellow") & (F.col("file_format") == "parquet"))
    # One row per landed file.
    arrivals = landed.select("file_name", "landed_at", F.row_number().over(Window.orderBy("landed_at", "file_name")).alias("arrival"))
    trips = yellow_trips(spark, root).distinct().join(
        bounded_broadcast(arrivals.select(F.col("file_name").alias("source_file"), "arrival")), "source_file")
    per_file = trips.groupBy(*TRIP_KEY, "source_file", "arrival").agg(
        F.count(F.lit(1)).alias("n"), sum_cents(F.col("total_amount")).alias("cents"))
    later = Window.partitionBy(*TRIP_KEY).orderBy(F.desc("source_file")).rowsBetween(Window.unboundedPreceding, -1)
    known = per_file.withColumn("replaced", F.min("arrival").over(later))
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    periods = (known.where(F.col("replaced").isNull() | (F.col("replaced") > F.col("arrival")))
               .groupBy(month.alias("pickup_month"), F.col("arrival").alias("since"), "replaced")
               .agg(F.sum("n").alias("n"), F.sum("cents").alias("cents")))
    holds = (F.col("since") <= F.col("arrival")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("arrival")))
    totals = (periods.join(bounded_broadcast(arrivals), holds).groupBy("file_name", "landed_at", "arrival", "pickup_month")
              .agg(F.sum("n").alias("row_count"), cents_to_amount(F.sum("cents")).alias("total_amount_sum")))
    # A month that is known stays known, so its row before is that of the arrival before.
    before = F.lag("total_amount_sum").over(Window.partitionBy("pickup_month").orderBy("arrival"))
    return totals.select("file_name", "landed_at", "pickup_month", "row_count", "total_amount_sum", before.alias("previous_amount_sum"))


# ---------------------------------------------------------------- withdrawing a file

def _written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of this run, for steps that would each find them again."""
    spark = rows.sparkSession
    path = run_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keys_in_several_files(rows: DataFrame) -> DataFrame:
    """``_key`` of the rows that stand in more than one file, and the first of these files by name.

    Files are compared by number, which keeps the grouping small and free of sorting. The
    keys are written once, as each step of a withdrawal reads them.
    """
    spark = rows.sparkSession
    files = file_ranks(spark, sorted(r[0] for r in rows.select("source_file").distinct().collect() if r[0] is not None))
    ranked = rows.select(KEY, "source_file").join(F.broadcast(files), F.col("source_file") == F.col("filename"))
    several = ranked.groupBy(F.col(KEY).alias("_key")).agg(F.min("rank").alias("rank"), F.max("rank").alias("_last"))
    found = several.where(F.col("rank") < F.col("_last")).join(F.broadcast(files), "rank").select("_key", F.col("filename").alias("_first"))
    return _written_once(found, "keys_in_several_files")


def _first_rows(rows: DataFrame, several: DataFrame) -> DataFrame:
    """Rows that stand in the first file, by name, that holds their key.

    Most keys stand in one file only, so whole rows are not moved unless the other keys are many.
    """
    later = (F.col(KEY) == F.col("_key")) & (F.col("source_file") > F.col("_first"))
    return rows.where(F.col("source_file").isNotNull()).join(bounded_broadcast(several), later, "left_anti")


def withdraw_file(stored: DataFrame, delivered: DataFrame, file_name: str, several: DataFrame | None = None) -> DataFrame:
    """``stored`` without the rows of a file, and with the later rows that it had kept out.

    Only keys that the withdrawn file had brought and that stand in another file too can
    return, so of ``delivered``, all files' rows with their keys, no others are compared.
    These rows are few, so they are written once instead of reading all files twice.
    ``several`` are the ``keys_in_several_files`` of ``delivered``, if known.
    """
    several = keys_in_several_files(delivered) if several is None else several
    brought = stored.where(F.col("source_file") == file_name).select(KEY)
    own = _written_once(brought.join(bounded_broadcast(several), F.col(KEY) == F.col("_key"), "left_semi").distinct(), "withdrawn_keys")
    skipped = _written_once(delivered.where(F.col("source_file") != file_name).join(bounded_broadcast(own), KEY, "left_semi"), "skipped_rows")
    first = skipped.groupBy(F.col(KEY).alias("_key")).agg(F.min("source_file").alias("_first"))
    returned = skipped.join(first, (F.col(KEY) == F.col("_key")) & (F.col("source_file") == F.col("_first")), "left_semi")
    return stored.where(F.col("source_file") != file_name).unionByName(returned)


def withdraw_trip_file(spark: SparkSession, root: str, file_name: str = "yellow_tripdata_2019-03.parquet",
                       table_path: str | None = None) -> DataFrame:
    """Take a wrongly delivered file out of the stored trip table, as if it had never been loaded.

    The table is first built from all files in order of their names. The changed table is
    published as its next version: until then, readers see the old one.
    """
    path = table_path or table_folder(spark, "loaded_yellow_trips")
    delivered = with_row_key_hex(yellow_trips(spark, root), "yellow")
    several = keys_in_several_files(delivered)
    publish_table(_first_rows(delivered, several), path)
    return publish_table(withdraw_file(current_table(spark, path, delivered.schema), delivered, file_name, several), path)


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

PEAK_TRIPS_UNDER_WAY_SQL = """
WITH trips AS (
  SELECT DISTINCT 'yellow' AS taxi_type, CAST(VendorID AS DOUBLE) AS vendor, tpep_pickup_datetime AS a,
         tpep_dropoff_datetime AS b, PULocationID, DOLocationID FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
  UNION ALL
  SELECT DISTINCT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
  FROM green_trips WHERE lpep_dropoff_datetime > lpep_pickup_datetime),
changes AS (
  SELECT taxi_type, a AS moment, 1 AS change FROM trips UNION ALL SELECT taxi_type, b, -1 FROM trips
  UNION ALL
  SELECT taxi_type, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)), 0 FROM trips),
counted AS (
  SELECT taxi_type, moment, sum(sum(change)) OVER (PARTITION BY taxi_type ORDER BY moment) AS n
  FROM changes GROUP BY taxi_type, moment)
SELECT taxi_type, CAST(moment AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM counted GROUP BY taxi_type, day HAVING max(n) > 0
"""

REVENUE_RESTATEMENT_HISTORY_SQL = f"""
WITH arrivals AS (
  SELECT file_name, landed_at, row_number() OVER (ORDER BY landed_at, file_name) AS arrival
  FROM landed_files WHERE taxi_type = 'yellow' AND file_format = 'parquet'),
known AS (
  SELECT DISTINCT * FROM (
    SELECT now.file_name AS after_file, now.landed_at, now.arrival, t.*
    FROM arrivals now JOIN arrivals past ON past.arrival <= now.arrival JOIN yellow_trips t ON t.source_file = past.file_name
    QUALIFY t.source_file = max(t.source_file) OVER (PARTITION BY now.arrival, {", ".join(f"t.{c}" for c in TRIP_KEY)}))),
totals AS (
  SELECT after_file AS file_name, landed_at, arrival, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
         count(*) AS row_count, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount_sum
  FROM known GROUP BY ALL)
SELECT t.file_name, t.landed_at, t.pickup_month, t.row_count, t.total_amount_sum, p.total_amount_sum AS previous_amount_sum
FROM totals t LEFT JOIN totals p ON p.arrival = t.arrival - 1 AND p.pickup_month IS NOT DISTINCT FROM t.pickup_month
"""

WITHDRAW_TRIP_FILE_SQL = f"""
SELECT * FROM ({TRIP_FINGERPRINT_HEX_SQL}) WHERE source_file <> 'yellow_tripdata_2019-03.parquet'
QUALIFY source_file = min(source_file) OVER (PARTITION BY unique_row_id)
"""
