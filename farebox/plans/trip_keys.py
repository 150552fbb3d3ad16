"""Per-row derived columns: fingerprints and calendar parts of typed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.functions.fingerprint import (fingerprint_binary, fingerprint_hex, key_fields,
                                           with_row_key_binary, with_row_key_hex)
from farebox.sources.tables import yellow_trips


def trip_fingerprint_hex(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip with the seven-field hex key of the row-profile merge."""
    return with_row_key_hex(yellow_trips(spark, root), "yellow")


def trip_fingerprint_binary(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip's five key fields and fare with the 16-byte warehouse key."""
    t = yellow_trips(spark, root)
    keyed = with_row_key_binary(t, "yellow")
    return keyed.select("unique_row_id", "source_file", *key_fields("yellow")[:5], "fare_amount")


def trip_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Pickup date, pickup month number and drop-off date of every yellow trip."""
    t = yellow_trips(spark, root)
    return t.select("source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    F.to_date("tpep_pickup_datetime").alias("pickup_date"),
                    F.month("tpep_pickup_datetime").alias("pickup_month"),
                    F.to_date("tpep_dropoff_datetime").alias("dropoff_date"))


def fingerprint_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Five-field keys under which rows carry more than one seven-field key.

    These are trips re-sent with another fare or distance: the warehouse merge
    keeps only the first, the row merge keeps both. Rows that share the five fields
    can only differ in the other key if their fares or distances differ, so a first
    grouping on the smallest and largest of both leaves few keys to compare. Distinct
    counts are planned as a two-level aggregation, so a key shared by many rows is
    collapsed map-side before any shuffle.
    """
    t = yellow_trips(spark, root)
    cols = key_fields("yellow")
    keyed = t.select(fingerprint_binary(t, cols[:5]).alias("k5"), "fare_amount", "trip_distance",
                     F.unhex(fingerprint_hex(t, cols)).alias("k7"), "source_file")
    differs = F.lit(False)
    for c in cols[5:]:
        differs = differs | (F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1)
    varied = keyed.groupBy("k5").agg(differs.alias("differs")).where("differs").select("k5")
    keyed = keyed.select("k5", "k7", "source_file").join(varied, "k5", "left_semi")
    per_key = keyed.groupBy("k5").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("k7").alias("hex_key_count"),
        F.countDistinct("source_file").alias("file_count"))
    return (per_key.where(F.col("hex_key_count") > 1)
                   .select(F.lower(F.hex("k5")).alias("key_hex"), "row_count", "hex_key_count",
                           "file_count"))


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

def _plain(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' ELSE "
            f"regexp_replace(CAST(CAST({c} AS DECIMAL(38,9)) AS VARCHAR), '\\.?0+$', '') END")


def _text(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '')"


def _time(c: str) -> str:
    return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), '')"


_FIVE = " || ".join([_text("VendorID"), _time("tpep_pickup_datetime"), _time("tpep_dropoff_datetime"),
                     _text("PULocationID"), _text("DOLocationID")])
_SEVEN = " || ".join([_FIVE, _plain("fare_amount"), _plain("trip_distance")])

TRIP_FINGERPRINT_HEX_SQL = f"SELECT md5({_SEVEN}) AS unique_row_id, * FROM yellow_trips"

TRIP_FINGERPRINT_BINARY_SQL = f"""
SELECT unhex(md5({_FIVE})) AS unique_row_id, source_file, VendorID, tpep_pickup_datetime,
       tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount
FROM yellow_trips
"""

TRIP_TIME_PARTS_SQL = """
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM yellow_trips
"""

FINGERPRINT_DISAGREEMENTS_SQL = f"""
SELECT lower(hex(k5)) AS key_hex, count(*) AS row_count, count(DISTINCT k7) AS hex_key_count,
       count(DISTINCT source_file) AS file_count
FROM (SELECT unhex(md5({_FIVE})) AS k5, md5({_SEVEN}) AS k7, source_file FROM yellow_trips)
GROUP BY k5 HAVING count(DISTINCT k7) > 1
"""
