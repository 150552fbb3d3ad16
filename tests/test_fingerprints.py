"""Canonical text forms and the two row fingerprints."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from farebox.functions.fingerprint import with_row_key_binary, with_row_key_hex
from farebox.functions.text_forms import plain_number

SCHEMA = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID bigint, DOLocationID bigint, fare_amount double, trip_distance double")
T0 = dt.datetime(2019, 1, 1, 10, 0, 0)
T1 = dt.datetime(2019, 1, 1, 10, 5, 0)


def test_plain_numbers(spark):
    values = [12.0, 11.5, 0.0, -0.0, -2.5, 1e7, 0.1, 100.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number(F.col("x"))).collect()]
    assert got == ["12", "11.5", "0", "0", "-2.5", "10000000", "0.1", "100", None]


def test_hex_key_matches_md5_of_texts(spark):
    df = spark.createDataFrame([(1, T0, T1, 132, 18, 9.0, 1.06)], SCHEMA)
    key = with_row_key_hex(df, "yellow").first()["unique_row_id"]
    text = "1" + "2019-01-01 10:00:00" + "2019-01-01 10:05:00" + "132" + "18" + "9" + "1.06"
    assert key == hashlib.md5(text.encode()).hexdigest()


def test_zone_pairs_collide_without_separator(spark):
    df = spark.createDataFrame([(1, T0, T1, 1, 23, 5.0, 1.0), (1, T0, T1, 12, 3, 5.0, 1.0)], SCHEMA)
    keys = {r[0] for r in with_row_key_hex(df, "yellow").collect()}
    assert len(keys) == 1


def test_all_null_fields_give_md5_of_empty_text(spark):
    df = spark.createDataFrame([(None,) * 7], SCHEMA)
    assert with_row_key_hex(df, "yellow").first()[0] == hashlib.md5(b"").hexdigest()
    assert bytes(with_row_key_binary(df, "yellow").first()[0]) == hashlib.md5(b"").digest()


def test_binary_key_ignores_fare(spark):
    df = spark.createDataFrame([(1, T0, T1, 1, 2, 5.0, 1.0), (1, T0, T1, 1, 2, 7.5, 1.0)], SCHEMA)
    assert len({bytes(r[0]) for r in with_row_key_binary(df, "yellow").collect()}) == 1
    assert len({r[0] for r in with_row_key_hex(df, "yellow").collect()}) == 2


def test_keys_ignore_the_session_time_zone(spark):
    # A made-up trip picked up inside a daylight-saving gap of the session zone.
    df = spark.createDataFrame([(1, dt.datetime(2019, 3, 10, 2, 30, 0), dt.datetime(2019, 3, 10, 3, 5, 0),
                                 132, 18, 9.0, 1.06)], SCHEMA)
    text = "1" + "2019-03-10 02:30:00" + "2019-03-10 03:05:00" + "132" + "18" + "9" + "1.06"
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert with_row_key_hex(df, "yellow").first()["unique_row_id"] == hashlib.md5(text.encode()).hexdigest()
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
