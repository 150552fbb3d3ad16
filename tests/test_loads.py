"""Repeatable loads: reruns add nothing and a backfill equals month-by-month loads."""

import pytest
from pyspark.sql import functions as F

from farebox.operators.joins import insert_only_rows
from farebox.plans import ingest


def test_merge_keeps_repeats_inside_a_batch(spark):
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "unique_row_id string, v int")
    target = spark.createDataFrame([("b",)], "unique_row_id string")
    got = sorted(r["v"] for r in insert_only_rows(batch, target).collect())
    assert got == [1, 2, 4]


def test_strict_scan_fails_on_a_bad_line(spark, sf001):
    with pytest.raises(ValueError, match="bad line in yellow_tripdata_2019-01.csv at line"):
        ingest.csv_scan_strict(spark, sf001, "yellow_tripdata_2019-01.csv").limit(3)


def test_replaced_table_keeps_its_place(spark, sf0001):
    first = ingest.ingest_zone_lookup(spark, sf0001).inputFiles()
    second = ingest.ingest_zone_lookup(spark, sf0001)
    assert {f.rpartition("/")[0] for f in first} == {f.rpartition("/")[0] for f in second.inputFiles()}
    assert second.count() == 265


def test_strict_scan_of_a_file_that_never_landed(spark, sf001):
    with pytest.raises(FileNotFoundError):
        ingest.csv_scan_strict(spark, sf001, "yellow_tripdata_2019-05.csv")


def test_ingest_index_is_gap_free_in_line_order(spark, sf001):
    df = ingest.ingest_trip_csv_replace(spark, sf001, "2019-01")
    typed = ingest.csv_scan_typed(spark, sf001).where(F.col("source_file") == "yellow_tripdata_2019-01.csv")
    idx = [r["index"] for r in df.orderBy("index").collect()]
    assert idx == list(range(typed.count()))


def test_period_bounds(spark):
    import datetime as dt
    from farebox.functions.time_parts import in_days, in_period
    times = [dt.datetime(2019, 3, 1, 0, 0), dt.datetime(2019, 3, 15, 12, 0), dt.datetime(2019, 3, 16, 0, 0),
             dt.datetime(2019, 2, 28, 23, 59, 59), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    days = [r[0] for r in df.select(in_days(F.col("t"), "2019-03-01", "2019-03-15")).collect()]
    assert days == [True, True, False, False, None]
    half_open = [r[0] for r in df.select(in_period(F.col("t"), "2019-03-01 00:00:00",
                                                   "2019-03-16 00:00:00")).collect()]
    assert half_open == [True, True, False, False, None]
