"""Files that land in several parts load as if each had landed in one piece."""

import datetime as dt

from farebox.plans import ingest
from farebox.streaming.file_loads import  streamed_rejects, streamed_rows

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
JAN, FEB = "yellow_tripdata_2019-01.csv", "yellow_tripdata_2019-02.csv"


def trip(minute: int) -> str:
    """A made-up trip line; equal minutes give equal keys."""
    return f"1,2019-01-05 08:{minute:02d}:00,2019-01-05 09:00:00,1,2.5,1,N,10,20,1,9.5,0,0.5,1,0,0.3,11.3,2.5"


def land(spark, folder, rows):
    spark.createDataFrame(rows, "source_file string, line_no bigint, line string").coalesce(1) \
         .write.mode("append").parquet(folder)


def listed(spark, names=(JAN, FEB)):
    """The list of landed files; January landed first."""
    return spark.createDataFrame(
        [(name, "yellow", name[-11:-4], "csv", dt.datetime(2019, 2 + (name == FEB), 1), HEADER) for name in names],
        "file_name string, taxi_type string, period string, file_format string, landed_at timestamp_ntz, "
        "header_line string")


def contents(spark, target):
    """The loaded rows and the rejected lines, in short."""
    rows = sorted((r["filename"], r["tpep_pickup_datetime"].minute) for r in streamed_rows(spark, target).collect())
    seen = spark.table(target.name)
    assert seen.columns == target.schema.fieldNames() and seen.count() == len(rows)
    return rows, sorted((r["source_file"], r["line_no"]) for r in streamed_rejects(spark, target).collect())


def test_reload_of_a_corrected_file_clears_its_quarantine(spark, tmp_path):
    # Made-up rejected lines of two files; the first file is then loaded without any.
    path = str(tmp_path / "quarantine")
    bad = spark.createDataFrame([(JAN, 2, "blank", ""), (FEB, 5, "bad_value", "x")],
                                "source_file string, line_no bigint, reason string, line string")
    ingest.write_quarantine(bad, path, [JAN, FEB])
    ingest.write_quarantine(bad.where("false"), path, [JAN])
    assert [tuple(r) for r in ingest.read_quarantine(spark, path).collect()] == [(FEB, 5, "bad_value", "x")]
