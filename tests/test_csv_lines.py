"""Parsing landed CSV lines under the three rule sets, on lines built here."""

import datetime as dt

import pytest

HEADER = "VendorID,tpep_pickup_datetime,passenger_count,fare_amount,store_and_fwd_flag"

# Made-up lines covering each rule: good, blank, surplus and missing fields, wrong
# separator, impossible time, null markers, integral decimals and a carriage return.
LINES = [
    (1, "1,2019-01-01 10:00:00,2,12.5,N"),
    (2, ""),
    (3, "1,2019-01-01 10:00:00,2,12.5,N,extra"),
    (4, "1,2019-01-01 10:00:00,2"),
    (5, "1;2019-01-01 10:00:00;2;12.5;N"),
    (6, "1,2019-05-31 25:61:07,2,12.5,N"),
    (7, "N/A,2019-01-01 10:00:00,,NaN, Y "),
    (8, "2.0,2019-01-01 10:00:00,1.0,7,N"),
    (9, "2,2019-01-01 10:00:00,3,1e5,N\r"),
    (10, "\r"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([("f.csv", n, t) for n, t in LINES], "source_file string, line_no bigint, line string")


@pytest.fixture()
def files(spark):
    # The header order differs from the output order on purpose.
    header = "fare_amount,VendorID,tpep_pickup_datetime,passenger_count,store_and_fwd_flag"
    return spark.createDataFrame([("f.csv", "yellow", "2019-01", "csv", dt.datetime(2019, 2, 1), HEADER),
                                  ("g.csv", "yellow", "2019-02", "csv", dt.datetime(2019, 3, 1), header)],
                                 "file_name string, taxi_type string, period string, file_format string, "
                                 "landed_at timestamp_ntz, header_line string")


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


# Made-up texts of an integer, a time and a decimal field, and the rule sets that accept them.
FIELDS = [("+7", "2019-01-01 10:00:00", "5.", "FRAME ROW"), ("7.", "2019-01-01 10:00:00", ".5", "FRAME"), ("7.50", "", "", ""),
          ("nan", "NULL", "NA", "FRAME"), ("", "", "", "FRAME ROW"), ("7", "2019-1-01 10:00:00", "1", ""), ("7", "", "1d", ""),
          ("2147483648", "", "1", ""), (" 7", "", "1", ""), ("7", "2019-02-30 10:00:00", "1", ""), ("7", "", "Infinity", ""),
          ("7-", "", "1", ""), ("7", "2019-01-01 10:00:00.5", "1", ""), ("-7", "", "-0.0", "FRAME ROW")]


def test_inferred_scan_types(spark, sf001):
    from farebox.plans.ingest import csv_scan_inferred
    df = csv_scan_inferred(spark, sf001, "green")
    types = dict(df.dtypes)
    assert types["lpep_pickup_datetime"] == "timestamp_ntz"
    assert types["store_and_fwd_flag"] == "string"
    assert types["fare_amount"] == "double"
    assert types["PULocationID"] == "bigint"  # "2.0" style codes still infer as integers
    assert types["ehail_fee"] == "string"     # never filled


def test_inferred_product_documents(spark, sf001):
    from farebox.plans.payloads import product_records, product_records_inferred
    inferred = product_records_inferred(spark, sf001)
    assert {"payload_id", "position", "brand", "price", "tags"} <= set(inferred.columns)
    assert inferred.count() == product_records(spark, sf001).count()


def test_inference_order_and_overrides(spark, tmp_path):
    import os
    from farebox.plans.ingest import csv_scan_inferred
    root = str(tmp_path)
    header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,fare_amount,store_and_fwd_flag,extra"
    # Made-up lines: integral decimals stay integers, one decimal makes a double,
    # an impossible time keeps its column as text unless overridden.
    lines = [("yellow_tripdata_2019-01.csv", 1, "1,2019-01-01 10:00:00,2019-01-01 10:05:00,5,N,NA"),
             ("yellow_tripdata_2019-01.csv", 2, "2.0,2019-01-01 11:00:00,2019-01-01 25:61:00,7.5,Y,"),
             ("yellow_tripdata_2019-01.csv", 3, "1,2019-01-01 12:00:00,2019-01-01 12:30:00,8,N,n/a")]
    spark.createDataFrame(lines, "source_file string, line_no bigint, line string") \
         .write.parquet(os.path.join(root, "trip_file_lines.parquet"))
    spark.createDataFrame([("yellow_tripdata_2019-01.csv", "yellow", "2019-01", "csv", None, header)],
                          "file_name string, taxi_type string, period string, file_format string, "
                          "landed_at timestamp_ntz, header_line string") \
         .write.parquet(os.path.join(root, "landed_files.parquet"))
    inferred = csv_scan_inferred(spark, root, "yellow", overrides={})
    types = dict(inferred.dtypes)
    assert types["VendorID"] == "bigint" and types["fare_amount"] == "double"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"
    assert types["tpep_dropoff_datetime"] == "string"
    assert types["store_and_fwd_flag"] == "string" and types["extra"] == "string"
    assert [r["VendorID"] for r in inferred.orderBy("line_no").collect()] == [1, 2, 1]
    forced = dict(csv_scan_inferred(spark, root, "yellow").dtypes)
    assert forced["tpep_dropoff_datetime"] == "timestamp_ntz"
