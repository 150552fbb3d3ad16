"""Reading the input tables of a folder.

Every table is one Parquet dataset named ``{root}/{name}.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def green_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "green_trips")


def taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def trip_file_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_file_lines")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def trips(spark: SparkSession, root: str, taxi: str) -> DataFrame:
    if taxi == "yellow":
        return yellow_trips(spark, root)
    if taxi == "green":
        return green_trips(spark, root)
    raise ValueError(f"unknown taxi type {taxi!r}")
