"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage: when an executor is lost, later steps read the
table again instead of repeating the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.session import run_folder


class Staging:
    """Tables that one run of a job writes, reads back and may drop again."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._written = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return a DataFrame that reads it."""
        self._written += 1
        path = f"{self.folder}/{self._written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``store`` returned once nothing reads it any more."""
        jvm = self.spark._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in {name.rpartition("/")[0] for name in table.inputFiles()}:
            if f"/{self.folder.rpartition('/')[2]}/" in f"{folder}/":
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(conf).delete(path, True)
