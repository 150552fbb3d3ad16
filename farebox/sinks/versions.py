"""Tables that are replaced without ever being half written.

A table keeps its folder. Each replacement adds files whose names begin with the name
of its version, and marks the version as published at the very end, by creating one
empty hidden file. Readers take only the files of the newest published version, so a
job that fails while it writes leaves the table as it was. Programs that read the
folder without this module need the options of ``newest_files``.

The version before the newest stays for readers that are still busy with it. Older
ones are deleted if this process wrote them; ``superseded_versions`` lists the others.
One writer at a time may replace a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PUBLISHED = "_published-"
_written: dict[str, int] = {}  # versions written by this process, with the number of their partition columns


def _hadoop(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _published(spark: SparkSession, path: str) -> list[str]:
    """Names of the published versions, oldest first."""
    folder, files = _hadoop(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(name.removeprefix(PUBLISHED) for name in names if name.startswith(PUBLISHED))


def _files_of(version: str) -> dict[str, str]:
    return {"pathGlobFilter": f"{version}-*"}


def _delete_own(spark: SparkSession, path: str, version: str) -> None:
    levels = _written.pop(f"{path}/{version}", None)
    if levels is None:
        return
    marker, files = _hadoop(spark, f"{path}/{PUBLISHED}{version}")
    files.delete(marker, False)
    pattern, _ = _hadoop(spark, f"{path}/{'*/' * levels}{version}-*")
    for status in files.globStatus(pattern) or []:
        files.delete(status.getPath(), False)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the whole content of the table at ``path`` and return the stored rows."""
    spark, path, partition_by = df.sparkSession, path.rstrip("/"), partition_by or []
    names = _published(spark, path)
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    version = f"version-{number:010d}-{uuid.uuid4().hex[:8]}"
    _written[f"{path}/{version}"] = len(partition_by)
    try:
        df.write.mode("append").option("mapreduce.output.basename", version).partitionBy(*partition_by).parquet(path)
        marker, files = _hadoop(spark, f"{path}/{PUBLISHED}{version}")
        files.createNewFile(marker)
    except BaseException:
        _delete_own(spark, path, version)
        raise
    for old in superseded_versions(spark, path)[:-1]:
        _delete_own(spark, path, old)
    return spark.read.schema(df.schema).options(**_files_of(version)).parquet(path)


def newest_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Options with which Spark reads only the newest published version from the table's folder."""
    versions = _published(spark, path.rstrip("/"))
    if not versions:
        raise FileNotFoundError(f"no published table at {path}")
    return _files_of(versions[-1])


def current_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest published version of the table at ``path``."""
    reader = spark.read.options(**newest_files(spark, path))
    return (reader.schema(schema) if schema else reader).parquet(path)


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of published versions that a newer one has replaced, oldest first; their files' names begin with them."""
    return _published(spark, path.rstrip("/"))[:-1]
