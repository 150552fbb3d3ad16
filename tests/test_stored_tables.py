"""Replacing tables safely, and merging their small files."""

import pytest
from pyspark.sql import functions as F

from farebox.plans import compaction
from farebox.session import run_folder
from farebox.sinks.versions import current_table, publish_table, superseded_versions


def test_failed_write_leaves_the_old_table(spark):
    path = run_folder(spark, "versions")
    publish_table(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_table(broken, path)
    assert current_table(spark, path).count() == 5
    for n in (6, 7, 8):
        assert publish_table(spark.range(n), path).count() == n
    assert current_table(spark, path).count() == 8
    assert len(superseded_versions(spark, path)) == 1
    with pytest.raises(FileNotFoundError):
        current_table(spark, f"{path}/nothing")


def test_small_partitions_share_writing_tasks():
    assert compaction.writing_tasks([(40, 1), (250, 3), (50, 1), (30, 1), (100, 1)], 100) == ([0, 1, 0, 4, 5], 6)
