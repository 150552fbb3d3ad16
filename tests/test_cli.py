"""The job registry and the command line."""

import inspect

from farebox.__main__ import main


def test_command_line_writes_a_job_result(spark, sf001, tmp_path):
    out = tmp_path / "result"
    assert main(["top_revenue_pickup_zone", sf001, "--out", str(out), "--param", "day=2019-02-18"]) == 0
    assert spark.read.parquet(str(out)).columns == ["pickup_zone", "total_amount_sum"]
