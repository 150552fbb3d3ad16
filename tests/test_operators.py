"""Distributed ordinals, order statistics and top-k against brute force."""

import numpy as np
import pytest
from pyspark.sql import Window, functions as F

from farebox.operators import quantiles
from farebox.operators.ordinal import dense_ordinal


def test_dense_ordinal_matches_row_number_with_a_hot_group(spark):
    rows = [("hot", i * 3) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(6000)] + [(None, 5), (None, 1)]
    df = spark.createDataFrame(rows, "g string, n long").repartition(5)
    got = {(r["g"], r["n"]): r["i"] for r in dense_ordinal(df, "g", ["n"], "i", num_partitions=6).collect()}
    w = Window.partitionBy("g").orderBy("n")
    want = {(r["g"], r["n"]): r["i"] for r in df.select("g", "n", (F.row_number().over(w) - 1).alias("i")).collect()}
    assert got == want


def test_kth_smallest_narrows_exactly(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "COLLECT_LIMIT", 50)
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=4000), np.full(500, 3.0), [1e9, -1e9]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(4)
    ordered = np.sort(values)
    ks = [0, 1, len(values) // 2, len(values) - 1, 4200]
    assert quantiles.kth_smallest(df, "x", ks) == [float(ordered[k]) for k in ks]


def test_median_between_two_heavy_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "COLLECT_LIMIT", 10)
    df = spark.createDataFrame([(1.0,)] * 700 + [(2.0,)] * 700 + [(float(v),) for v in range(3, 40)] +
                               [(-float(v),) for v in range(37)], "x double").repartition(3)
    assert quantiles.exact_median(df, "x") == 1.5


def test_order_statistics_never_collect_more_than_the_limit(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "COLLECT_LIMIT", 50)
    sizes, sort = [], np.sort
    monkeypatch.setattr(quantiles.np, "sort", lambda values: sizes.append(len(values)) or sort(values))
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_011).cast("double").alias("x"))
    quantiles.kth_smallest(df, "x", [0, 9_999, 15_000])
    assert len(sizes) <= 3 and max(sizes, default=0) <= 50


def test_number_text_does_not_depend_on_ansi_mode(spark):
    from farebox.functions.text_forms import plain_number
    df = spark.createDataFrame([(0.0,), (-0.0,), (12.5,), (-3.0,)], "x double")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r[0] for r in df.select(plain_number(F.col("x"))).collect()] == ["0", "0", "12.5", "-3"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (10.0,)], "x double")
    assert quantiles.exact_median(df, "x") == 3.0
