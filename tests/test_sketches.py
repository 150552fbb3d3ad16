"""Approximate per-file answers stay within their stated error of the exact ones."""

import math

import numpy as np
import pandas as pd
import pytest

from farebox.plans import audits, trip_keys


def test_distinct_key_estimates_within_two_percent(spark, sf001):
    est = {r["source_file"]: r for r in audits.approx_distinct_trip_keys(spark, sf001).collect()}
    keyed = trip_keys.trip_fingerprint_binary(spark, sf001).toPandas()
    keyed["k"] = keyed["unique_row_id"].map(bytes)
    for f, g in keyed.groupby("source_file"):
        exact = g["k"].nunique()
        got = est[f]["approx_distinct_keys"]
        assert est[f]["row_count"] == len(g)
        assert abs(got - exact) <= max(1, 0.02 * exact), (f, got, exact)
        assert 1 <= got <= len(g)


def test_quantiles_are_values_within_one_percent_of_rank(spark, sf001):
    got = {r["source_file"]: r for r in audits.approx_fare_distance_quantiles(spark, sf001).collect()}
    trips = pd.read_parquet(f"{sf001}/yellow_trips.parquet", columns=["source_file", "trip_distance", "fare_amount"])
    for f, g in trips.groupby("source_file"):
        for col, prefix in (("trip_distance", "distance"), ("fare_amount", "fare")):
            values = np.sort(g[col].dropna().to_numpy())
            n = len(values)
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = got[f][f"{prefix}_{name}"]
                target = math.ceil(q * n)
                ranks = np.flatnonzero(values == v) + 1
                assert len(ranks), (f, col, v)
                assert min(abs(r - target) for r in ranks) <= 0.01 * n, (f, col, name)


def test_feature_info_medians_within_one_percent_of_rank(spark, sf001):
    from farebox.plans import tip
    info = {r["input"]: r for r in tip.tip_model_feature_info(spark, sf001).collect()}
    train = tip.with_split(tip.labelled_rows(spark, sf001)).where("split = 'train'").toPandas()
    for c in tip.NUMERIC:
        values = np.sort(train[c].dropna().astype(float).to_numpy())
        n = len(values)
        ranks = np.flatnonzero(values == info[c]["median"]) + 1
        assert min(abs(r - math.ceil(n / 2)) for r in ranks) <= 0.01 * n
        assert info[c]["mean"] == pytest.approx(values.mean(), rel=1e-9)
        assert info[c]["stddev"] == pytest.approx(values.std(ddof=1), rel=1e-9)
        assert info[c]["null_count"] == train[c].isna().sum()
    for c in tip.CATEGORICAL:
        assert info[c]["category_count"] == train[c].dropna().nunique()
