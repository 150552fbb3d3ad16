"""The tip model against a dense least-squares solve, plus explanation and export."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.models.linear import fit_linear, load_model, save_model
from farebox.plans import tip
from farebox.session import run_folder


@pytest.fixture(scope="module")
def model(spark, sf001):
    return tip.fit_tip_model(spark, sf001)


def dense_solution(train, rows):
    """Least squares on an explicit design in an orthonormal basis of the constraints."""
    means = {c: train[c].astype(float).mean() for c in tip.NUMERIC}
    vocab = {c: sorted(train[c].dropna().unique()) for c in tip.CATEGORICAL}

    def design(df):
        blocks = [np.ones((len(df), 1))]
        blocks += [(df[c].astype(float).fillna(means[c]) - means[c]).to_numpy()[:, None] for c in tip.NUMERIC]
        blocks += [np.stack([(df[c] == v).to_numpy(float) for v in vocab[c]], 1) for c in tip.CATEGORICAL]
        return np.hstack(blocks)

    x = design(train)
    cons, off = [], 1 + len(tip.NUMERIC)
    for c in tip.CATEGORICAL:
        row = np.zeros(x.shape[1])
        for i, v in enumerate(vocab[c]):
            row[off + i] = (train[c] == v).sum()
        off += len(vocab[c])
        cons.append(row)
    _, _, vh = np.linalg.svd(np.array(cons))
    basis = vh[len(cons):].T
    z, *_ = np.linalg.lstsq(x @ basis, train["tip_amount"].to_numpy(float), rcond=None)
    return design(rows) @ (basis @ z)


def test_predictions_match_dense_least_squares(spark, sf001, model):
    rows = tip.with_split(tip.labelled_rows(spark, sf001)).toPandas()
    want = dense_solution(rows[rows.split == "train"], rows)
    got = model.predict(tip.labelled_rows(spark, sf001)).toPandas()["predicted_tip_amount"].to_numpy()
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6)


def test_attributions_add_up_and_are_ranked(spark, sf001, model):
    rows = model.explain(tip.labelled_rows(spark, sf001)).limit(300).collect()
    for r in rows:
        assert r["approximation_error"] < 1e-9
        attrs = [a["attribution"] for a in r["top_feature_attributions"]]
        assert len(attrs) == 3 and all(abs(a) >= abs(b) for a, b in zip(attrs, attrs[1:]))
        assert r["prediction_value"] == r["predicted_tip_amount"]


def test_unseen_and_null_inputs_score(spark, model):
    # Made-up instances: an unseen zone, an unseen payment code and all-null inputs.
    df = spark.createDataFrame([(None, None, "999", None, "6", None, None), (1, 2.0, "132", "264", "1", 10.0, 0.0)],
                               "passenger_count bigint, trip_distance double, PULocationID string, "
                               "DOLocationID string, payment_type string, fare_amount double, tolls_amount double")
    preds = [r[0] for r in model.predict(df).select("predicted_tip_amount").collect()]
    assert all(math.isfinite(p) for p in preds)
    assert preds[0] == pytest.approx(model.baseline)


def test_export_reload_scores_identically(spark, sf001, model):
    folder = f"{run_folder(spark, 'test_models')}/tip_model"
    save_model(spark, model, folder, version=1)
    save_model(spark, model, folder, version=1)
    reloaded = load_model(spark, folder, version=1)
    rows = tip.labelled_rows(spark, sf001)
    a = model.predict(rows).select("predicted_tip_amount").collect()
    b = reloaded.predict(rows).select("predicted_tip_amount").collect()
    assert all(x[0] == pytest.approx(y[0], rel=1e-12, abs=1e-12) for x, y in zip(a, b))
    vocab = spark.read.text(f"{folder}/1/assets/payment_type").collect()
    assert sorted(r[0] for r in vocab) == sorted(model.category_weights["payment_type"])


def test_evaluation_measures(spark, sf001, model):
    got = tip.tip_model_evaluate(spark, sf001).first()
    pdf = model.predict(tip.labelled_rows(spark, sf001)).toPandas()
    r = pdf["tip_amount"] - pdf["predicted_tip_amount"]
    y = pdf["tip_amount"]
    assert got["mean_absolute_error"] == pytest.approx(r.abs().mean(), rel=1e-9)
    assert got["median_absolute_error"] == pytest.approx(float(np.median(r.abs())), rel=1e-12)
    assert got["r2_score"] == pytest.approx(1 - (r ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    assert got["explained_variance"] == pytest.approx(1 - r.var(ddof=0) / y.var(ddof=0), rel=1e-9)


def test_scoring_requests_sets_unreadable_bodies_aside(spark, model):
    # Made-up request bodies, including a cut-off one and one without instances.
    reqs = spark.createDataFrame([
        (1, '{"instances": [{"passenger_count": 3, "trip_distance": 4.75, "PULocationID": "41", '
            '"DOLocationID": "88", "payment_type": 2, "fare_amount": 17.5, "tolls_amount": 6.12}, {}]}'),
        (2, '{"instances": []}'), (3, '{"instances": [{"passenger_count"'), (4, '{"other": 1}')],
        "request_id bigint, body string").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    scored = tip.score_requests(model, reqs).collect()
    assert [(r["request_id"], r["instance_index"]) for r in scored] == [(1, 0), (1, 1)]
    assert scored[0]["payment_type"] == "2" and math.isfinite(scored[1]["predicted_tip_amount"])
    assert sorted(r["request_id"] for r in tip.unreadable_requests(reqs).collect()) == [3, 4]


def test_penalty_mapping():
    assert tip.penalty_params(0.0, 0.0, 100, 2.0) == (0.0, 0.0)
    reg, mix = tip.penalty_params(10.0, 0.0, 100, 2.0)
    assert reg == pytest.approx(0.1) and mix == 1.0
    reg, mix = tip.penalty_params(0.0, 5.0, 100, 2.0)
    assert reg == pytest.approx(0.1) and mix == 0.0


def test_tuning_trials(spark, sf001):
    rows = tip.tip_model_tune(spark, sf001, trials=4, parallelism=2).collect()
    assert [r["trial"] for r in rows] == [0, 1, 2, 3]
    assert all(0.0 <= r["l1_reg"] <= 20.0 and r["l2_reg"] in (0.0, 0.1, 1.0, 10.0) for r in rows)
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["eval_mean_squared_error"] == min(r["eval_mean_squared_error"] for r in rows)
    again = tip.tip_model_tune(spark, sf001, trials=4, parallelism=2).collect()
    assert [(r["l1_reg"], r["l2_reg"]) for r in again] == [(r["l1_reg"], r["l2_reg"]) for r in rows]


def made_up_trips(spark, values: int, rows: int):
    """Rows with a known effect per value of ``a``, some values and numbers missing."""
    return spark.range(rows).selectExpr(
        f"if(id % 97 = 0, null, concat('v', id % {values})) a", "concat('w', pmod(hash(id), 7)) b", "pmod(hash(id, 1), 1000) / 100 x",
        "if(id % 31 = 0, null, pmod(hash(id, 2), 50)) z", f"pmod(hash(id % {values}), 11) + pmod(hash(id), 7) * 0.5 + id % 5 y")


def test_iterative_solution_equals_the_direct_one(spark):
    rows = made_up_trips(spark, 40, 3000).persist()
    direct, iterative = (fit_linear(rows, "y", ["x", "z"], ["a", "b"], limit).predict(rows).toPandas()["predicted_y"]
                         for limit in (1000, 1))
    np.testing.assert_allclose(iterative, direct, atol=1e-8)


def test_very_many_categories_fit(spark):
    rows = made_up_trips(spark, 100_000, 400_000)
    model = fit_linear(rows, "y", ["x"], ["a", "b"])
    assert len(model.category_weights["a"]) == 100_000
    # At the least squares solution the errors of each value's rows add up to nothing, but for the centring.
    error = model.predict(rows).where("a is not null").groupBy("b").agg(F.avg(F.col("y") - F.col("predicted_y")).alias("e"))
    assert max(abs(r["e"]) for r in error.collect()) < 0.05


def test_one_fit_serves_all_jobs_until_the_rows_change(spark, sf0001, tmp_path, monkeypatch):
    fits = []
    monkeypatch.setattr(tip, "fit_linear", lambda *args: fits.append(1) or fit_linear(*args))
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").where("passenger_count < 5")
    for name, rows in (("one", trips), ("same", trips.orderBy("total_amount")), ("other", trips.where("fare_amount < 40"))):
        rows.write.parquet(str(tmp_path / name / "yellow_trips.parquet"))
        tip.tip_model_predict(spark, str(tmp_path / name)).collect()
        tip.tip_model_evaluate(spark, str(tmp_path / name)).collect()
    assert len(fits) == 2


def test_missing_categories_add_nothing_to_the_tuned_model(spark, odd):
    _, model = tip.search_penalties(spark, odd, 1, 1, (0.0, 0.0), (0.0,), 7)
    # Made-up rows: no categories, and values never seen in training.
    rows = spark.createDataFrame([(1, 2.0, None, None, None, 10.0, 0.0), (1, 2.0, "999", "999", "9", 10.0, 0.0)],
                                 "passenger_count bigint, trip_distance double, PULocationID string, "
                                 "DOLocationID string, payment_type string, fare_amount double, tolls_amount double")
    scored = model.transform(tip._with_numbers_as_double(rows)).select("predicted_tip_amount").collect()
    weights = model.stages[-1]
    want = weights.intercept + float(np.dot(weights.coefficients[:4], [1, 2.0, 10.0, 0.0]))
    assert [r[0] for r in scored] == pytest.approx([want, want])
