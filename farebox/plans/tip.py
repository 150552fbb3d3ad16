"""The tip model: training table, holdout split, fit, inspection, scoring, export.

Features: ``passenger_count``, ``trip_distance``, ``fare_amount`` and
``tolls_amount`` (numbers), ``PULocationID``, ``DOLocationID`` and
``payment_type`` (categories, as text). Label: ``tip_amount``. One month of
yellow trips with a non-zero fare is the training table; a hash of each row's
values puts about a fifth of the rows in an evaluation split, independent of
how the data is partitioned.
"""

from __future__ import annotations

import concurrent.futures
import logging

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.functions.fingerprint import rows_fingerprint
from farebox.functions.text_forms import concat_texts, value_text
from farebox.functions.time_parts import in_period
from farebox.models.linear import LinearModel, fit_linear, load_if_saved, load_model, save_model
from farebox.operators.quantiles import exact_median
from farebox.session import run_folder, table_folder
from farebox.sinks.tables import replace_table
from farebox.sinks.versions import publish_table
from farebox.sources.payloads import explode_records, number, unreadable
from farebox.sources.tables import read_table, yellow_trips

log = logging.getLogger(__name__)

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
LABEL = "tip_amount"
TABLE_COLUMNS = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID",
                 "payment_type", "fare_amount", "tolls_amount", "tip_amount"]
EVAL_BUCKETS = (0, 1)


def training_rows(spark: SparkSession, root: str, start: str = "2019-02-01 00:00:00",
                  end: str = "2019-03-01 00:00:00") -> DataFrame:
    """Trips picked up in ``[start, end)`` with a non-null, non-zero fare."""
    t = yellow_trips(spark, root)
    rows = t.where(in_period(F.col("tpep_pickup_datetime"), start, end) &
                   F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0))
    return rows.select("passenger_count", "trip_distance",
                       F.col("PULocationID").cast("string").alias("PULocationID"),
                       F.col("DOLocationID").cast("string").alias("DOLocationID"),
                       F.col("payment_type").cast("string").alias("payment_type"),
                       "fare_amount", "tolls_amount", "tip_amount")


def tip_training_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Build the training table and store it under its own name, replacing it."""
    path = table_path or table_folder(spark, "tip_training_table")
    table = publish_table(training_rows(spark, root), path)
    table.createOrReplaceTempView("tip_training_table")
    return table


def with_split(df: DataFrame) -> DataFrame:
    """Add ``bucket`` (0-9) and ``split`` from the MD5 of the row's values.

    Row text: the eight values in table order joined by ``|``, null as empty,
    doubles as plain decimals. Equal rows always share a split.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    text = concat_texts([value_text(F.col(c), types[c]) for c in TABLE_COLUMNS], "|")
    bucket = F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(10)).cast("int")
    staged = df.withColumn("bucket", bucket)
    return staged.withColumn("split", F.when(F.col("bucket").isin(*EVAL_BUCKETS), "eval").otherwise("train"))


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with a tip, the rows the model is fitted and scored on."""
    return training_rows(spark, root).where(F.col(LABEL).isNotNull())


def tip_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled training row with its hash bucket and split."""
    return with_split(labelled_rows(spark, root))


def fit_tip_model(spark: SparkSession, root: str) -> LinearModel:
    """The model of the train split of the labelled training rows.

    It is fitted once and kept under a fingerprint of these rows, whatever their order.
    Later jobs load it; changed rows have another fingerprint and get a new fit.
    """
    train = with_split(labelled_rows(spark, root)).where(F.col("split") == "train")
    folder = f"{table_folder(spark, 'fitted_tip_models')}/{rows_fingerprint(train.select(*TABLE_COLUMNS))}"
    kept = load_if_saved(spark, folder)
    if kept is None:
        kept = fit_linear(train, LABEL, NUMERIC, CATEGORICAL)
        save_model(spark, kept, folder)
    return kept


def tip_model_train(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Fit the model, save it as ``tip_model`` and return fitted predictions for all labelled rows."""
    model = fit_tip_model(spark, root)
    save_model(spark, model, model_root or table_folder(spark, "tip_model"))
    rows = with_split(labelled_rows(spark, root)).drop("bucket")
    return model.predict(rows)


def tip_model_predict(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled training row with the fitted model's prediction."""
    model = fit_tip_model(spark, root)
    return model.predict(labelled_rows(spark, root))


def tip_model_explain_predict(spark: SparkSession, root: str, top_k: int = 3) -> DataFrame:
    """Predictions with baseline and the ``top_k`` strongest feature attributions."""
    model = fit_tip_model(spark, root)
    return model.explain(labelled_rows(spark, root), top_k)


def tip_model_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Five error measures of the fitted model over all labelled rows."""
    model = fit_tip_model(spark, root)
    scored = model.predict(labelled_rows(spark, root), "_pred")
    resid = scored.select((F.col(LABEL) - F.col("_pred")).alias("r"), F.col(LABEL).alias("y"))
    metrics = resid.agg(
        F.avg(F.abs("r")).alias("mean_absolute_error"),
        F.avg(F.col("r") * F.col("r")).alias("mean_squared_error"),
        (F.lit(1.0) - F.try_divide(F.sum(F.col("r") * F.col("r")),
                                   F.count(F.lit(1)) * F.var_pop("y"))).alias("r2_score"),
        (F.lit(1.0) - F.try_divide(F.var_pop("r"), F.var_pop("y"))).alias("explained_variance"))
    median = exact_median(resid.select(F.abs("r").alias("a")), "a")
    return metrics.select("mean_absolute_error", "mean_squared_error",
                          F.lit(median).cast("double").alias("median_absolute_error"),
                          "r2_score", "explained_variance")


def tip_model_feature_info(spark: SparkSession, root: str) -> DataFrame:
    """Range, mean, median, spread, category count and nulls of each input over train rows."""
    train = with_split(labelled_rows(spark, root)).where(F.col("split") == "train")
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.percentile_approx(x, 0.5, 10_000).alias(f"{c}__median"),
                 F.stddev_samp(x).alias(f"{c}__stddev"),
                 F.count(F.when(x.isNull(), 1)).alias(f"{c}__nulls")]
    for c in CATEGORICAL:
        aggs += [F.countDistinct(c).alias(f"{c}__categories"),
                 F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls")]
    stats = train.agg(*aggs)
    none = F.lit(None).cast("double")
    structs = []
    for c in NUMERIC:
        structs.append(F.struct(F.lit(c).alias("input"), F.col(f"{c}__min").alias("min"),
                                F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                                F.col(f"{c}__median").alias("median"), F.col(f"{c}__stddev").alias("stddev"),
                                F.lit(None).cast("long").alias("category_count"),
                                F.col(f"{c}__nulls").alias("null_count")))
    for c in CATEGORICAL:
        structs.append(F.struct(F.lit(c).alias("input"), none.alias("min"), none.alias("max"),
                                none.alias("mean"), none.alias("median"), none.alias("stddev"),
                                F.col(f"{c}__categories").cast("long").alias("category_count"),
                                F.col(f"{c}__nulls").alias("null_count")))
    return stats.select(F.inline(F.array(*structs)))


def tip_feature_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Each text feature's vocabulary in the train split, with value counts."""
    train = with_split(labelled_rows(spark, root)).where(F.col("split") == "train")
    pairs = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL])).alias("p"))
    return (pairs.select("p.feature", "p.value").where(F.col("value").isNotNull())
                 .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("train_count")))


def tip_model_export_reload(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Save the model as version 1, reload it from storage and score the labelled rows."""
    folder = model_root or table_folder(spark, "tip_model")
    save_model(spark, fit_tip_model(spark, root), folder, version=1)
    reloaded = load_model(spark, folder, version=1)
    return reloaded.predict(labelled_rows(spark, root))


# ---------------------------------------------------------------- tuning

TUNE_SCHEMA = ("trial int, l1_reg double, l2_reg double, reg_param double, elastic_net_param double, "
               "eval_mean_squared_error double, eval_r2_score double, is_best boolean")


def penalty_params(l1: float, l2: float, n: int, label_std: float) -> tuple[float, float]:
    """Spark's ``(regParam, elasticNetParam)`` for separate L1 and L2 strengths.

    For the objective ``(RSS/2 + l1*sum|w| + l2*sum(w^2)/2) / n``: Spark scales
    its L2 part by the label's standard deviation, so ``a = l1/n``,
    ``b = l2*std/n``, ``regParam = a + b`` and ``elasticNetParam = a / (a + b)``.
    """
    a = l1 / n
    b = l2 * label_std / n
    reg = a + b
    return reg, (a / reg if reg > 0 else 0.0)


def _with_numbers_as_double(rows: DataFrame) -> DataFrame:
    """The labelled rows with numeric inputs under the type and names that the pipeline takes."""
    return rows.withColumns({f"{c}_number": F.col(c).cast("double") for c in NUMERIC})


def search_penalties(spark: SparkSession, root: str, trials: int, parallelism: int, l1_range: tuple[float, float],
                     l2_values: tuple[float, ...], seed: int) -> tuple[list[tuple], PipelineModel | None]:
    """Fit and rate the drawn penalties: one tuple per trial (``TUNE_SCHEMA``) and the best trial's model.

    There is no best model where the evaluation split is empty.
    """
    rows = _with_numbers_as_double(with_split(labelled_rows(spark, root)))
    train = rows.where(F.col("split") == "train")
    evals = rows.where(F.col("split") == "eval")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(LABEL).alias("sy")).first()
    n, sy = int(stats["n"]), float(stats["sy"] or 0.0)

    rng = np.random.default_rng(seed)
    draws = [(float(rng.uniform(*l1_range)), float(rng.choice(l2_values))) for _ in range(trials)]

    imputed = [f"{c}_imputed" for c in NUMERIC]
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_onehot" for c in CATEGORICAL]
    prep = Pipeline(stages=[
        Imputer(inputCols=[f"{c}_number" for c in NUMERIC], outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        # The last index is that of null and unseen values; without a column of its own it adds nothing.
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
    ]).fit(train)
    train_v = prep.transform(train).select("features", LABEL).persist()
    eval_v = prep.transform(evals).select("features", LABEL)
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol=f"predicted_{LABEL}", maxIter=200,
                          tol=1e-7)
    params = [penalty_params(l1, l2, max(n, 1), sy) for l1, l2 in draws]
    try:
        fitted = lr.fitMultiple(train_v, [{lr.regParam: reg, lr.elasticNetParam: mix} for reg, mix in params])
        with concurrent.futures.ThreadPoolExecutor(max_workers=parallelism) as pool:
            models = dict(pool.map(lambda _: next(fitted), range(len(params))))
    finally:
        train_v.unpersist()

    results = []
    for i, (draw, param) in enumerate(zip(draws, params)):
        r = F.col(LABEL) - F.col(f"predicted_{LABEL}")
        m = models[i].transform(eval_v).agg(
            F.avg(r * r).alias("mse"),
            (F.lit(1.0) - F.try_divide(F.sum(r * r), F.count(F.lit(1)) * F.var_pop(LABEL))).alias("r2")).first()
        results.append((i, *draw, *param, m["mse"], m["r2"]))
    finite = [x for x in results if x[5] is not None]
    best = min(finite, key=lambda x: (x[5], x[0]))[0] if finite else None
    return ([(*x, x[0] == best) for x in results],
            None if best is None else PipelineModel([*prep.stages, models[best]]))


def tip_model_tune(spark: SparkSession, root: str, trials: int = 5, parallelism: int = 2,
                   l1_range: tuple[float, float] = (0.0, 20.0),
                   l2_values: tuple[float, ...] = (0.0, 0.1, 1.0, 10.0), seed: int = 7) -> DataFrame:
    """Search penalty strengths for the tip regression: one row per trial.

    Each trial draws an L1 strength uniformly from ``l1_range`` and an L2
    strength from ``l2_values`` (seeded). An MLlib pipeline (mean imputation,
    category indexing that keeps unseen values, one-hot encoding) feeds
    ``LinearRegression``; ``fitMultiple`` fits the trials ``parallelism`` at a time
    on the train split, and each is scored on the evaluation split of the same
    hash split. ``is_best`` marks the lowest evaluation error (earlier trial on ties).
    """
    results, _ = search_penalties(spark, root, trials, parallelism, l1_range, l2_values, seed)
    return spark.createDataFrame(results, TUNE_SCHEMA)


def tip_tuned_model(spark: SparkSession, root: str, trials: int = 5, parallelism: int = 2,
                    l1_range: tuple[float, float] = (0.0, 20.0),
                    l2_values: tuple[float, ...] = (0.0, 0.1, 1.0, 10.0), seed: int = 7,
                    model_path: str | None = None) -> DataFrame:
    """Keep the best trial's model as ``tip_tuned_model`` and score all labelled rows with it.

    The search is that of ``tip_model_tune``. The saved pipeline replaces an earlier one
    and holds the imputation means and vocabularies, so it scores raw rows by itself.
    """
    results, model = search_penalties(spark, root, trials, parallelism, l1_range, l2_values, seed)
    if model is None:
        raise ValueError("no evaluation rows to choose a model by")
    path = model_path or table_folder(spark, "tip_tuned_model")
    model.write().overwrite().save(path)
    _, l1, l2 = next(r for r in results if r[-1])[:3]
    rows = _with_numbers_as_double(with_split(labelled_rows(spark, root)))
    return PipelineModel.load(path).transform(rows).select(
        *TABLE_COLUMNS, "split", F.lit(l1).alias("l1_reg"), F.lit(l2).alias("l2_reg"), f"predicted_{LABEL}")


# ---------------------------------------------------------------- scoring requests

def request_instances(requests: DataFrame) -> DataFrame:
    """One row per instance of every readable ``{"instances": [...]}`` body."""
    inst = explode_records(requests, "body", "instances", ["request_id"])
    rec = F.col("record")
    return inst.select(
        "request_id", F.col("position").cast("int").alias("instance_index"),
        number(rec["passenger_count"], "bigint").alias("passenger_count"),
        number(rec["trip_distance"]).alias("trip_distance"),
        rec["PULocationID"].alias("PULocationID"),
        rec["DOLocationID"].alias("DOLocationID"),
        rec["payment_type"].alias("payment_type"),
        number(rec["fare_amount"]).alias("fare_amount"),
        number(rec["tolls_amount"]).alias("tolls_amount"))


def score_requests(model: LinearModel, requests: DataFrame) -> DataFrame:
    return model.predict(request_instances(requests))


def unreadable_requests(requests: DataFrame) -> DataFrame:
    return requests.where(unreadable(requests, "body", "instances")).select("request_id", "received_at", "body")


def tip_score_requests(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Score stored tip requests; unreadable requests are set aside with their ids."""
    model = fit_tip_model(spark, root)
    requests = read_table(spark, root, "tip_requests")
    path = rejects_path or f"{run_folder(spark, 'tip_requests')}/unreadable"
    replace_table(unreadable_requests(requests), path)
    return score_requests(model, requests)


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

TIP_TRAINING_TABLE_SQL = """
SELECT passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-03-01 00:00:00'
  AND fare_amount IS NOT NULL AND fare_amount <> 0
"""


def _plain(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' ELSE "
            f"regexp_replace(CAST(CAST({c} AS DECIMAL(38,9)) AS VARCHAR), '\\.?0+$', '') END")


_ROW_TEXT = " || '|' || ".join([
    "coalesce(CAST(passenger_count AS VARCHAR), '')", _plain("trip_distance"),
    "coalesce(PULocationID, '')", "coalesce(DOLocationID, '')", "coalesce(payment_type, '')",
    _plain("fare_amount"), _plain("tolls_amount"), _plain("tip_amount")])

TIP_HOLDOUT_SPLIT_SQL = f"""
SELECT *, CASE WHEN bucket IN (0, 1) THEN 'eval' ELSE 'train' END AS split FROM (
  SELECT *, CAST(CAST('0x' || substr(md5({_ROW_TEXT}), 1, 8) AS UBIGINT) % 10 AS INTEGER) AS bucket
  FROM ({TIP_TRAINING_TABLE_SQL}) WHERE tip_amount IS NOT NULL)
"""

TIP_FEATURE_VOCABULARIES_SQL = f"""
WITH train AS (SELECT * FROM ({TIP_HOLDOUT_SPLIT_SQL}) WHERE split = 'train')
SELECT 'PULocationID' AS feature, PULocationID AS value, count(*) AS train_count
FROM train WHERE PULocationID IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'DOLocationID', DOLocationID, count(*) FROM train WHERE DOLocationID IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'payment_type', payment_type, count(*) FROM train WHERE payment_type IS NOT NULL GROUP BY 2
"""
