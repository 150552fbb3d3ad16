"""Linear regression with mean-imputed numbers and centred category weights.

Model: ``y = b + sum_j w_j * (x_j - m_j) + sum_c theta_c[v_c]`` where

* numeric inputs ``x_j`` are imputed with their training mean ``m_j``;
* each category input ``c`` has one weight per value seen in training, centred
  so that the training-frequency-weighted mean weight is zero; a null or unseen
  value adds nothing.

Fitting is exact least squares under those centring constraints. The design
has one column per category value, so instead of materializing it the fit
computes the normal equations ``X'X`` and ``X'y`` directly as grouped sums:

* one aggregation gives the numeric means;
* one ``GROUPING SETS`` aggregation gives sums per category value and over all rows;
* another counts the pairs of values that occur together.

All run with map-side partial aggregation. Up to ``DENSE_PARAMETERS`` weights (a few
hundred zone IDs here) the pair counts reach the driver too, which solves the system in
the null space of the constraints (minimum-norm if the data leave a direction
undetermined). With more weights the counts stay on the executors (``sparse_solver``).

Scoring adds up one term per input. Weights of a category with few values are part of
the expression; others are looked up by a join with the small table of weights.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from farebox.models.sparse_solver import solve_sparse
from farebox.operators.joins import bounded_broadcast
from farebox.session import run_folder

DENSE_PARAMETERS = 6_000
LITERAL_VALUES = 16


@dataclass
class LinearModel:
    label: str
    numeric: list[str]
    categorical: list[str]
    baseline: float                      # b: prediction with every input at its mean
    means: dict[str, float]
    weights: dict[str, float]
    category_weights: dict[str, dict[str, float]]
    category_counts: dict[str, dict[str, int]] = field(default_factory=dict)

    # ------------------------------------------------------------ scoring

    def _attributed(self, df: DataFrame) -> DataFrame:
        """Add ``_a_{input}``: each input's contribution relative to the baseline."""
        parts: dict[str, Column] = {}
        for c in self.numeric:
            centred = F.coalesce(F.col(c).cast("double") - F.lit(self.means[c]), F.lit(0.0))
            parts[c] = F.lit(self.weights[c]) * centred
        out = df
        for c in self.categorical:
            table, value = self.category_weights[c], F.col(c).cast("string")
            if len(table) > LITERAL_VALUES:
                weights = df.sparkSession.createDataFrame(list(table.items()), f"`_v_{c}` string, `_w_{c}` double")
                out = out.join(bounded_broadcast(weights), value == F.col(f"_v_{c}"), "left")
                found = F.col(f"_w_{c}")
            else:
                found = F.lit(None).cast("double")
                for v, weight in table.items():
                    found = F.when(value == v, F.lit(float(weight))).otherwise(found)
            parts[c] = F.coalesce(found, F.lit(0.0))
        return out.select(*[df[c] for c in df.columns], *[part.alias(f"_a_{c}") for c, part in parts.items()])

    def _total(self) -> Column:
        total: Column = F.lit(self.baseline)
        for c in self.numeric + self.categorical:
            total = total + F.col(f"_a_{c}")
        return total

    def predict(self, df: DataFrame, out: str | None = None) -> DataFrame:
        name = out or f"predicted_{self.label}"
        return self._attributed(df).select(*[c for c in df.columns if c != name], self._total().alias(name))

    def explain(self, df: DataFrame, top_k: int = 3) -> DataFrame:
        """Prediction, baseline and the ``top_k`` largest attributions per row."""
        names = self.numeric + self.categorical
        every = F.array(*[F.struct((-F.abs(F.col(f"_a_{n}"))).alias("k"), F.lit(n).alias("feature"),
                                   F.col(f"_a_{n}").alias("attribution")) for n in names])
        top = F.transform(F.slice(F.sort_array(every), 1, top_k),
                          lambda s: F.struct(s["feature"].alias("feature"), s["attribution"].alias("attribution")))
        summed = F.aggregate(every, F.lit(self.baseline), lambda total, s: total + s["attribution"])
        return self._attributed(df).select(
            *df.columns, self._total().alias(f"predicted_{self.label}"),
            top.alias("top_feature_attributions"),
            F.lit(self.baseline).alias("baseline_prediction_value"),
            self._total().alias("prediction_value"),
            F.abs(self._total() - summed).alias("approximation_error"))


def fit_linear(train: DataFrame, label: str, numeric: list[str], categorical: list[str],
               dense_parameters: int = DENSE_PARAMETERS) -> LinearModel:
    """Exact constrained least squares on ``train`` rows with a non-null label."""
    rows = train.where(F.col(label).isNotNull())
    first = rows.agg(F.count(F.lit(1)), *[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first()
    means = {c: float(first[c]) if first[c] is not None else 0.0 for c in numeric}

    zs = [F.coalesce(F.col(c).cast("double") - F.lit(means[c]), F.lit(0.0)).alias(f"_z{j}")
          for j, c in enumerate(numeric)]
    base = rows.select(*[F.col(c).cast("string").alias(c) for c in categorical], *zs,
                       F.col(label).cast("double").alias("_y"))
    nz = len(numeric)
    sums = [F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_sy")]
    sums += [F.sum(f"_z{j}").alias(f"_sz{j}") for j in range(nz)]
    sums += [F.sum(F.col(f"_z{j}") * F.col("_y")).alias(f"_szy{j}") for j in range(nz)]
    sums += [F.sum(F.col(f"_z{i}") * F.col(f"_z{j}")).alias(f"_szz{i}_{j}")
             for i in range(nz) for j in range(i, nz)]
    # One row per category value, and one for all rows together.
    stats = base.groupingSets([[c] for c in categorical] + [[]], *categorical).agg(*sums, F.grouping_id().alias("_gid")).collect()
    ncat = len(categorical)
    single = {2 ** ncat - 1 - 2 ** (ncat - 1 - k): c for k, c in enumerate(categorical)}
    overall = next((r for r in stats if r["_gid"] == 2 ** ncat - 1), None)
    # A null category has no indicator column.
    values = {c: {r[c]: r for r in stats if single.get(r["_gid"]) == c and r[c] is not None} for c in categorical}
    index = {key: 1 + nz + k for k, key in enumerate((c, v) for c in categorical for v in sorted(values[c]))}
    p = 1 + nz + len(index)

    border, diagonal, target = np.zeros((1 + nz, p)), np.zeros(p), np.zeros(p)
    if overall is not None:
        border[0, 0] = overall["_n"]
        target[0] = overall["_sy"] or 0.0
        for j in range(nz):
            border[0, 1 + j] = border[1 + j, 0] = overall[f"_sz{j}"] or 0.0
            target[1 + j] = overall[f"_szy{j}"] or 0.0
            for i in range(j, nz):
                border[1 + j, 1 + i] = border[1 + i, 1 + j] = overall[f"_szz{j}_{i}"] or 0.0
    for (c, v), k in index.items():
        r = values[c][v]
        border[0, k] = diagonal[k] = r["_n"]
        border[1:, k] = [r[f"_sz{j}"] or 0.0 for j in range(nz)]
        target[k] = r["_sy"] or 0.0
    blocks = [(index[c, min(found)], np.array([found[v]["_n"] for v in sorted(found)], float))
              for c, found in values.items() if found]

    pairs = [(a, b) for k, a in enumerate(categorical) for b in categorical[k + 1:]]
    if p <= dense_parameters:
        matrix = np.diag(diagonal)
        matrix[:1 + nz] = border
        matrix[:, :1 + nz] = border.T
        if pairs:
            for r in base.groupingSets([list(pair) for pair in pairs], *categorical).agg(F.count(F.lit(1)).alias("_n")).collect():
                held = [(c, r[c]) for c in categorical if r[c] is not None]
                if len(held) == 2:  # else one of the two is null
                    one, other = index[held[0]], index[held[1]]
                    matrix[one, other] = matrix[other, one] = r["_n"]
        beta = _solve_constrained(matrix, target, blocks)
    else:
        beta = solve_sparse(border, diagonal, _stored_pairs(base, pairs, index), target, blocks)

    return LinearModel(label=label, numeric=list(numeric), categorical=list(categorical),
                       baseline=float(beta[0]), means=means,
                       weights={c: float(beta[1 + j]) for j, c in enumerate(numeric)},
                       category_weights={c: {v: float(beta[index[c, v]]) for v in values[c]} for c in categorical},
                       category_counts={c: {v: int(r["_n"]) for v, r in found.items()} for c, found in values.items()})


def _stored_pairs(base: DataFrame, pairs: list[tuple[str, str]], index: dict[tuple[str, str], int]) -> DataFrame:
    """Counts of values that occur together, in both orders, by their places among the weights."""
    spark = base.sparkSession
    counted = spark.createDataFrame([], "i long, j long, n long")
    for pair in pairs:
        found = base.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
        for c, place in zip(pair, "ij"):
            places = spark.createDataFrame([(v, k) for (name, v), k in index.items() if name == c], f"`{c}` string, {place} long")
            found = found.join(bounded_broadcast(places), c)
        counted = counted.union(found.select("i", "j", "n")).union(found.select("j", "i", "n"))
    path = f"{run_folder(spark, 'linear_model')}/pairs"
    counted.repartition("i").write.parquet(path)
    return spark.read.schema(counted.schema).parquet(path)


def _solve_constrained(a: np.ndarray, b: np.ndarray,
                       blocks: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Minimize ``|y - X beta|^2`` given ``a = X'X`` and ``b = X'y``.

    Each block ``(start, f)`` constrains ``sum_i f_i * beta[start + i] = 0``. The
    problem is solved in an orthonormal basis of the constraints' null space that
    is block-diagonal (identity on unconstrained columns), after scaling every
    column to unit norm so that a huge numeric range (an outlier distance) does
    not swamp the category columns; one refinement step follows.
    """
    p = a.shape[0]
    basis = np.zeros((p, p - len(blocks)))
    constrained = np.zeros(p, dtype=bool)
    col = 0
    for start, f in blocks:
        m = len(f)
        constrained[start:start + m] = True
    for i in np.flatnonzero(~constrained):
        basis[i, col] = 1.0
        col += 1
    for start, f in blocks:
        m = len(f)
        _, _, vh = np.linalg.svd(f[None, :], full_matrices=True)
        basis[start:start + m, col:col + m - 1] = vh[1:].T
        col += m - 1
    reduced = basis.T @ a @ basis
    rhs = basis.T @ b
    diag = np.sqrt(np.clip(np.diag(reduced), 1e-300, None))
    scaled = reduced / np.outer(diag, diag)
    srhs = rhs / diag
    u, *_ = np.linalg.lstsq(scaled, srhs, rcond=None)
    for _ in range(2):
        du, *_ = np.linalg.lstsq(scaled, srhs - scaled @ u, rcond=None)
        u = u + du
    x = u / diag
    # Directions the data leave undetermined: report the minimum-norm solution
    # in the original (unscaled) coordinates.
    _, sv, vt = np.linalg.svd(scaled)
    free = vt[sv <= sv.max() * 1e-10].T
    if free.size:
        q, _ = np.linalg.qr(free / diag[:, None])
        x = x - q @ (q.T @ x)
    return basis @ x


# ---------------------------------------------------------------- persistence

PARAMETER_SCHEMA = "part string, feature string, value string, number double"


def model_rows(model: LinearModel) -> list[tuple]:
    rows: list[tuple] = [("label", model.label, None, None), ("baseline", None, None, model.baseline)]
    for i, c in enumerate(model.numeric):
        rows.append(("numeric", c, str(i), model.weights[c]))
        rows.append(("mean", c, None, model.means[c]))
    for i, c in enumerate(model.categorical):
        rows.append(("categorical", c, str(i), None))
        for v, w in model.category_weights[c].items():
            rows.append(("weight", c, v, w))
        for v, n in model.category_counts.get(c, {}).items():
            rows.append(("count", c, v, float(n)))
    return rows


def model_from_rows(rows) -> LinearModel:
    label, baseline = None, 0.0
    numeric: dict[int, str] = {}
    categorical: dict[int, str] = {}
    means: dict[str, float] = {}
    weights: dict[str, float] = {}
    cat_w: dict[str, dict[str, float]] = {}
    cat_n: dict[str, dict[str, int]] = {}
    for part, feature, value, number in rows:
        if part == "label":
            label = feature
        elif part == "baseline":
            baseline = number
        elif part == "numeric":
            numeric[int(value)] = feature
            weights[feature] = number
        elif part == "mean":
            means[feature] = number
        elif part == "categorical":
            categorical[int(value)] = feature
            cat_w.setdefault(feature, {})
        elif part == "weight":
            cat_w.setdefault(feature, {})[value] = number
        elif part == "count":
            cat_n.setdefault(feature, {})[value] = int(number)
    return LinearModel(label=label, numeric=[numeric[i] for i in sorted(numeric)],
                       categorical=[categorical[i] for i in sorted(categorical)],
                       baseline=baseline, means=means, weights=weights,
                       category_weights={c: cat_w.get(c, {}) for c in categorical.values()},
                       category_counts=cat_n)


def save_model(spark, model: LinearModel, root: str, version: int = 1) -> str:
    """Write ``{root}/{version}/``: parameters as JSON and one vocabulary file per category.

    Writing the same version again replaces that version's folder only.
    """
    folder = f"{root.rstrip('/')}/{version}"
    for c in model.categorical:
        vocab = spark.createDataFrame([(v,) for v in sorted(model.category_weights[c])], "value string")
        vocab.coalesce(1).write.mode("overwrite").text(f"{folder}/assets/{c}")
    # Written last and as one file, so a model that can be read is whole.
    params = spark.createDataFrame(model_rows(model), PARAMETER_SCHEMA)
    params.coalesce(1).write.mode("overwrite").json(f"{folder}/parameters")
    return folder


def load_model(spark, root: str, version: int = 1) -> LinearModel:
    folder = f"{root.rstrip('/')}/{version}"
    rows = spark.read.schema(PARAMETER_SCHEMA).json(f"{folder}/parameters").collect()
    return model_from_rows([tuple(r) for r in rows])


def load_if_saved(spark, root: str, version: int = 1) -> LinearModel | None:
    """The saved model, or None if there is none."""
    try:
        model = load_model(spark, root, version)
    except AnalysisException:
        return None
    return model if model.label else None
