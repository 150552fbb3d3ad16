"""Whitened embeddings: their leading components, scaled to equal spread.

Entries are put on a grid of 1/64 and counted in whole numbers, so that sums over any
number of vectors are exact and do not depend on how the data is divided. The fit uses each
different vector once, or else copies would pull the components towards themselves.
Tasks add up the covariance of their own centred vectors; only sums of the size of one
covariance matrix reach the driver, which divides its spectrum (``spectral``). The
few component directions then go to all tasks.

Defined cases: vectors that are null, hold null or non-finite entries, or entries beyond
``LARGEST`` take no part. Vectors of each length are fitted and whitened on their own.
Components without spread, such as those of a single different vector, cannot be scaled
and are left out. Each row is answered, repeated ids and vectors too; other columns are
not read. ``deviation`` is null where it exceeds a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.spectral import leading_components
from farebox.llm.staging import Staging
from farebox.sources.tables import read_table

GRID = 64
OFFSET = 1_000_000
LARGEST = 2.0 ** 31
LEAST_SPREAD = 1e-11  # of a component, as a share of the whole variance
_PRODUCTS = "width int, i int, j int, total double"


@dataclass(frozen=True)
class Fit:
    """What whitening needs for vectors of one length."""
    n: int
    sums: np.ndarray         # per dimension, over the different vectors
    directions: np.ndarray   # one column per component, scaled to unit variance
    explained: np.ndarray
    identity_error: float = 0.0


def gridded(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector can be used, with its entries as whole numbers in ``_x``."""
    number = F.col(vector_col)
    fits = F.forall(number, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    x = F.transform(number, lambda c: F.floor(c.cast("double") * GRID) + OFFSET)
    # NaN counts as larger than any number, so the bound also keeps it out.
    return df.where(number.isNotNull() & fits & (F.size(number) > 0)).withColumn("_x", x)


def _by_width(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and matrix of the vectors of each length."""
    widths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        places = np.flatnonzero(widths == width)
        yield places, column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each vector's distance from the mean, in whole numbers."""
    return x * n - sums


def _add_products(vectors: Callable[[int, np.ndarray], np.ndarray]):
    """A task that sums the products of all pairs of columns of ``vectors(width, x)``."""
    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_width(batch.column(0)):
                y = vectors(x.shape[1], x)
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + y.T @ y
        for width, total in totals.items():
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), width, np.int32)), pa.array(i.astype(np.int32)),
                                              pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                             names=["width", "i", "j", "total"])
    return add


def _mean_products(vectors: DataFrame, centred: Callable[[int, np.ndarray], np.ndarray],
                   counts: dict[int, int]) -> dict[int, np.ndarray]:
    """Covariance matrix per vector length; the driver receives its entries only."""
    sums = vectors.mapInArrow(_add_products(centred), _PRODUCTS).groupBy("width", "i", "j").agg(F.sum("total").alias("total"))
    found = sums.toPandas()
    matrices = {}
    for width, part in found.groupby("width"):
        i, j = part["i"].to_numpy(), part["j"].to_numpy()
        matrix = np.zeros((i.max() + 1,) * 2)
        matrix[i, j] = matrix[j, i] = part["total"].to_numpy() / counts[width]
        matrices[width] = matrix
    return matrices


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = 16) -> dict[int, Fit]:
    """A ``Fit`` per length of the vectors of ``df``."""
    vectors = Staging(df.sparkSession, "whitening").store(gridded(df, vector_col).select("_x").distinct())
    totals = (vectors.select(F.size("_x").alias("width"), F.posexplode("_x").alias("i", "x"))
              .groupBy("width", "i").agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("width", "i").collect())
    counts = {r["width"]: r["n"] for r in totals}
    sums = {width: np.array([r["total"] for r in totals if r["width"] == width], np.int64) for width in counts}

    covariances = _mean_products(vectors, lambda width, x: _deviations(x, counts[width], sums[width]) / counts[width], counts)
    fits = {}
    for width, covariance in covariances.items():
        values, directions = leading_components(covariance, components)
        whole = np.trace(covariance)
        spread = values > LEAST_SPREAD * whole
        fits[width] = Fit(counts[width], sums[width], directions[:, spread] / np.sqrt(values[spread]), values[spread] / whole)
    # Whitened vectors have mean 0 by construction, so their mean products are their covariance.
    checks = _mean_products(vectors, lambda width, x: _whitened(x, fits[width]), counts)
    return {width: Fit(fit.n, fit.sums, fit.directions, fit.explained,
                       float(np.abs(checks[width] - np.eye(len(checks[width]))).max()) if width in checks else 0.0)
            for width, fit in fits.items()}


def _whitened(x: np.ndarray, fit: Fit) -> np.ndarray:
    return _deviations(x, fit.n, fit.sums) / fit.n @ fit.directions


def _squares(deviations: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where they exceed a long."""
    fits = (deviations.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
    return pa.array((deviations ** 2).sum(axis=1), mask=~fits)


def whiten(df: DataFrame, fits: dict[int, Fit], id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: id, ``component`` from 1, ``whitened`` and the fit's figures."""
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches):
        for batch in batches:
            for places, x in _by_width(batch.column(1)):
                fit = fits[x.shape[1]]
                rows, count = len(x), fit.directions.shape[1]
                repeated = pa.array(np.repeat(np.arange(rows), count))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(places)).take(repeated),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, fit.n, np.int64)),
                    _squares(_deviations(x, fit.n, fit.sums)).take(repeated),
                    pa.array(_whitened(x, fit).ravel()), pa.array(np.tile(fit.explained, rows)),
                    pa.array(np.full(rows * count, fit.identity_error))], names=names)

    kind = df.schema[id_col].dataType.simpleString()
    return gridded(df, vector_col).select(id_col, "_x").mapInArrow(
        run, f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str, components: int = 16) -> DataFrame:
    """The leading whitened components of all embeddings."""
    vectors = read_table(spark, root, "embeddings")
    return whiten(vectors, fit_whitening(vectors, components=components))
