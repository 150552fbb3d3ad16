"""Least squares with very many category weights, solved over sums on the executors.

The normal equations of a linear model with categories are sparse: apart from a few rows
for the intercept and the numbers, they hold the counts of values that occur together.
These counts stay in a stored table. Each step of the conjugate gradient method sends the
current weights to the tasks, which multiply their part of the table with them; only
vectors with one entry per weight travel, never a count of a pair.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

TOLERANCE = 1e-13
MAX_STEPS = 2_000


def pair_products(pairs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """``pairs`` (``i``, ``j``, ``n``), read as a sparse matrix, times ``weights``."""
    def multiply(batches):
        total = np.zeros(len(weights))
        for batch in batches:
            i, j, n = (column.to_numpy() for column in batch.columns)
            total += np.bincount(i, n * weights[j], len(weights))
        rows = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total[rows])], names=["i", "product"])

    parts = pairs.select("i", "j", "n").mapInArrow(multiply, "i long, product double").toPandas()
    return np.bincount(parts["i"].to_numpy(np.int64), parts["product"].to_numpy(), len(weights))


def solve_sparse(border: np.ndarray, diagonal: np.ndarray, pairs: DataFrame, target: np.ndarray,
                 blocks: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Solve the normal equations under one constraint per category.

    ``border`` holds the first rows of the matrix in full, ``diagonal`` the counts of single
    values, ``pairs`` all other entries in both orders. Each block ``(start, f)`` keeps
    ``sum_i f_i * beta[start + i]`` at zero. Columns are scaled to unit norm first.
    """
    dense = len(border)
    scale = np.sqrt(np.clip(np.r_[np.diag(border), diagonal[dense:]], 1e-300, None))
    normals = []
    for start, counts in blocks:
        normal = counts / scale[start:start + len(counts)]
        normals.append((start, normal / np.linalg.norm(normal)))

    def allowed(vector: np.ndarray) -> np.ndarray:
        vector = vector.copy()
        for start, normal in normals:
            part = vector[start:start + len(normal)]
            part -= normal * (normal @ part)
        return vector

    def apply(vector: np.ndarray) -> np.ndarray:
        x = vector / scale
        y = diagonal * x + pair_products(pairs, x)
        y[:dense] = border @ x
        y[dense:] += border[:, dense:].T @ x[:dense]
        return allowed(y / scale)

    solution = np.zeros(len(target))
    rest = allowed(target / scale)
    direction, size = rest, rest @ rest
    enough = TOLERANCE ** 2 * size
    steps = 0
    while size > enough and steps < MAX_STEPS:
        product = apply(direction)
        length = size / (direction @ product)
        solution = solution + length * direction
        rest = rest - length * product
        size, before = rest @ rest, size
        direction = rest + size / before * direction
        steps += 1
    if size > 1e-18 * (target / scale @ (target / scale)):
        raise ArithmeticError(f"the weights did not settle in {MAX_STEPS} steps")
    log.info("solved for %d weights in %d steps", len(target), steps)
    return allowed(solution) / scale
