"""Exact order statistics of a numeric column without sorting it in one task.

``percentile`` (exact) holds every value of a group in one buffer and a global
sort funnels everything through a range of tasks; neither suits a column with
billions of rows. Here the k-th smallest value is found by narrowing an open
interval around it:

1. ``percentile_approx`` names two values close to rank k, one on each side;
2. one pass counts the values below, at and between the two, which either shows
   that one of them is the answer or leaves a smaller interval without both;
3. once the interval holds few enough values they are collected and sorted.

Each step is a distributed aggregation. A value that a large share of the rows
hold is either the answer or drops out, so repeats never stop the narrowing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

COLLECT_LIMIT = 200_000
ACCURACY = 10_000


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())


def kth_smallest(df: DataFrame, col: str, ks: list[int]) -> list[float]:
    """Values of 0-based ranks ``ks`` among the non-null values of ``col``."""
    values = _values(df, col)
    n = values.count()
    return [_kth(values, k, n) for k in ks]


def _kth(inside: DataFrame, k: int, n: int) -> float:
    """The value of rank ``k`` among the ``n`` rows of ``inside``."""
    if not 0 <= k < n:
        raise ValueError(f"rank {k} outside 0..{n - 1}")
    margin = 4.0 / ACCURACY
    v = F.col("v")
    while n > COLLECT_LIMIT:
        place = k / n
        low, high = inside.agg(F.percentile_approx("v", [max(0.0, place - margin), min(1.0, place + margin)],
                                                   ACCURACY)).first()[0]
        counts = inside.agg(*[F.count(F.when(c, 1)) for c in (v < low, v <= low, v < high, v <= high)]).first()
        below_low, to_low, below_high, to_high = counts
        if k < below_low:
            inside, n = inside.where(v < low), below_low
        elif k < to_low:
            return float(low)
        elif k < below_high:
            inside, k, n = inside.where((v > low) & (v < high)), k - to_low, below_high - to_low
        elif k < to_high:
            return float(high)
        else:
            inside, k, n = inside.where(v > high), k - to_high, n - to_high
    return float(np.sort([r[0] for r in inside.collect()])[k])


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median of the non-null values; the mean of the two middle ones when even."""
    values = _values(df, col)
    n = values.count()
    if n == 0:
        return None
    middle = _kth(values, (n - 1) // 2, n)
    if n % 2:
        return middle
    upto, after = values.agg(F.count(F.when(F.col("v") <= middle, 1)), F.min(F.when(F.col("v") > middle, F.col("v")))).first()
    return middle if upto > n // 2 else (middle + after) / 2.0
