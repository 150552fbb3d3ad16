"""Top-k selections: the overall winner and the winner per group.

Ties always go to the smaller key, so results repeat run after run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_rows(df: DataFrame, measure: str, tie_keys: list[str], k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest non-null ``measure``; ties by ``tie_keys``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows and
    only those reach the final merge.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_keys]
    return df.where(F.col(measure).isNotNull()).orderBy(*order).limit(k)


def top_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``.

    Spark plans a row-number filter as a ``WindowGroupLimit`` that also runs
    before the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")
