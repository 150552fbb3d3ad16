"""Joins: size-checked broadcasts, zone lookups and the insert-only merge.

A side is broadcast only after counting it: a lookup that stays under
``max_rows`` ships to every task and the trip side never shuffles; a larger one
falls back to a shuffled join chosen by the planner (with adaptive execution
splitting skewed keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def zone_columns(zones: DataFrame, prefix: str, cols: dict[str, str]) -> DataFrame:
    """Zone lookup with renamed columns, keyed by ``{prefix}_LocationID``."""
    return zones.select(F.col("LocationID").alias(f"{prefix}_LocationID"),
                        *[F.col(src).alias(dst) for src, dst in cols.items()])


def attach_zone(trips: DataFrame, zones: DataFrame, id_col: str, cols: dict[str, str],
                how: str = "inner") -> DataFrame:
    """Join one zone lookup row per trip on ``trips[id_col] = LocationID``.

    ``cols`` maps zone columns to output names. An inner join drops trips whose
    zone is null or absent from the lookup; a left join keeps them with nulls.
    """
    key = f"_z_{id_col}"
    side = bounded_broadcast(zones.select(F.col("LocationID").alias(key),
                                          *[F.col(src).alias(dst) for src, dst in cols.items()]))
    joined = trips.join(side, trips[id_col] == side[key], how)
    return joined.drop(key)


def insert_only_rows(batch: DataFrame, target_keys: DataFrame, key: str = "unique_row_id",
                     extra_keys: list[str] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target_keys``.

    Never updates or deletes, and never collapses repeats inside the batch: a
    left anti join keeps every batch row without a match. ``extra_keys`` are
    columns that a matching target row must share too (compared null-safely),
    such as a partition column that prunes the target.
    """
    cond: Column = batch[key] == target_keys[key]
    for c in extra_keys or []:
        cond = cond & batch[c].eqNullSafe(target_keys[c])
    return batch.join(target_keys, cond, "left_anti")
