"""Row fingerprints used by the insert-only merges.

Two keys exist and they deliberately disagree:

* the row-profile key: lower-case hex MD5 over seven fields (vendor, pickup,
  drop-off, pickup zone, drop-off zone, fare, distance), so a re-sent trip with
  a corrected fare is a new row;
* the warehouse key: the 16 raw MD5 bytes over the first five of those fields,
  so a corrected fare is treated as the same trip.

Fields are joined with no separator and a null field is the empty string, so
zones (1, 23) and (12, 3) produce the same key; ``sep`` can change that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from farebox.functions.text_forms import concat_texts, value_text

SEVEN_FIELDS = ("vendor", "pickup", "dropoff", "pu", "do", "fare", "distance")


def key_fields(taxi: str) -> list[str]:
    prefix = "tpep" if taxi == "yellow" else "lpep"
    return ["VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime",
            "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]


def _texts(df: DataFrame, cols: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [value_text(F.col(c), types[c]) for c in cols]


def fingerprint_hex(df: DataFrame, cols: list[str], sep: str = "") -> Column:
    """Hex MD5 of the canonical texts of ``cols``; never null."""
    return F.md5(concat_texts(_texts(df, cols), sep))


def fingerprint_binary(df: DataFrame, cols: list[str], sep: str = "") -> Column:
    """Raw 16-byte MD5 of the canonical texts of ``cols``; never null."""
    return F.unhex(F.md5(concat_texts(_texts(df, cols), sep)))


def with_row_key_hex(df: DataFrame, taxi: str, out: str = "unique_row_id") -> DataFrame:
    """Prepend the seven-field hex key."""
    key = fingerprint_hex(df, key_fields(taxi))
    return df.select(key.alias(out), *df.columns)


def with_row_key_binary(df: DataFrame, taxi: str, out: str = "unique_row_id") -> DataFrame:
    """Prepend the five-field binary key."""
    key = fingerprint_binary(df, key_fields(taxi)[:5])
    return df.select(key.alias(out), *df.columns)


def rows_fingerprint(df: DataFrame) -> str:
    """A text that stands for the rows of ``df``, repeats included and in any order."""
    hashes = [F.xxhash64(F.lit(seed), *df.columns).cast("decimal(20,0)") for seed in (1, 2)]
    found = df.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(h), F.lit(0)) for h in hashes]).first()
    return "_".join(str(part) for part in found)
