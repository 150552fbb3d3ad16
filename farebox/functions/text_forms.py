"""Canonical text forms of values, shared by fingerprints and split hashes.

A fingerprint must not depend on how a number or a time happens to print, so
every value goes through one fixed form:

* integers: decimal digits (``132``, ``-5``)
* doubles: plain decimal without exponent or trailing zeros (``12``, ``11.5``,
  ``0``, ``-2.5``); negative zero prints as ``0``
* times: ``yyyy-MM-dd HH:mm:ss``
* text: unchanged
* null: the empty string
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, StringType,
                               TimestampNTZType, TimestampType)

_TRAILING_ZEROS = r"\.?0+$"


def plain_number(c: Column) -> Column:
    """Plain decimal text of a double: no exponent, no trailing zeros."""
    as_dec = c.cast("double").try_cast("decimal(38,9)").cast("string")
    trimmed = F.when(F.instr(as_dec, ".") > 0, F.regexp_replace(as_dec, _TRAILING_ZEROS, "")).otherwise(as_dec)
    # Values beyond decimal(38,9) keep Spark's own double text.
    # Zero is spelled out, as its decimal text depends on the session's ANSI mode.
    return F.when(c.isNull(), F.lit(None)).when(c == 0, F.lit("0")).when(as_dec.isNull(), c.cast("string")).otherwise(trimmed)


def plain_decimal(c: Column) -> Column:
    """Plain text of a decimal value without trailing zeros."""
    s = c.cast("string")
    return F.when(F.instr(s, ".") > 0, F.regexp_replace(s, _TRAILING_ZEROS, "")).otherwise(s)


def time_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a time without a time zone.

    Taken from the value's own text rather than ``date_format``, which converts
    through the session time zone and would move wall-clock times that fall in
    a daylight-saving gap.
    """
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)


def value_text(c: Column, dtype: DataType) -> Column:
    """Canonical text of a column of the given type; null stays null."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return plain_number(c)
    if isinstance(dtype, DecimalType):
        return plain_decimal(c)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return time_text(c)
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType, StringType)):
        return c.cast("string")
    return c.cast("string")


def concat_texts(parts: list[Column], sep: str = "") -> Column:
    """Concatenate canonical texts, a null part counting as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])
