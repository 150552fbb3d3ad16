"""Parsing stored JSON API responses with ``from_json``.

Records are read as ``map<string,string>`` so that an absent key (no map entry)
and a JSON null (an entry whose value is null) stay distinct, and any JSON
number arrives as its own text (``2`` as ``"2"``, ``25.73`` as ``"25.73"``).
A body that is not valid JSON parses to null and yields no records. ``from_json`` ignores
what follows the first value, so a body is read as the first of two array elements: only
if the second, a mark, is found right after it, the body is one value and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_MARK = "_end_of_body"
JSON_RULES = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def field_or_default(record: Column, key: str, default: str | None) -> Column:
    """``record[key]`` when the key is present (null if JSON null), else ``default``."""
    present = F.map_contains_key(record, F.lit(key))
    return F.when(present, record[key]).otherwise(F.lit(default))


def _whole(body: Column, element: str) -> Column:
    """The body as a value of the type ``element``, which has a field or key for the mark."""
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(f', {{"{_MARK}": "1"}}]')), f"array<{element}>", JSON_RULES)
    return F.when((F.size(pair) == 2) & (F.get(pair, F.lit(1))[_MARK] == "1"), F.get(pair, F.lit(0)))


def _records(body: Column, field: str) -> Column:
    """The array ``field`` of a valid body, else null."""
    return _whole(body, f"struct<`{field}`: array<map<string,string>>, {_MARK}: string>")[field]


def explode_records(df: DataFrame, body: str, field: str, keep: list[str]) -> DataFrame:
    """One row per element of the array ``field`` of each JSON ``body``.

    Adds ``position`` (0-based) and ``record`` (a map). Bodies that are not
    valid JSON, or lack the array, give no rows.
    """
    return (df.select(*keep, _records(F.col(body), field).alias("_records"))
              .select(*keep, F.posexplode("_records").alias("position", "record")))


def unreadable(df: DataFrame, body: str, field: str) -> Column:
    """True where ``body`` is not valid JSON holding the array ``field``."""
    return _records(F.col(body), field).isNull()


def json_object(c: Column) -> Column:
    """A JSON object body as a map; null when the body is not a valid object."""
    return _whole(c, "map<string,string>")


def number(c: Column, dtype: str = "double") -> Column:
    """A numeric JSON value (text) as a number; null if absent, null or not numeric."""
    as_double = c.try_cast("double")
    if dtype == "double":
        return as_double
    return F.when(as_double.isNotNull(), c.try_cast("decimal(38,9)").try_cast(dtype))
