"""Calendar parts and monthly labels derived from trip times.

Trip times carry no time zone (``timestamp_ntz``) and are never shifted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def ts_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons stay free of time zones."""
    value = dt.datetime.fromisoformat(text)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_period(ts: Column, start: str, end: str, inclusive_end: bool = False) -> Column:
    """Half-open (or closed) period test; a null time is never inside."""
    lower = ts >= ts_literal(start)
    upper = ts <= ts_literal(end) if inclusive_end else ts < ts_literal(end)
    return lower & upper


def in_days(ts: Column, first_day: str, last_day: str) -> Column:
    """Whole calendar days ``first_day`` to ``last_day`` inclusive."""
    last = dt.date.fromisoformat(last_day) + dt.timedelta(days=1)
    return in_period(ts, f"{first_day} 00:00:00", f"{last.isoformat()} 00:00:00")


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` of a time without a time zone, independent of the session zone."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 7)


def file_name_for(taxi: Column, period: Column, ext: str = "csv") -> Column:
    """``{taxi}_tripdata_{yyyy-MM}.{ext}``."""
    return F.concat(taxi, F.lit("_tripdata_"), period, F.lit(f".{ext}"))


def table_name_for(taxi: Column, period: Column) -> Column:
    """``{taxi}_tripdata_{yyyy_MM}``, the monthly staging table name."""
    return F.concat(taxi, F.lit("_tripdata_"), F.regexp_replace(period, "-", "_"))


FILE_NAME_PATTERN = r"^(yellow|green)_tripdata_(\d{4})-(\d{2})\.(csv|parquet)$"


def file_taxi(name: Column) -> Column:
    return F.nullif(F.regexp_extract(name, FILE_NAME_PATTERN, 1), F.lit(""))


def file_period(name: Column) -> Column:
    """``yyyy-MM`` from a monthly file name, null for other names."""
    y = F.regexp_extract(name, FILE_NAME_PATTERN, 2)
    m = F.regexp_extract(name, FILE_NAME_PATTERN, 3)
    return F.when(y != "", F.concat(y, F.lit("-"), m))


def period_start(period: Column) -> Column:
    """First instant of a ``yyyy-MM`` period as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.concat(period, F.lit("-01 00:00:00")))


def month_list(first: str, last: str) -> list[str]:
    """``yyyy-MM`` labels from ``first`` to ``last`` inclusive."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out
