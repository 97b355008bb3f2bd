"""UTC date and time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def day_number(day: date) -> int:
    """Return the number of days since the Unix epoch, matching ``unix_date``."""
    return (day - date(1970, 1, 1)).days


def epoch_to_utc_date(seconds_expr: str = "time") -> Column:
    """Convert a SQL expression in epoch seconds to a UTC date."""
    return F.expr(
        f"date_from_unix_date(cast(floor(({seconds_expr}) / {SECONDS_PER_DAY}) AS int))"
    )


def timestamp_to_utc_date(timestamp_col: str = "timestamp") -> Column:
    """Convert a timestamp column to a UTC date."""
    return epoch_to_utc_date(f"unix_seconds({timestamp_col})")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def window_from_range(start: Column | str, end: Column | str) -> tuple[Column, Column]:
    """Return two dates or two timestamps as (earlier, later), regardless of argument order."""
    return F.least(start, end), F.greatest(start, end)


def window_from_days(start: Column | str, days: Column) -> tuple[Column, Column]:
    """Return the (earlier, later) timestamps of a window spanning ``days`` 24-hour periods from ``start``.

    Negative ``days`` gives a lookback window. ``start`` is either a timestamp, which keeps its time of day, or a
    date or ``timestamp_ntz``, which is interpreted as UTC. A bound that overflows the timestamp range is null.
    """
    start = F.col(start) if isinstance(start, str) else start
    ntz_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01'"), start.cast("timestamp_ntz")
    )
    start_micros = F.when(
        F.typeof(start) == "timestamp", F.unix_micros(start.cast("timestamp"))
    ).otherwise(ntz_micros)
    end_micros = F.try_add(
        start_micros,
        F.try_multiply(days.cast("bigint"), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)),
    )
    start_ts = F.timestamp_micros(start_micros)
    end_ts = F.timestamp_micros(end_micros)
    return F.when(days < 0, end_ts).otherwise(start_ts), F.when(
        days < 0, start_ts
    ).otherwise(end_ts)
