"""UTC calendar helpers that do not depend on the session time zone.

Spark's ``to_date`` on a zoned timestamp follows ``spark.sql.session.timeZone``,
so a trade at 23:59:59 UTC would land on the next day in Tokyo.  These helpers
work on epoch values instead, which keeps every day and week in UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_midnight_epoch(day: date) -> int:
    """Epoch seconds of midnight UTC at the start of ``day``."""
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to an instant (``TIMESTAMP_SECONDS``)."""
    return F.timestamp_seconds(seconds)


def epoch_to_utc_day(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, flooring towards the past."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def week_start_monday(day: Column) -> Column:
    """Monday on or before a date (``DATE_TRUNC(d, WEEK(MONDAY))``)."""
    return F.trunc(day, "week")


def utc_day(df: DataFrame, column: str) -> Column:
    """UTC calendar day of ``df[column]``, whatever its temporal type.

    Zoned timestamps go through their epoch microseconds.  Zoneless
    timestamps carry no zone, so their wall-clock date is read as UTC, and
    dates are returned as they are.
    """
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))
    if isinstance(dtype, (TimestampNTZType, DateType)):
        return F.to_date(col)
    raise TypeError(f"column {column!r} has type {dtype.simpleString()}, expected a timestamp or date")


def utc_week_start(df: DataFrame, column: str) -> Column:
    """Monday on or before the UTC day of ``df[column]``."""
    return week_start_monday(utc_day(df, column))
