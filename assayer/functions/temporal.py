"""Helpers for TIMESTAMP_NTZ columns. None of them depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, lit, make_dt_interval, weekday


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Return the value as a TIMESTAMP_NTZ literal."""
    return lit(str(value)).cast("timestamp_ntz")


def span(days: int = 0, hours: int = 0) -> Column:
    return make_dt_interval(lit(days), lit(hours))


def week_start(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    day = col(timestamp_col).cast("date")
    return date_sub(day, weekday(day))
