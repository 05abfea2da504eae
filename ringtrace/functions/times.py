"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(column: str, width: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of ``width`` from the Unix epoch."""
    epoch_micros = f"unix_micros({column})"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {to_micros(width)})) div {to_micros(width)}"
    )


def utc_date(column: str) -> Column:
    return F.date_from_unix_date(time_bucket(column, DAY).cast("int"))
