"""Time expressions: local wall time, run keys, hour and day arithmetic.

Storage is UTC. Local time (for features and reports) is derived with the region's IANA zone, so
daylight saving is applied by the JVM's zone rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: str | Column, tz: str | Column = "timezone") -> Column:
    """Wall-clock time in zone ``tz``, shown as a timestamp (the session zone is UTC)."""
    return F.from_utc_timestamp(col(ts), col(tz))


def local_date(ts: str | Column, tz: str | Column = "timezone") -> Column:
    return F.to_date(local_time(ts, tz))


def local_hour(ts: str | Column, tz: str | Column = "timezone") -> Column:
    return F.hour(local_time(ts, tz))


def run_key(ts: str | Column) -> Column:
    """A run's partition key, such as 20260817T06z (UTC)."""
    return F.date_format(col(ts), "yyyyMMdd'T'HH'z'")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``."""
    return ((F.unix_seconds(col(end)) - F.unix_seconds(col(start))) / 3600).cast("int")


def plus_hours(ts: str | Column, hours: int | Column) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_seconds(F.unix_seconds(col(ts)) + h.cast("long") * 3600)


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", col(ts))


def utc_instant(s: str) -> Column:
    """A literal UTC instant from 'yyyy-MM-dd HH:mm:ss'."""
    return F.to_timestamp(F.lit(s))
