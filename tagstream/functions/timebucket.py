"""Time buckets computed from epoch microseconds, so they do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def bucket_start(ts: Column, every_s: int) -> Column:
    """Start of the UTC interval of ``every_s`` seconds, aligned to the Unix epoch, that holds ``ts``."""
    step = every_s * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step).cast("long") * step)


def bucket_end(ts: Column, every_s: int) -> Column:
    """End of that interval: the tick at which a running total first includes ``ts``."""
    step = every_s * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / step).cast("long") + 1) * step)


def utc_time_of_day(ts: Column) -> Column:
    """HH:MM:SS of ``ts`` in UTC, whatever the session time zone."""
    s = F.pmod(F.unix_seconds(ts), F.lit(DAY))
    return F.format_string("%02d:%02d:%02d", (s / HOUR).cast("int"), ((s % HOUR) / 60).cast("int"), (s % 60).cast("int"))


def seconds_of_day(hms: Column) -> Column:
    """Seconds since midnight of an HH:MM:SS string (assumed valid)."""
    parts = F.split(hms, ":")
    return (F.get(parts, 0).cast("int") * HOUR + F.get(parts, 1).cast("int") * 60
            + F.get(parts, 2).cast("int")).cast("long")
