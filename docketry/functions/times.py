"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of the given width."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(width)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * 86_400)


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as YYYY-MM."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")
