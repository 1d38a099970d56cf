"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))


def utc_month(seconds: Column | str) -> Column:
    """The UTC calendar month of an epoch-seconds value, written ``yyyy-MM``."""
    return F.date_format(utc_date(seconds), "yyyy-MM")


def utc_date_of_timestamp(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP value."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return utc_date(F.unix_seconds(t))


def event_time(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP (an instant; usable for watermarks and windows)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(s)
