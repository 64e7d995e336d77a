"""Time buckets computed in UTC whatever the session time zone.

Instants are bucketed through epoch seconds, so hour and day boundaries are
UTC boundaries even when a caller's session uses another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(c: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_day(c: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def day_start(d: str | Column) -> Column:
    """Midnight UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86400))


def load_date_text(d: str | Column) -> Column:
    """A date as the yyyyMMdd text used for lake partitions."""
    return F.date_format(_col(d), "yyyyMMdd")
