"""Zone-independent conversions of instants and epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def epoch_utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / 86400).cast("int"))
