"""Validation and parts of the shop's wall-clock ``local_time``.

``local_time`` carries no zone.  It is validated and cut as text, so the
session time zone (and its clock changes) never shifts a view to another hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 'yyyy-MM-dd HH:mm:ss' with hour 00-23; the calendar check is the
# date cast below (it rejects Feb 30 and month 13).
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(local_time: Column | str) -> Column:
    """The calendar date of a valid ``local_time``, else NULL."""
    lt = _col(local_time)
    shaped = (F.length(lt) == 19) & lt.rlike(LOCAL_TIME_PATTERN)
    return F.when(shaped, F.substring(lt, 1, 10).try_cast("date"))


def is_valid_local_time(local_time: Column | str) -> Column:
    """True for an exact 'yyyy-MM-dd HH:mm:ss' naming a real date and hour 0-23."""
    return F.coalesce(local_date(local_time).isNotNull(), F.lit(False))


def local_hour(local_time: Column | str) -> Column:
    """Hour 0-23 of a valid ``local_time``, else NULL."""
    lt = _col(local_time)
    return F.when(local_date(lt).isNotNull(), F.substring(lt, 12, 2).cast("int"))


def local_time_parts(local_time: Column | str) -> list[Column]:
    """``valid, year, month, day, hour`` columns for a ``local_time`` string."""
    d = local_date(local_time)
    return [
        is_valid_local_time(local_time).alias("valid"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        local_hour(local_time).alias("hour"),
    ]
