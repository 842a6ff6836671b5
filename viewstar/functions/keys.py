"""Surrogate keys that do not depend on load order.

A member's id is 60 bits of the MD5 of its dimension name and natural key, so
any batch split, order or replay gives the same id and no global numbering
(a single-task window) is ever needed.  Composite keys are joined with the
ASCII unit separator, which cannot occur in a top-level domain and does not
occur in country names.  Loads check for collisions and fail on one.

Date members use the readable id ``yyyyMMddHH`` (hour 24 = whole day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "\x1f"


def natural_key(*parts: Column | str) -> Column:
    """Text form of a (possibly composite) natural key; NULL if any part is."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    cols = [c.cast("string") for c in cols]
    if len(cols) == 1:
        return cols[0]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(c)
    return F.concat(*pieces)


def surrogate_id(dimension: str, key: Column) -> Column:
    """Stable 60-bit id of ``key`` within ``dimension``; NULL for a NULL key."""
    digest = F.md5(F.concat(F.lit(dimension + KEY_SEPARATOR), key))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def date_id(year: Column | str, month: Column | str, day: Column | str,
            hour: Column | str) -> Column:
    """Readable date-member id ``yyyyMMddHH``."""
    y, m, d, h = (F.col(c) if isinstance(c, str) else c for c in (year, month, day, hour))
    return (y.cast("bigint") * 1000000 + m * 10000 + d * 100 + h).cast("bigint")
