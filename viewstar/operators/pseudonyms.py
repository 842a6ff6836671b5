"""Keyed pseudonyms for personal values (HMAC-SHA-256 from built-in functions)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.operators.common import with_totals

_BLOCK = 64


def with_pseudonyms(df: DataFrame, secret: str, names: dict[str, str]) -> DataFrame:
    """Replace each column of ``names`` by a pseudonym called by the mapped name.

    Equal values of a column get equal pseudonyms under one secret; without the secret a
    guess cannot be checked.  NULL and ``''`` give NULL.  The secret travels as a row, not
    as a literal, so it shows in no query plan or event log.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = df.sparkSession.createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "_inner binary, _outer binary")

    def pseudonym(column: str) -> Column:
        message = F.concat(F.col("_inner"), F.encode(F.concat(F.lit(f"{column}:"), F.col(column)), "UTF-8"))
        keyed = F.sha2(F.concat(F.col("_outer"), F.unhex(F.sha2(message, 256))), 256)
        return F.when(F.col(column) != "", keyed)

    return (with_totals(df, pads).withColumns({new: pseudonym(old) for old, new in names.items()})
            .drop("_inner", "_outer", *names))
