"""Small DataFrame helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.session import shared_dir


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (``totals``, exactly one row
    by construction) to every row of ``df``.  The one-row side is broadcast,
    which is bounded whatever the data size."""
    key = "_totals_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(totals.withColumn(key, F.lit(1))), key)
            .drop(key))


_ROW_BITS = 33


def numbered(df: DataFrame, order: list, name: str) -> DataFrame:
    """``df`` with each row's place, from 1, in a total ``order`` of all rows.

    Nothing is collected or sorted in one task.  The rows are range-partitioned and
    sorted, numbered within their partition and checkpointed, so a recomputation cannot
    renumber them.  Each partition is then shifted by the row count of those before it --
    a table of one row per partition.  The same rows always get the same numbers.
    """
    shared_dir(df.sparkSession)
    rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    rows = rows.select(*df.columns, F.shiftright("_mid", _ROW_BITS).alias("_part"),
                       F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_row"))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return rows.join(offsets, "_part").select(*df.columns, (F.col("_offset") + F.col("_row") + 1).alias(name))


def dense_index(values: DataFrame, column: str, index: str) -> DataFrame:
    """(column, index): the distinct non-NULL values numbered 0..n-1 in their order."""
    found = values.select(column).where(F.col(column).isNotNull()).distinct()
    return numbered(found, [column], "_place").select(column, (F.col("_place") - 1).cast("int").alias(index))
