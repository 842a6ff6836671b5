"""Tables of counts kept current batch by batch.

Every batch files its own counts under its id, beside the table.  The partitions they
fall in are then summed over all batches and published again.  A replayed batch replaces
what it filed before, in whatever order batches are finished, so nothing counts twice.

Streams finish their batches in order, so they need not keep them apart: they fold each one
into running totals (:func:`fold_batch`), and a batch costs the same however many came before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.session import path_exists


def replace_partitions(df: DataFrame, table: str, *partition_by: str) -> None:
    """Write ``df``, replacing exactly the partitions of ``table`` it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table))


def merge_counts(counts: DataFrame, batch_id: str, table: str, schema: str, partition_col: str) -> DataFrame | None:
    """File a batch's ``views`` per key for ``table``; returns the summed views of every
    partition the batch changes, or None while no batch has filed any."""
    spark, changes = counts.sparkSession, f"{table}-changes"
    replace_partitions(counts.withColumn("batch_id", F.lit(batch_id)), changes, partition_col, "batch_id")
    if not path_exists(spark, changes):
        return None
    filed = spark.read.schema(f"{schema}, batch_id string").parquet(changes)
    touched = [r[0] for r in filed.where(F.col("batch_id") == batch_id).select(partition_col).distinct().collect()]
    keys = [c for c in filed.columns if c not in ("views", "batch_id")]
    return filed.where(F.col(partition_col).isin(touched)).groupBy(*keys).agg(F.sum("views").alias("views"))


def newest_totals(totals: DataFrame, partition_col: str) -> DataFrame:
    """The rows of each partition's latest version."""
    latest = totals.groupBy(partition_col).agg(F.max_by("slot", "version").alias("slot"))
    return totals.join(latest, [partition_col, "slot"])


def totals_schema(schema: str) -> str:
    return f"{schema}, slot int, version bigint, batch_id string"


def fold_batch(new: DataFrame, batch_id: str, table: str, schema: str, partition_col: str,
               merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Merge a batch's rows into the totals of ``table``; returns the totals of every partition
    the batch changes, or None if it has no rows.

    ``merge`` turns totals and new rows, one below the other, into totals.  Each partition has
    two slots.  A batch reads the latest version that is not its own and writes the other slot,
    so a batch that failed halfway, the last one, can run again from where it began.
    """
    new = new.persist()
    try:
        return _fold(new, batch_id, f"{table}-totals", schema, partition_col, merge)
    finally:
        new.unpersist()


def _fold(new: DataFrame, batch_id: str, totals: str, schema: str, partition_col: str,
          merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    spark = new.sparkSession
    touched = [r[0] for r in new.select(partition_col).distinct().collect()]
    if not touched:
        return None
    columns = new.columns
    slot, version = F.lit(0), F.lit(1).cast("bigint")
    if path_exists(spark, totals):
        filed = spark.read.schema(totals_schema(schema)).parquet(totals).where(
            F.col(partition_col).isin(touched) & (F.col("batch_id") != batch_id))
        before = newest_totals(filed, partition_col)
        versions = before.groupBy(partition_col).agg(F.max("slot").alias("slot"), F.max("version").alias("version"))
        rows = merge(before.select(*columns).unionByName(new)).join(versions, partition_col, "left")
        slot, version = 1 - F.coalesce("slot", F.lit(1)), F.coalesce("version", F.lit(0)) + 1
    else:
        rows = merge(new)
    rows = rows.select(*columns, slot.alias("slot"), version.alias("version"), F.lit(batch_id).alias("batch_id"))
    replace_partitions(rows, totals, partition_col, "slot")
    return (spark.read.schema(totals_schema(schema)).parquet(totals)
            .where(F.col(partition_col).isin(touched) & (F.col("batch_id") == batch_id)).select(*columns))


def summed_views(rows: DataFrame) -> DataFrame:
    """Views per key, whatever other columns there are."""
    return rows.groupBy(*[c for c in rows.columns if c != "views"]).agg(F.sum("views").alias("views"))
