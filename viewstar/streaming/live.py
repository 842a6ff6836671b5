"""Live reports maintained by streams.

Every micro-batch first leaves out records that an earlier batch used (copies landed
twice), by the ledger of record keys.  It then folds its own counts into running totals and
republishes the partitions of the report those counts fall in.  A replayed batch replaces
what it wrote before.  Nothing is dropped for lateness, and the streams keep no state in memory: views are booked to their own
``local_time``, so late views update past dates and hours.

Beside a report's table lie its ``-totals`` (running counts) and its ``-records`` (the
ledger).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstar.functions.timeutil import utc_date
from viewstar.operators.decode import accepted
from viewstar.plans.counts import fold_batch, replace_partitions, summed_views
from viewstar.plans.ledger import RECORD_KEY, RecordLedger
from viewstar.session import path_exists
from viewstar.sources.records import distinct_records
from viewstar.streaming.warehouse_stream import stream_name


def start_batches(records: DataFrame, handle: Callable[[DataFrame, str], None], table: str, checkpoint: str,
                  available_now: bool, trigger: str) -> StreamingQuery:
    """Run ``handle(new records, batch id)`` for every micro-batch.

    A batch is not cached: its payloads take many times the space of the files they come from.
    What handlers use more than once they keep decoded, or counted.
    """
    spark, name = records.sparkSession, stream_name(checkpoint)
    ledger = RecordLedger(spark, f"{table}-records")

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{name}-{epoch_id}"
        handle(ledger.unseen(batch, batch_id), batch_id)
        ledger.add(batch.select(*RECORD_KEY).distinct(), batch_id)

    writer = records.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def _counting(count: Callable[[DataFrame], DataFrame], table: str, schema: str,
              partition_col: str, publish: Callable[[DataFrame], None]) -> Callable[[DataFrame, str], None]:
    """A handler that adds a batch's counts and publishes every partition they change."""

    def handle(new: DataFrame, batch_id: str) -> None:
        merged = fold_batch(count(new), batch_id, table, schema, partition_col, summed_views)
        if merged is not None:
            publish(merged)

    return handle


HOURLY_SCHEMA = "view_hour int, product_id string, views bigint, view_date date"


def hourly_counts(records: DataFrame) -> DataFrame:
    """Views per (date, hour, product) of records."""
    return (accepted(records, ["view_date", "view_hour", "product_id"]).where(F.col("product_id").isNotNull())
            .groupBy("view_date", "view_hour", "product_id").agg(F.count(F.lit(1)).alias("views")))


def start_hourly_product_views(records: DataFrame, table: str, checkpoint: str,
                               available_now: bool = False,
                               trigger: str = "60 seconds") -> StreamingQuery:
    """Keep ``table`` (partitioned by view_date) equal to the running
    per-hour product views."""
    handle = _counting(hourly_counts, table, HOURLY_SCHEMA, "view_date",
                       lambda counts: replace_partitions(counts, table, "view_date"))
    return start_batches(records, handle, table, checkpoint, available_now, trigger)


DAILY_SCHEMA = "product_id string, views bigint, view_date date"
TOP_SCHEMA = "rank int, product_id string, views bigint, view_date date"


def daily_counts(records: DataFrame) -> DataFrame:
    """Views per (date, product) of records."""
    return (accepted(records, ["view_date", "product_id"]).where(F.col("product_id").isNotNull())
            .groupBy("view_date", "product_id").agg(F.count(F.lit(1)).alias("views")))


def start_live_top_products(records: DataFrame, table: str, checkpoint: str, k: int = 10,
                            available_now: bool = False,
                            trigger: str = "60 seconds") -> StreamingQuery:
    """Keep ``table`` holding each day's top ``k`` products: after every
    micro-batch the dates it changed are ranked again."""

    def publish(counts: DataFrame) -> None:
        w = Window.partitionBy("view_date").orderBy(F.desc("views"), F.asc("product_id"))
        replace_partitions(counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k),
                            table, "view_date")

    handle = _counting(daily_counts, table, DAILY_SCHEMA, "view_date", publish)
    return start_batches(records, handle, table, checkpoint, available_now, trigger)


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, product_id string, " \
                "views bigint, window_date date"


def trending_counts(records: DataFrame, length: str = "1 hour",
                    slide: str = "15 minutes") -> DataFrame:
    """Views per product in sliding windows over arrival time."""
    return (accepted(records, ["kafka_ts", "product_id"]).where(F.col("product_id").isNotNull())
            .groupBy(F.window("kafka_ts", length, slide).alias("w"), "product_id")
            .agg(F.count(F.lit(1)).alias("views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "product_id", "views", utc_date(F.col("w.start")).alias("window_date")))


def start_trending_windows(records: DataFrame, table: str, checkpoint: str,
                           available_now: bool = False, trigger: str = "60 seconds",
                           length: str = "1 hour", slide: str = "15 minutes") -> StreamingQuery:
    """Keep ``table`` holding views per (window, product), updated per batch."""
    handle = _counting(lambda new: trending_counts(new, length, slide), table, WINDOW_SCHEMA,
                       "window_date", lambda counts: replace_partitions(counts, table, "window_date"))
    return start_batches(records, handle, table, checkpoint, available_now, trigger)


def start_record_landing(records: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                         trigger: str = "60 seconds") -> StreamingQuery:
    """Land every distinct record of a stream once in ``table``."""

    def handle(new: DataFrame, batch_id: str) -> None:
        replace_partitions(distinct_records(new).withColumn("batch_id", F.lit(batch_id)), table, "batch_id")

    return start_batches(records, handle, table, checkpoint, available_now, trigger)


EVENT_SCHEMA = "kafka_partition int, kafka_offset bigint, id string, kafka_ts timestamp, device_id string, " \
               "product_id string, store_id int, view_date date, view_hour int, arrival_date date, batch_id string"


def start_event_dedupe(records: DataFrame, table: str, checkpoint: str, delay: str = "10 minutes",
                       available_now: bool = False, trigger: str = "60 seconds") -> StreamingQuery:
    """Land accepted events in ``table`` without redelivered copies: events whose id
    arrived within ``delay`` of them.

    A batch is compared with the landed events of its arrival dates only.  Events
    without an id are never copies, and an event that arrives late is compared like
    any other.
    """
    spark, near = records.sparkSession, F.expr(f"INTERVAL {delay}")

    def handle(new: DataFrame, batch_id: str) -> None:
        events = accepted(new, ["id", "kafka_ts", "device_id", "product_id", "store_id", "view_date", "view_hour"]).persist()
        try:
            land(events, batch_id)
        finally:
            events.unpersist()

    def land(events: DataFrame, batch_id: str) -> None:
        by_id = Window.partitionBy("id").orderBy("kafka_ts", "kafka_partition", "kafka_offset")
        before = F.lag("kafka_ts").over(by_id)
        named = (events.where("id IS NOT NULL").withColumn("_before", before)
                 .where(F.col("_before").isNull() | (F.col("_before") + near < F.col("kafka_ts"))).drop("_before"))
        if path_exists(spark, table):
            first, last = events.agg(F.min("kafka_ts") - near, F.max("kafka_ts") + near).first()
            if first is not None:
                landed = (spark.read.schema(EVENT_SCHEMA).parquet(table)
                          .where((F.col("batch_id") != batch_id) & F.col("arrival_date").between(
                              utc_date(F.lit(first)), utc_date(F.lit(last))))
                          .select(F.col("id").alias("_id"), F.col("kafka_ts").alias("_ts")))
                named = named.join(landed, (F.col("id") == F.col("_id")) & F.col("kafka_ts").between(
                    F.col("_ts") - near, F.col("_ts") + near), "left_anti")
        kept = named.unionByName(events.where("id IS NULL"))
        replace_partitions(kept.withColumn("arrival_date", utc_date(F.col("kafka_ts"))).withColumn("batch_id", F.lit(batch_id)),
                            table, "arrival_date", "batch_id")

    return start_batches(records, handle, table, checkpoint, available_now, trigger)
