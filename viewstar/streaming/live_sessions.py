"""Sessions of devices, kept current by a stream.

What is stored are runs: stretches of one UTC day in which a device's views follow each
other within the session gap.  A batch turns its views into runs and merges them with the
stored runs of the days they fall in, so a late view forms a run of its own, extends one or
joins two, and only those days are written.  Readers join the runs that meet at midnight.

Views of one second are counted together first.  So a device has at most 86,400 rows a day
to put in order, however large its share of all views is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstar.functions.timeutil import utc_date
from viewstar.operators.analytics import SESSION_GAP_SECONDS, timed_views
from viewstar.operators.decode import accepted
from viewstar.plans.counts import fold_batch, newest_totals, totals_schema
from viewstar.session import path_exists
from viewstar.streaming.live import start_batches

RUN_SCHEMA = "device_id string, first_ts bigint, last_ts bigint, views bigint, view_day date"
CLOCK_SCHEMA = "latest timestamp, arrival_day date"


def join_runs(runs: DataFrame, within: list[str], gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join runs (first_ts, last_ts, views) that overlap or lie at most ``gap`` seconds apart."""
    ordered = Window.partitionBy(*within).orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_ts") - F.col("_reached") > gap, F.lit(True)).cast("int")
    return (runs.withColumn("_reached", reached)
            .withColumn("_run", F.sum(begins).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*within, "_run")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("views").alias("views"))
            .drop("_run"))


def view_runs(records: DataFrame) -> DataFrame:
    """One run for each second in which a device has views."""
    return (timed_views(accepted(records, ["device_id", "time_stamp"])).groupBy("device_id", "ts")
            .agg(F.count(F.lit(1)).alias("views"))
            .select("device_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "views",
                    utc_date(F.timestamp_seconds("ts")).alias("view_day")))


def start_live_sessions(records: DataFrame, table: str, checkpoint: str, gap: int = SESSION_GAP_SECONDS,
                        available_now: bool = False, trigger: str = "60 seconds") -> StreamingQuery:
    """Keep the sessions that :func:`live_sessions` reads from ``table`` up to date."""

    def handle(new: DataFrame, batch_id: str) -> None:
        fold_batch(view_runs(new), batch_id, table, RUN_SCHEMA, "view_day",
                   lambda runs: join_runs(runs, ["device_id", "view_day"], gap))
        clock = new.where("kafka_ts IS NOT NULL").select(F.col("kafka_ts").alias("latest"), utc_date(F.col("kafka_ts")).alias("arrival_day"))
        latest = F.max("latest").alias("latest")
        fold_batch(clock.groupBy("arrival_day").agg(latest), batch_id, f"{table}-clock", CLOCK_SCHEMA, "arrival_day",
                   lambda rows: rows.groupBy("arrival_day").agg(latest))

    return start_batches(records, handle, table, checkpoint, available_now, trigger)


def live_sessions(spark: SparkSession, table: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every device's sessions as of the last batch.

    ``is_open`` is true while the latest arrival of any record is at most ``gap`` seconds after
    the session's last view.  Before the first batch there are no sessions.
    """

    def totals(name: str, schema: str, day: str) -> DataFrame:
        path = f"{name}-totals"
        if not path_exists(spark, path):
            return spark.createDataFrame([], totals_schema(schema))
        return newest_totals(spark.read.schema(totals_schema(schema)).parquet(path), day)

    latest = totals(f"{table}-clock", CLOCK_SCHEMA, "arrival_day").agg(F.max("latest")).first()[0]
    end = F.timestamp_seconds("last_ts")
    return (join_runs(totals(table, RUN_SCHEMA, "view_day"), ["device_id"], gap)
            .select("device_id", F.timestamp_seconds("first_ts").alias("session_start"), end.alias("session_end"), "views",
                    F.coalesce(end + F.make_dt_interval(secs=F.lit(gap)) >= F.lit(latest).cast("timestamp"), F.lit(False)).alias("is_open")))
