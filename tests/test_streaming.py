"""Streams give the batch results whatever the split, order or restarts."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import event, records_df
from viewstar.operators import decode, reports
from viewstar.plans.load import load_batch
from viewstar.plans.store import DIMENSION_TABLES, FACT_TABLES, Warehouse
from viewstar.sources.records import stream_landed_records, stream_view_records
from viewstar.streaming import live
from viewstar.streaming.warehouse_stream import run_until_caught_up


def _lookup(spark):
    # Made-up lookup rows.
    return spark.createDataFrame([("fr", "France"), ("fr", "Outre-Mer"), ("de", "Germany")],
                                 "domain string, country string")


def _records(spark, n=40):
    values = []
    for i in range(n):
        day = 8 + i % 4  # late views land on earlier days
        values.append(json.dumps(event(i, local_time=f"2024-06-{day:02d} {i % 24:02d}:00:00",
                                       product_id=str(100 + (i * 7) % 5))))
    values.append("{bad")
    return records_df(spark, [(i % 3, i, v) for i, v in enumerate(values)])


def _land(records, folder, parts):
    """Write records as several files, in an order unrelated to offsets."""
    chunks = [records.where(F.pmod(F.col("kafka_offset") * 7, F.lit(parts)) == k)
              for k in reversed(range(parts))]
    paths = []
    for k, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{k}")
        chunk.write.parquet(path)
        paths.append(path)
    return paths


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_load_across_restart(spark):
    recs = _records(spark)
    # Copy of one record landed twice, in another file.
    copy = recs.where(F.col("kafka_offset") == 3)
    lk = _lookup(spark)
    batch_wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_batch(batch_wh, recs, lk, "all").collect()

    landing = tempfile.mkdtemp(prefix="landing-")
    stream_wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="ck-"), "q")
    paths = _land(recs, landing, 3)
    source_dir = tempfile.mkdtemp(prefix="source-")
    # First run sees two files, the restart sees the rest plus the copy.
    for p in paths[:2]:
        os.rename(p, os.path.join(source_dir, os.path.basename(p)))
    stream = stream_landed_records(spark, source_dir + "/*", max_files_per_trigger=1)
    run_until_caught_up(spark, stream, stream_wh, lk, checkpoint)
    os.rename(paths[2], os.path.join(source_dir, "part-2"))
    copy.write.parquet(os.path.join(source_dir, "part-copy"))
    stream = stream_landed_records(spark, source_dir + "/*", max_files_per_trigger=1)
    run_until_caught_up(spark, stream, stream_wh, lk, checkpoint)

    for table in DIMENSION_TABLES:
        assert _sorted_rows(batch_wh.read(table)) == _sorted_rows(stream_wh.read(table)), table
    for table in FACT_TABLES:
        a = _sorted_rows(batch_wh.read_all(table).drop("batch_id"))
        b = _sorted_rows(stream_wh.read_all(table).drop("batch_id"))
        assert a == b, table


def test_live_reports_match_batch(spark):
    recs = _records(spark, 60)
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(recs, landing, 4)
    out = tempfile.mkdtemp(prefix="live-")
    stream = stream_landed_records(spark, landing + "/*", max_files_per_trigger=1)
    live.start_live_top_products(stream, f"{out}/top", f"{out}/ck1", k=3, available_now=True).awaitTermination()
    stream = stream_landed_records(spark, landing + "/*", max_files_per_trigger=1)
    live.start_hourly_product_views(stream, f"{out}/hourly", f"{out}/ck2",
                                    available_now=True).awaitTermination()
    events = decode.accepted(recs, ["product_id", "view_date", "view_hour"])
    want_top = reports.daily_top_products(events, 3)
    got_top = spark.read.schema(live.TOP_SCHEMA).parquet(f"{out}/top")
    assert _sorted_rows(want_top.select("view_date", "rank", "product_id", "views")) == \
        _sorted_rows(got_top.select("view_date", "rank", "product_id", "views"))
    want_hourly = (events.where(F.col("product_id").isNotNull())
                   .groupBy("view_date", "view_hour", "product_id").count())
    got_hourly = spark.read.schema(live.HOURLY_SCHEMA).parquet(f"{out}/hourly")
    assert _sorted_rows(want_hourly) == \
        _sorted_rows(got_hourly.select("view_date", "view_hour", "product_id", "views"))


def test_trending_windows_cover_each_view_four_times(spark):
    recs = _records(spark, 30)
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(recs, landing, 2)
    out = tempfile.mkdtemp(prefix="trend-")
    stream = stream_landed_records(spark, landing + "/*")
    live.start_trending_windows(stream, f"{out}/t", f"{out}/ck",
                                available_now=True).awaitTermination()
    got = spark.read.schema(live.WINDOW_SCHEMA).parquet(f"{out}/t")
    views = decode.accepted(recs, ["product_id"]).where(F.col("product_id").isNotNull()).count()
    assert got.agg(F.sum("views")).first()[0] == 4 * views
    assert got.where(F.minute("window_start") % 15 != 0).count() == 0


def test_streams_keep_records_that_arrive_days_behind(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tables-"), "view_records.parquet")
    recs = _records(spark, 30).where("value != '{bad'")
    late = [recs.where(F.col("kafka_partition") == p)
            .withColumn("kafka_ts", F.col("kafka_ts") - F.expr(f"INTERVAL {3 * k} DAYS")) for k, p in enumerate((2, 0, 1))]
    for k, part in enumerate(late):
        part.unionByName(late[0].limit(2)).coalesce(1).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="late-")
    tables = os.path.dirname(folder)

    def stream():
        return stream_view_records(spark, tables, max_files_per_trigger=1)

    live.start_record_landing(stream(), f"{out}/r", f"{out}/c1", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{out}/r").count() == 30
    live.start_hourly_product_views(stream(), f"{out}/h", f"{out}/c2", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{out}/h").agg(F.sum("views")).first()[0] == 30
    live.start_event_dedupe(stream(), f"{out}/d", f"{out}/c3", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{out}/d").count() == 30


def test_redelivered_events_are_dropped_across_batches(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="again-")
    first = records_df(spark, [(0, i, json.dumps(event(i))) for i in range(6)])
    again = first.withColumn("kafka_offset", F.col("kafka_offset") + 100).withColumn(
        "kafka_ts", F.col("kafka_ts") + F.expr("INTERVAL 5 MINUTES"))
    for k, part in enumerate((first, again)):
        part.coalesce(1).write.parquet(f"{landing}/part-{k}")
    stream = stream_landed_records(spark, landing + "/*", max_files_per_trigger=1)
    live.start_event_dedupe(stream, f"{out}/d", f"{out}/c", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{out}/d").count() == 6


def test_live_reports_do_not_cache_payloads(spark, tmp_path):
    recs, cached, seen = _records(spark), [], []
    _land(recs, str(tmp_path), 2)

    def handle(new, batch_id):
        level = new.storageLevel
        cached.append(level.useMemory or level.useDisk)
        seen.extend(r.kafka_offset for r in new.collect())

    stream = stream_landed_records(spark, f"{tmp_path}/part-*", max_files_per_trigger=1)
    live.start_batches(stream, handle, f"{tmp_path}/report", f"{tmp_path}/checkpoint", True, "1 second").awaitTermination()
    assert not any(cached) and sorted(seen) == sorted(r.kafka_offset for r in recs.collect())
