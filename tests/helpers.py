"""Builders for small record tables used across the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

RECORD_DDL = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
BASE_TS = dt.datetime(2024, 6, 10, 12, 0, 0)


def payload(**fields) -> str:
    return json.dumps(fields)


def event(i: int, **over) -> dict:
    """A made-up product-view event (invented values, documentation hosts)."""
    e = {
        "id": f"ev-{i}", "time_stamp": 1718020800 + i * 60, "ip": f"192.0.2.{i % 250}",
        "user_agent": "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 "
                      "(KHTML, like Gecko) Chrome/125.0.0.0 Safari/537.36",
        "device_id": f"dev-{i % 5}", "api_version": "1.0", "store_id": 80 + i % 3,
        "local_time": f"2024-06-10 {i % 24:02d}:15:00",
        "current_url": "https://www.shop.example.fr/p-1.html",
        "referrer_url": "https://www.seekly.example/", "email_address": "",
        "collection": "view_product_detail", "product_id": str(100 + i % 4),
        "option": [{"option_label": "alloy", "option_id": "1", "value_label": "gold",
                    "value_id": "2"}],
    }
    e.update(over)
    return e


def records_df(spark, rows):
    """rows: (partition, offset, value[, ts]) tuples."""
    out = []
    for r in rows:
        ts = r[3] if len(r) > 3 else BASE_TS + dt.timedelta(seconds=r[1])
        out.append((r[0], r[1], ts, r[2]))
    return spark.createDataFrame(out, RECORD_DDL)


def counting_reads(df, column):
    """``df`` and a counter of how often a value of the text ``column`` is read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    return df.withColumn(column, F.udf(read, "string").asNondeterministic()(column)), reads
