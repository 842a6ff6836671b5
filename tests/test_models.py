"""Learned jobs judged on held-out data against their simple baselines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from viewstar.plans import jobs


def test_forecast_not_worse_than_last_week_mean(spark, sf001):
    ev = jobs.accepted(spark, sf001, ["store_id", "view_date"]).cache()
    fc = jobs.daily_views_forecast(spark, sf001)
    daily = ev.where(F.col("store_id").isNotNull()).groupBy("store_id", "view_date").count()
    actual = daily.where(F.col("view_date").between("2024-06-14", "2024-06-16"))
    last7 = (daily.where(F.col("view_date").between("2024-06-07", "2024-06-13"))
             .groupBy("store_id").agg((F.sum("count") / 7).alias("b")))
    joined = (fc.join(actual, ["store_id", "view_date"], "left").fillna(0, ["count"])
              .join(last7, "store_id", "left").fillna(0.0, ["b"]))
    mae, base = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("count"))),
                           F.avg(F.abs(F.col("b") - F.col("count")))).first()
    assert mae <= base
    assert joined.where(F.col("forecast") < 0).count() == 0
    stores = ev.where((F.col("view_date") <= "2024-06-13") & F.col("store_id").isNotNull()) \
        .select("store_id").distinct().count()
    assert fc.count() == 3 * stores


def test_segments_are_deterministic(spark, sf0001):
    a = sorted(map(tuple, jobs.device_segments(spark, sf0001).collect()))
    b = sorted(map(tuple, jobs.device_segments(spark, sf0001).collect()))
    assert a == b and len(a) > 0
