"""Where visits come from and whether they come back: on-site placements, referrers,
returning devices, and each store's share of its country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.urls import url_parameter
from viewstar.operators.analytics import session_views


def campaign_views_daily(events: DataFrame) -> DataFrame:
    """Views, devices and share of a day's views per on-site placement, as the page
    URL's ``itm_source`` and ``itm_medium`` name it.

    (events: view_date, current_url, device_id)
    """
    counts = (events.groupBy("view_date", url_parameter("current_url", "itm_source").alias("itm_source"),
                             url_parameter("current_url", "itm_medium").alias("itm_medium"))
              .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("device_id").alias("devices")))
    return counts.withColumn("share", F.col("views") / F.sum("views").over(Window.partitionBy("view_date")))


def country_store_share_change(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each store's share of its country's views in a week and in the week before.

    Every weekly count is booked twice, to its own week and, as the week before, to the
    next one, so stores that appear or vanish are listed and nothing is joined to itself.
    Only weeks whose country has views in both are compared.
    (events: domain, store_id, view_date; lookup: domain, country)
    """
    weekly = (events.groupBy("domain", "store_id", F.trunc("view_date", "week").alias("week"))
              .agg(F.count(F.lit(1)).alias("n")).join(lookup, "domain"))
    booked = F.explode(F.array(
        F.struct(F.col("week").alias("week_start"), F.col("n").alias("views"), F.lit(0).cast("bigint").alias("prev_views")),
        F.struct(F.date_add("week", 7).alias("week_start"), F.lit(0).cast("bigint").alias("views"),
                 F.col("n").alias("prev_views"))))
    counts = (weekly.select(F.col("country").alias("country_name"), "store_id", booked.alias("b"))
              .groupBy("country_name", "store_id", "b.week_start")
              .agg(F.sum("b.views").alias("views"), F.sum("b.prev_views").alias("prev_views")))
    country = Window.partitionBy("country_name", "week_start")
    return (counts.withColumn("_all", F.sum("views").over(country)).withColumn("_prev_all", F.sum("prev_views").over(country))
            .where("store_id IS NOT NULL AND _all > 0 AND _prev_all > 0")
            .withColumn("share", F.col("views") / F.col("_all"))
            .withColumn("prev_share", F.col("prev_views") / F.col("_prev_all"))
            .withColumn("change", F.col("share") - F.col("prev_share"))
            .drop("_all", "_prev_all"))


def device_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the devices first seen on a day, how many are seen again each number of days later.

    (events: device_id, view_date)
    """
    days = events.where("device_id IS NOT NULL").select("device_id", "view_date").distinct()
    first = F.min("view_date").over(Window.partitionBy("device_id"))
    seen = (days.select("view_date", first.alias("cohort_date"))
            .groupBy("cohort_date", F.date_diff("view_date", "cohort_date").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("returning")))
    devices = F.max(F.when(F.col("days_later") == 0, F.col("returning"))).over(Window.partitionBy("cohort_date"))
    return (seen.withColumn("devices", devices)
            .select("cohort_date", "days_later", "devices", "returning",
                    (F.col("returning") / F.col("devices")).alias("rate")))


def _utc_day(seconds: str) -> Column:
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def referrer_session_value(events: DataFrame) -> DataFrame:
    """Sessions, their views and the products seen in them, per day and host that led to
    the session's first view.

    A session is first summed up per product, so what meets in one window is at most one
    row for each product of the catalogue.
    (events: device_id, time_stamp, kafka_ts and the record key, referrer_host, product_id)
    """
    order = ["kafka_ts", "kafka_partition", "kafka_offset", "referrer_host"]
    parts = (session_views(events, keep=[*order, "product_id"])
             .groupBy("device_id", "session_ts", "product_id")
             .agg(F.min(F.struct("ts", *order)).alias("first"), F.count(F.lit(1)).alias("n")))
    session = Window.partitionBy("device_id", "session_ts")
    parts = parts.select(_utc_day("session_ts").alias("session_date"), "product_id", "n", "first",
                         F.min("first").over(session).alias("entry"), F.sum("n").over(session).alias("in_session"))
    opens = F.col("first") == F.col("entry")
    return (parts.groupBy("session_date", F.col("entry.referrer_host").alias("entry_host"))
            .agg(F.count_if(opens).alias("sessions"), F.sum("n").alias("views"),
                 F.count_if(opens & (F.col("in_session") == 1)).alias("single_view_sessions"),
                 F.count_distinct("product_id").alias("products"))
            .withColumn("avg_views", F.col("views") / F.col("sessions")))


_LATEST = 1 << 62


def recommendation_follow_ups(events: DataFrame, window: int = 1800) -> DataFrame:
    """For every recommended product, how often a device that was shown it viewed another one
    within ``window`` seconds, and how many views followed.

    A device's records are cut into spans of time, each with the records just before and
    after it, so a busy device is spread over tasks.  Views and showings meet in sliding
    windows over a span instead of a join of all pairs.
    (events: device_id, time_stamp, collection, product_id, current_url)
    """
    # Clients send any number; the outermost ones meet no other.
    time = F.greatest(F.least(F.col("time_stamp"), F.lit(_LATEST)), F.lit(-_LATEST))
    span = F.lit(8 * window)
    rows = (events.where("device_id IS NOT NULL AND time_stamp IS NOT NULL")
            .select("device_id", time.alias("ts"), "product_id",
                    (F.col("collection") == "product_detail_recommendation_visible").alias("shows"),
                    F.coalesce(url_parameter("current_url", "itm_source") == "recommendation", F.lit(False)).cast("long").alias("led"))
            .withColumn("home", F.call_function("div", "ts", span))
            .withColumn("span", F.explode(F.array_distinct(F.array(
                "home", F.call_function("div", F.col("ts") - window, span), F.call_function("div", F.col("ts") + window, span))))))
    by_time = Window.partitionBy("device_id", "span").orderBy("ts")
    after, before = by_time.rangeBetween(1, window), by_time.rangeBetween(-window, -1)
    rows = (rows.withColumn("low", F.min("product_id").over(after)).withColumn("high", F.max("product_id").over(after))
            .withColumn("shown", F.collect_set(F.when(F.col("shows"), F.struct("product_id"))).over(before))
            .where(F.col("home") == F.col("span")))
    another = F.col("low").isNotNull() & ~(F.col("low").eqNullSafe(F.col("product_id")) & F.col("high").eqNullSafe(F.col("product_id")))

    def counted(product, showings, followed, views, led):
        return F.struct(product.alias("product_id"), showings.alias("showings"), followed.alias("followed"),
                        views.alias("follow_up_views"), led.alias("recommended_views"))

    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    own = F.when(F.col("shows"), F.array(counted(F.col("product_id"), one, another.cast("long"), none, none)))
    follows = F.when(F.col("product_id").isNotNull(), F.transform(
        F.filter("shown", lambda p: ~p["product_id"].eqNullSafe(F.col("product_id"))),
        lambda p: counted(p["product_id"], none, none, one, F.col("led"))))
    sums = [F.sum(c).alias(c) for c in ("showings", "followed", "follow_up_views", "recommended_views")]
    return (rows.select(F.explode(F.array_compact(F.array(own, follows))).alias("some")).select(F.inline("some"))
            .groupBy("product_id").agg(*sums).withColumn("rate", F.col("followed") / F.col("showings")))
