"""Patterns in what shoppers view: products followed in the same order by many devices,
and hours at which interest in a product changed for good."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.operators.analytics import session_views
from viewstar.operators.common import dense_index, numbered
from viewstar.session import shared_dir

_SESSION = ["device_id", "session_ts"]
# Up to so many products, or paths of a step, are sent to every task.
BROADCAST_ROWS = 500_000


def product_steps(events: DataFrame) -> DataFrame:
    """The products of every session (device_id, session_ts, product_id, at) in the order of
    ``at``; views without a product are left out, and one repeated at once counts once.

    Views are ordered within hours.  An hour's first view meets the last one before it
    through one row per hour, so a session without end is spread over tasks.
    """
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    views = (session_views(events, keep=[*order, "product_id"]).where("product_id IS NOT NULL")
             .select(*_SESSION, "product_id", F.floor(F.col("ts") / 3600).alias("hour"), F.struct("ts", *order).alias("at")))
    lasts = (views.groupBy(*_SESSION, "hour").agg(F.max_by("product_id", "at").alias("last"))
             .select(*_SESSION, "hour", F.lag("last").over(Window.partitionBy(*_SESSION).orderBy("hour")).alias("carried")))
    before = F.lag("product_id").over(Window.partitionBy(*_SESSION, "hour").orderBy("at"))
    return (views.withColumn("before", before).join(lasts, [*_SESSION, "hour"])
            .where(~F.coalesce("before", "carried").eqNullSafe(F.col("product_id")))
            .select(*_SESSION, "product_id", "at"))


def frequent_view_paths(events: DataFrame, min_devices: int = 5, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more products that many devices view in this order within a session,
    with or without others between them.

    A path counts if at least ``min_devices`` devices follow it, and ``min_share`` of all that
    view two products in a session.  Paths grow by one product a step.  A session keeps only
    the earliest place where it completes a path; what comes later can extend it.  A path that
    too few follow is dropped with all that would begin with it, as no longer one has more.
    (events: device_id, time_stamp, kafka_ts and the record key, product_id)
    """
    shared_dir(events.sparkSession)
    steps = product_steps(events).checkpoint()
    walkers = (steps.groupBy(*_SESSION).count().where("count > 1").agg(F.count_distinct("device_id")).first()[0])
    least = max(min_devices, math.ceil(round(min_share * walkers, 9)))

    def followed(by: list[str], places: DataFrame) -> DataFrame:
        return places.groupBy(*by).agg(F.count_distinct("device_id").alias("devices")).where(F.col("devices") >= least)

    def small(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

    # Products and the paths of a step are numbered, so what is counted and moved is small.
    items = dense_index(followed(["product_id"], steps), "product_id", "item").checkpoint()
    steps = steps.join(small(items), "product_id").select(*_SESSION, "item", "at").repartition(*_SESSION)
    lasts = steps.groupBy(*_SESSION, "item").agg(F.max("at").alias("last"))
    places = steps.groupBy(*_SESSION, "item").agg(F.min("at").alias("end")).withColumn("path", F.col("item").cast("bigint")).drop("item")
    names = items.select(F.col("item").cast("bigint").alias("path"), F.array("product_id").alias("products"))
    levels = []
    while True:
        # A product can follow a path if its last view in the session comes after the path's end.
        longer = followed(["path", "item"], places.join(lasts, _SESSION).where(F.col("last") > F.col("end")))
        longer = numbered(longer, ["path", "item"], "longer").checkpoint()
        named = (longer.join(names, "path").join(items, "item")
                 .select(F.col("longer").alias("path"), F.array_append("products", F.col("product_id")).alias("products"), "devices").checkpoint())
        levels.append(named.select(F.col("products").alias("path"), "devices"))
        if longer.isEmpty():
            break
        names = named.drop("devices")
        # Leaving out its last product but one, a longer path is one of these: no other product can come last.
        ending = small(longer.select("item").distinct())
        steps, lasts = steps.join(ending, "item", "left_semi"), lasts.join(ending, "item", "left_semi")
        places = places.join(small(longer.select("path").distinct()), "path", "left_semi")
        places = (places.join(steps, _SESSION).where(F.col("at") > F.col("end"))
                  .join(small(longer.select("path", "item", "longer")), ["path", "item"])
                  .groupBy(*_SESSION, F.col("longer").alias("path")).agg(F.min("at").alias("end")).checkpoint())
    return reduce(DataFrame.union, levels)


def best_cuts(hours: np.ndarray, views: np.ndarray, reach: np.ndarray) -> list[int]:
    """Where to cut a series so that each part has a steady rate, given its hours with views.

    ``reach[t]`` is the weight of all hours before ``t``.  Of all ways to cut, the sum of
    -2 S ln(S / W) over parts with S views and weight W, plus 2 ln(hours) for each cut, is
    smallest; equal sums go to fewer, then earlier cuts.  The best place for a cut between two
    hours with views is right after the first or before the second, so no other is tried.
    Parts are joined from the end, and an end that a cut here would beat by more than its
    price is never tried again.
    """
    n = len(reach) - 1
    price = 2 * math.log(n)
    # Hours without weight have no views; a cut before them costs the same and is earlier.
    spots = np.unique(np.r_[0, np.searchsorted(reach, reach[hours]), hours + 1, n])
    seen = np.r_[0, np.cumsum(views)][np.searchsorted(hours, spots)]
    weight, last = reach[spots] / reach[-1], len(spots) - 1
    rest, cuts, then = np.zeros(last + 1), np.zeros(last + 1, int), np.full(last + 1, last)
    live = np.array([last])
    for at in range(last - 1, -1, -1):
        s, w = seen[live] - seen[at], weight[live] - weight[at]
        cost = rest[live] - 2 * s * np.log(np.where(s > 0, s, 1) / np.where(s > 0, w, 1))
        low = cost.min()
        equal = 1e-11 * (1 + abs(low))
        then[at] = min(live[cost <= low + equal], key=lambda end: (cuts[end], end))
        cuts[at] = cuts[then[at]] + 1
        rest[at] = low + price
        live = np.r_[live[cost <= low + price + equal], at]
    found, at = [], then[0]
    while at != last:
        found.append(int(spots[at]))
        at = then[at]
    return found


def view_change_points(events: DataFrame) -> DataFrame:
    """Hours at which a product's views lastingly rose or fell, with its views a day before and
    after, apart from the usual rhythm of the day.

    An hour weighs as much as its hour of day has of all records.  Views are counted by hour
    first, so a product brings its task one row an hour at most.
    (events: product_id, kafka_ts)
    """
    shared_dir(events.sparkSession)
    hour = F.floor(F.unix_seconds("kafka_ts") / 3600)
    counts = (events.where("kafka_ts IS NOT NULL").groupBy("product_id", hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("views")).checkpoint())
    rhythm = counts.groupBy(F.pmod("hour", F.lit(24)).alias("of_day")).agg(
        F.sum("views").alias("views"), F.min("hour").alias("first"), F.max("hour").alias("last")).collect()
    first, last = min((r["first"] for r in rhythm), default=0), max((r["last"] for r in rhythm), default=0)
    of_day = np.zeros(24, np.int64)
    for r in rhythm:
        of_day[r["of_day"]] = r["views"]
    reach = np.r_[0, np.cumsum(of_day[np.arange(first, last + 1) % 24])]
    day = int(of_day.sum())

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        hours, views = rows["hour"].to_numpy() - first, rows["views"].to_numpy()
        cuts = best_cuts(hours, views, reach)
        edges = np.array([0, *cuts, len(reach) - 1])
        seen = np.r_[0, np.cumsum(views)][np.searchsorted(hours, edges)]
        daily = np.diff(seen) / (np.diff(reach[edges]) / day)
        return pd.DataFrame({"product_id": rows["product_id"].iloc[0], "hour": edges[1:-1] + first,
                             "daily_before": daily[:-1], "daily_after": daily[1:]})

    return (counts.where("product_id IS NOT NULL").groupBy("product_id")
            .applyInPandas(changes, "product_id string, hour long, daily_before double, daily_after double")
            .select("product_id", F.timestamp_seconds(F.col("hour") * 3600).alias("change_hour"), "daily_before", "daily_after"))
