"""Behavioural analytics over accepted events: sessions, co-views, identity
groups, host importance, sketches and anomaly flags.

None of these collects a device's, product's or host's rows into one task:

* sessions are cut per (device, hour) bucket and the few facts that cross a
  bucket edge are carried over on a per-bucket summary;
* product pairs are generated per basket, with large baskets split into
  chunks so one heavy basket spreads over many tasks;
* connected components and PageRank iterate joins and aggregations over the
  whole graph, cutting the lineage with ``checkpoint()`` on the session's
  shared checkpoint directory;
* sketches (HLL, frequent items, quantiles) aggregate partially on the map
  side and merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.operators.common import with_totals
from viewstar.operators.components import connected_components
from viewstar.session import shared_dir

# -- sessions ------------------------------------------------------------------------------
SESSION_GAP_SECONDS = 1800
_BUCKET_SECONDS = 3600
# Client clocks send any integer; from the year 10000 on it is no time of a view.
_LAST_SECOND = 253402300799


def timed_views(events: DataFrame, keep=()) -> DataFrame:
    """Views that can belong to a session: those of a device at a time (``ts``) that can be one."""
    return (events.where(F.col("device_id").isNotNull() & F.col("time_stamp").between(0, _LAST_SECOND))
            .select("device_id", F.col("time_stamp").alias("ts"), *keep))


def session_views(events: DataFrame, gap: int = SESSION_GAP_SECONDS, keep=()) -> DataFrame:
    """Every view with the start of its session (``session_ts``), its own time
    (``ts``) and the columns ``keep``.  Views of a device separated by more than
    ``gap`` seconds start a new session.  (events: device_id, time_stamp in epoch seconds)

    Ordering happens inside (device, hour) buckets.  Whether a bucket's first
    view starts a session, and which session an open bucket continues, only
    needs the previous bucket's last view and last session start, read from
    a one-row-per-bucket summary -- so a device with a huge share of all views
    is still spread over many tasks.  Views whose time stamp lies beyond the year
    9999 or before 1970 belong to no session, like those without one.
    """
    views = timed_views(events, keep).withColumn("bucket", F.floor(F.col("ts") / _BUCKET_SECONDS))
    in_bucket = Window.partitionBy("device_id", "bucket").orderBy("ts")
    views = views.withColumn("prev_ts", F.lag("ts").over(in_bucket))

    per_bucket = views.groupBy("device_id", "bucket").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        # Last session start inside the bucket, not counting its first view.
        F.max(F.when(F.col("ts") - F.col("prev_ts") > gap, F.col("ts"))).alias("last_inner_start"))
    by_device = Window.partitionBy("device_id").orderBy("bucket")
    carried = Window.partitionBy("device_id").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = (per_bucket
                  .withColumn("prev_last", F.lag("last_ts").over(by_device))
                  .withColumn("first_starts",
                              F.col("prev_last").isNull()
                              | (F.col("first_ts") - F.col("prev_last") > gap))
                  .withColumn("bucket_last_start",
                              F.coalesce("last_inner_start",
                                         F.when(F.col("first_starts"), F.col("first_ts"))))
                  .withColumn("carried_start",
                              F.last("bucket_last_start", ignorenulls=True).over(carried)))
    # The session a bucket opens into: the latest start before this bucket.
    per_bucket = per_bucket.withColumn(
        "open_start", F.lag("carried_start").over(by_device))

    # A range frame makes views with equal time stamps peers, so they always
    # share a session whatever order the sort leaves them in.
    running = Window.partitionBy("device_id", "bucket").orderBy("ts") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (views.join(per_bucket.select("device_id", "bucket", "first_starts",
                                         "open_start"), ["device_id", "bucket"])
            .withColumn("is_start",
                        F.when(F.col("prev_ts").isNull(), F.col("first_starts"))
                        .otherwise(F.col("ts") - F.col("prev_ts") > gap))
            .withColumn("inner_start",
                        F.max(F.when(F.col("is_start"), F.col("ts"))).over(running))
            .select("device_id", "ts", F.coalesce("inner_start", "open_start").alias("session_ts"), *keep))


def device_sessions(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Start, end and number of views of each device's sessions."""
    return (session_views(events, gap).groupBy("device_id", "session_ts")
            .agg(F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("views"))
            .select("device_id", F.timestamp_seconds("session_ts").alias("session_start"),
                    F.timestamp_seconds("end_ts").alias("session_end"), "views"))


def session_summary_daily(sessions: DataFrame) -> DataFrame:
    """Per UTC date of session start: sessions, views, single-view sessions,
    mean views and mean length in seconds."""
    length = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("session_start") / 86400).cast("int"))
    return (sessions.groupBy(day.alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("views").cast("bigint").alias("views"),
                 F.sum((F.col("views") == 1).cast("int")).cast("bigint")
                 .alias("single_view_sessions"),
                 F.avg(length.cast("double")).alias("avg_seconds"))
            .withColumn("avg_views", F.col("views") / F.col("sessions"))
            .select("session_date", "sessions", "views", "single_view_sessions", "avg_views",
                    "avg_seconds"))


# -- product pairs -----------------------------------------------------------------------------
PAIR_CHUNK = 2000


def basket_pairs(items: DataFrame, basket_cols, item_col: str = "product_id",
                 chunk: int = PAIR_CHUNK) -> DataFrame:
    """(item_a, item_b, baskets): for every unordered pair of different items,
    a < b, the number of baskets holding both.

    ``items`` holds one row per (basket, item).  A basket of n items is split
    into ceil(n / chunk) chunks by a hash of the item; the left side keeps its
    item's chunk and the right side is copied to every chunk of its basket,
    so each pair is produced exactly once and a basket of any size spreads
    over ceil(n / chunk) tasks.  Items seen in a single basket cannot form a
    pair held by two baskets and are dropped first.
    """
    basket_cols = list(basket_cols)
    reach = items.groupBy(item_col).agg(F.count(F.lit(1)).alias("_in"))
    useful = items.join(reach.where(F.col("_in") >= 2).select(item_col), item_col, "left_semi")
    sizes = (useful.groupBy(*basket_cols).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= 2)
             .withColumn("_chunks", F.ceil(F.col("_n") / chunk).cast("int")))
    sized = useful.join(sizes, basket_cols)
    left = sized.select(*basket_cols, F.col(item_col).alias("item_a"),
                        F.pmod(F.xxhash64(item_col), F.col("_chunks")).alias("_chunk"))
    right = sized.select(*basket_cols, F.col(item_col).alias("item_b"),
                         F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"))
    pairs = (left.join(right, basket_cols + ["_chunk"])
             .where(F.col("item_a") < F.col("item_b")))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))


def product_co_views(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Pairs of products viewed by one device on one day, in at least
    ``min_baskets`` such (device, day) baskets."""
    items = (events.where(F.col("device_id").isNotNull() & F.col("product_id").isNotNull())
             .select("device_id", "view_date", "product_id").distinct())
    return (basket_pairs(items, ["device_id", "view_date"])
            .where(F.col("baskets") >= min_baskets)
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    "baskets"))


# -- connected devices ------------------------------------------------------------------------------
def device_identity_graph(events: DataFrame) -> DataFrame:
    """Devices grouped into probable shoppers: linked when they share a
    non-empty IP address or e-mail address, transitively, over any distance."""
    named = events.where(F.col("device_id").isNotNull())
    links = [named.where(F.col(c) != "").select(F.concat(F.lit("device\x1f"), "device_id").alias("a"),
                                                F.concat(F.lit(f"{c}\x1f"), F.col(c)).alias("b"))
             for c in ("ip", "email_address")]
    groups = (connected_components(links[0].unionByName(links[1])).where(F.col("node").startswith("device\x1f"))
              .select(F.expr("substring(node, 8)").alias("device_id"), "component"))
    sizes = groups.groupBy("component").agg(F.min("device_id").alias("component_id"),
                                            F.count(F.lit(1)).alias("component_size"))
    return (named.select("device_id").distinct().join(groups.join(sizes, "component"), "device_id", "left")
            .select("device_id", F.coalesce("component_id", "device_id").alias("component_id"),
                    F.coalesce("component_size", F.lit(1)).cast("bigint").alias("component_size")))


# -- PageRank ------------------------------------------------------------------------------------------
def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int = 1000, check_every: int = 10,
             checkpoint_every: int = 2) -> DataFrame:
    """(node, rank_score) for a weighted directed graph (src, dst, weight).

    r = (1 - d)/N + d * (sum of r(src) * w / out_weight(src) over in-edges
    + mass of nodes without out-edges / N), from r = 1/N, until the total
    absolute change of one iteration is below ``tolerance`` (tested every
    ``check_every`` iterations).  An iteration reads the previous ranks three
    times (inflow, dangling mass, previous value), so the lineage is cut with
    ``checkpoint()`` every ``checkpoint_every`` iterations to keep plans small.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w"))
                                            .alias("share")).checkpoint()
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct()
             .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                   "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank_score double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        contrib = (links.join(r.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
        dangling = (r.where(~F.col("has_out"))
                    .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling")))
        return (r.select("node", "has_out", F.col("rank").alias("old"))
                .join(contrib, "node", "left").transform(lambda df: with_totals(df, dangling))
                .select("node", "has_out",
                        (F.lit((1 - damping) / n)
                         + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                             + F.col("dangling") / F.lit(n))).alias("rank"),
                        "old"))

    for i in range(1, max_iterations + 1):
        nxt = step(ranks)
        if i % checkpoint_every == 0 or i % check_every == 0:
            nxt = nxt.checkpoint()
        if i % check_every == 0:
            change = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            ranks = nxt.drop("old")
            if change < tolerance:
                break
        else:
            ranks = nxt.drop("old")
    else:
        raise RuntimeError(f"ranks still change by more than {tolerance} after {max_iterations} iterations")
    return ranks.select("node", F.col("rank").alias("rank_score"))


def host_referral_rank(events: DataFrame) -> DataFrame:
    """PageRank of hosts in the referrer -> page traffic graph."""
    edges = (events.where(F.col("referrer_host").isNotNull() & F.col("current_host").isNotNull())
             .groupBy(F.col("referrer_host").alias("src"), F.col("current_host").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))
    return pagerank(edges).select(F.col("node").alias("host"), "rank_score")


# -- sketches ------------------------------------------------------------------------------------------
def approx_distinct_devices(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per (store, day) from mergeable HLL sketches
    (2^14 buckets: about 0.8% relative error; exact for small counts)."""
    return (events.where(F.col("store_id").isNotNull())
            .groupBy("store_id", "view_date")
            .agg(F.hll_sketch_agg("device_id", lg_config_k).alias("sketch"))
            .select("store_id", "view_date",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("devices")))


def approx_top_products(events: DataFrame, share: float = 0.0075,
                        max_items: int = 200, tracked: int = 10000) -> DataFrame:
    """Heavy-hitter products in one pass with a frequent-items sketch.

    The sketch tracks at most ``tracked`` items (count error about 3.5/tracked
    of all views); products whose estimated views reach ``share`` of the total
    are returned -- between the 0.5% that must never appear and the 1% that
    must always appear, with room for the sketch's error on both sides.
    """
    products = events.where(F.col("product_id").isNotNull())
    summary = products.agg(
        F.expr(f"approx_top_k(product_id, {max_items}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return (summary.select(F.explode("top").alias("t"), "n")
            .where(F.col("t.count") >= F.col("n") * share)
            .select(F.col("t.item").alias("product_id"), F.col("t.count").cast("bigint")
                    .alias("views")))


def approx_view_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: devices and approximate p50/p90/p99 of views per device."""
    per_device = (events.where(F.col("device_id").isNotNull())
                  .groupBy("view_date", "device_id").agg(F.count(F.lit(1)).alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (per_device.groupBy("view_date")
            .agg(F.count(F.lit(1)).alias("devices"), q.alias("q"))
            .select("view_date", "devices", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


# -- anomalies ------------------------------------------------------------------------------------------
def hourly_view_anomalies(events: DataFrame, days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Product-hours whose views exceed the same hour of the previous ``days``
    days by more than ``threshold`` population standard deviations.

    Each observed count is sent to its own day and forward to the ``days`` days whose
    baseline it belongs to, and sums of counts and squares are aggregated there; hours
    without views count as zero through the fixed divisor.  The test for a
    non-zero deviation is done on exact integers.
    """
    v = (events.where(F.col("product_id").isNotNull())
         .groupBy("product_id", "view_date", F.col("view_hour").alias("hour"))
         .agg(F.count(F.lit(1)).alias("views")))
    spread = v.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(days))))
    earlier = F.when(F.col("k") > 0, F.col("views")).otherwise(0)
    joined = (spread.groupBy("product_id", F.date_add("view_date", F.col("k")).alias("view_date"), "hour")
              .agg(F.sum(F.when(F.col("k") == 0, F.col("views"))).alias("views"),
                   F.sum(earlier).alias("s1"), F.sum(earlier * earlier).alias("s2"))
              .where(F.col("views").isNotNull()))
    spread_num = F.lit(days) * F.col("s2") - F.col("s1") * F.col("s1")
    z = (F.lit(days) * F.col("views") - F.col("s1")) / F.sqrt(spread_num.cast("double"))
    return (joined.where(spread_num > 0)
            .select("product_id", "view_date", F.col("hour").cast("int"), "views",
                    (F.col("s1") / F.lit(float(days))).alias("baseline_mean"), z.alias("z"))
            .where(F.col("z") > threshold))
