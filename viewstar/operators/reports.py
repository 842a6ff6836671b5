"""View-count reports over accepted events.

Every function takes a DataFrame of accepted events (one row per record, see
:func:`viewstar.operators.decode.accepted`) carrying the columns it names, and
returns an aggregated DataFrame.  Counts are partial aggregations, so a hot
product or store is combined on the map side before any shuffle.  Rankings
order by views descending and then by the natural key ascending (binary string
order, which is code-point order); top-k reports take the ``k`` rows with
``limit`` before numbering them, so the numbering never sees more than ``k``
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _day(day) -> F.Column:
    if isinstance(day, (dt.date, dt.datetime)):
        day = day.strftime("%Y-%m-%d")
    return F.lit(day).cast("date")


def _ranked_top(counts: DataFrame, key: str, k: int) -> DataFrame:
    top = counts.orderBy(F.desc("views"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("views"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "views")


def top_products(events: DataFrame, day, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of ``day`` (events: product_id, view_date)."""
    counts = (events.where((F.col("view_date") == _day(day)) & F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("views")))
    return _ranked_top(counts, "product_id", k)


def with_countries(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Events joined to every country owning their domain (inner join: events
    whose domain has no country drop out; shared domains give one row per
    country).  The lookup is a few hundred rows, so the planner broadcasts it
    from its measured file size."""
    return events.join(lookup.withColumnRenamed("country", "country_name"), "domain", "inner")


def top_countries(events: DataFrame, lookup: DataFrame, day, k: int = 10) -> DataFrame:
    """The ``k`` countries with most views on ``day`` (events: domain, view_date)."""
    on_day = events.where(F.col("view_date") == _day(day))
    counts = (with_countries(on_day, lookup)
              .groupBy("country_name").agg(F.count(F.lit(1)).alias("views")))
    return _ranked_top(counts, "country_name", k)


def top_referrers(events: DataFrame, day, k: int = 5) -> DataFrame:
    """The ``k`` referrer hosts with most views on ``day``."""
    counts = (events.where((F.col("view_date") == _day(day)) & F.col("referrer_host").isNotNull())
              .groupBy("referrer_host").agg(F.count(F.lit(1)).alias("views")))
    return _ranked_top(counts, "referrer_host", k)


def store_views_by_country(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """All-time views per (country, store), ranked within each country."""
    counts = (with_countries(events.where(F.col("store_id").isNotNull()), lookup)
              .groupBy("country_name", "store_id").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("country_name").orderBy(F.desc("views"), F.asc("store_id"))
    return counts.select("country_name", F.row_number().over(w).cast("int").alias("rank"),
                         "store_id", "views")


def product_hourly_views(events: DataFrame, day) -> DataFrame:
    """24 hourly counts, zeros included, for every product viewed on ``day``."""
    on_day = events.where((F.col("view_date") == _day(day)) & F.col("product_id").isNotNull())
    hours = F.array(*[F.count_if(F.col("view_hour") == h) for h in range(24)])
    return (on_day.groupBy("product_id").agg(hours.alias("hours"))
            .select("product_id", F.posexplode("hours").alias("hour", "views")))


def browser_os_hourly_views(events: DataFrame) -> DataFrame:
    """Views per (date, hour, browser family, OS family)."""
    return (events.groupBy("view_date", "view_hour", "browser", "os")
            .agg(F.count(F.lit(1)).alias("views")))


def daily_views(events: DataFrame, keys=("product_id",)) -> DataFrame:
    """Views per view date and ``keys`` (NULL keys are their own group)."""
    return events.groupBy("view_date", *keys).agg(F.count(F.lit(1)).alias("views"))


def daily_top_products(events: DataFrame, k: int = 10) -> DataFrame:
    """For every view date, its ``k`` most viewed products ranked."""
    counts = (events.where(F.col("product_id").isNotNull())
              .groupBy("view_date", "product_id").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("view_date").orderBy(F.desc("views"), F.asc("product_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("view_date", "rank", "product_id", "views"))


def product_rank_change(events: DataFrame, k: int = 10) -> DataFrame:
    """Each day's top ``k`` with the product's rank in the previous day's top ``k``."""
    # Each place counts on its own day and, as the previous one, on the day after.
    places = daily_top_products(events, k).withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
    own = F.col("later") == 0
    return (places.groupBy(F.date_add("view_date", F.col("later")).alias("view_date"), "product_id")
            .agg(F.max(F.when(own, F.col("rank"))).alias("rank"), F.max(F.when(own, F.col("views"))).alias("views"),
                 F.max(F.when(~own, F.col("rank"))).alias("prev_rank"))
            .where(F.col("rank").isNotNull())
            .select("view_date", "rank", "product_id", "views", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("change")))


def product_daily_trend(events: DataFrame) -> DataFrame:
    """Daily views per product with the trailing seven-calendar-day mean.

    Each (product, day) count is spread to the seven days it belongs to and
    summed there: a map-side partial sum instead of a window over a product's
    whole history, so a hot product never lands in one task.
    """
    counts = (events.where(F.col("product_id").isNotNull())
              .groupBy("product_id", "view_date").agg(F.count(F.lit(1)).alias("views")))
    spread = counts.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return (spread.groupBy("product_id", F.date_add("view_date", F.col("k")).alias("view_date"))
            .agg(F.sum(F.when(F.col("k") == 0, F.col("views"))).alias("views"),
                 (F.sum("views") / F.lit(7.0)).alias("avg_7d"))
            .where(F.col("views").isNotNull()))


def hourly_traffic_profile(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Views by country and local hour over all days, with each hour's share."""
    counts = (with_countries(events, lookup)
              .groupBy("country_name", F.col("view_hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("views")))
    total = F.sum("views").over(Window.partitionBy("country_name"))
    return counts.select("country_name", F.col("hour").cast("int"), "views", (F.col("views") / total).alias("share"))


def referrer_product_top(events: DataFrame, k: int = 3) -> DataFrame:
    """For each referrer host, the ``k`` products it sends most views to."""
    counts = (events.where(F.col("referrer_host").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("referrer_host", "product_id").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("referrer_host").orderBy(F.desc("views"), F.asc("product_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("referrer_host", "rank", "product_id", "views"))


def collection_mix_daily(events: DataFrame) -> DataFrame:
    """Records per (view date, collection) and their share of the day."""
    counts = events.groupBy("view_date", "collection").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("view_date"))
    return counts.select("view_date", "collection", "records", (F.col("records") / total).alias("share"))


def bot_traffic_share(events: DataFrame) -> DataFrame:
    """Per view date: views, automated views and their share."""
    from viewstar.functions.agents import is_automated
    return (events.groupBy("view_date")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum(F.when(is_automated("user_agent"), 1).otherwise(0)).cast("bigint")
                 .alias("bot_views"))
            .withColumn("bot_share", F.col("bot_views") / F.col("views")))


def option_popularity(events: DataFrame) -> DataFrame:
    """Selections and distinct products per (option label, value label)."""
    elements = events.select("product_id", F.explode("option").alias("o"))
    return (elements.groupBy(F.col("o.option_label").alias("option_label"),
                             F.col("o.value_label").alias("value_label"))
            .agg(F.count(F.lit(1)).alias("selections"),
                 F.count_distinct("product_id").alias("products")))


def views_rollup_country_store_day(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Views by (country, store, day) with subtotals per (country, store),
    per country and overall; ``level`` is the number of grouped columns."""
    # A rollup copies its input once a level, so views are counted at the finest level first.
    counts = (with_countries(events, lookup).groupBy("country_name", "store_id", "view_date")
              .agg(F.count(F.lit(1)).alias("views")))
    agg = (counts.rollup("country_name", "store_id", "view_date")
           .agg(F.sum("views").alias("views"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), "country_name", "store_id",
                      "view_date", "views")


def stored_daily_views(fact_hour: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(view_date, product_id, views) of the stored hourly fact.  Rows without a stored date
    or a named product are left out."""
    day = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "y-M-d")
    dates = dim_date.select(F.col("id").alias("date_id"), day.alias("view_date")).where("view_date IS NOT NULL")
    products = dim_product.where("product_id IS NOT NULL").select(F.col("id").alias("_id"), F.col("product_id").alias("name"))
    counts = fact_hour.groupBy("product_id", "date_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(dates, "date_id").join(products, F.col("product_id") == F.col("_id"))
            .groupBy("view_date", F.col("name").alias("product_id")).agg(F.sum("n").alias("views")))
