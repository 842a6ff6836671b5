"""Fact rows: events with their natural keys swapped for dimension ids.

Each resolution is a left outer join, so an event whose key is not stored
keeps its row with a NULL id; a natural key stored under two ids gives the
event one row per id; NULL keys never match.  Country-keyed facts first fan
each event out to every country owning its page domain (one row with a NULL
country when none does).

Dimensions are small next to the events; the planner broadcasts them when
their measured size allows and otherwise shuffles, with adaptive execution
splitting the partitions of a hot product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["kafka_partition", "kafka_offset"]


def _with_product_key(events: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Events with ``product_key``.  The second join column matters to events without a
    product only: they match nothing anyway, and it spreads them over all partitions."""
    spread = F.when(F.col("product_id").isNull(), F.xxhash64(*KEY)).otherwise(F.lit(0).cast("bigint"))
    products = dim_product.select(F.col("id").alias("product_key"), "product_id",
                                  F.lit(0).cast("bigint").alias("_spread"))
    return events.withColumn("_spread", spread).join(products, ["product_id", "_spread"], "left").drop("_spread")


def resolve_key(events: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(record key, product_id, product_key) for each event."""
    return (_with_product_key(events.select(*KEY, "product_id"), dim_product)
            .select(*KEY, "product_id", "product_key"))


def resolve_composite_key(events: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(record key, date_key): the date member of the event's year, month,
    day and hour, NULL when not stored."""
    dim = dim_date.select(F.col("id").alias("date_key"), "year", "month", "day", "hour")
    ev = events.select(*KEY, "year", "month", "day", F.col("view_hour").alias("hour"))
    return ev.join(dim, ["year", "month", "day", "hour"], "left").select(*KEY, "date_key")


def fan_out_countries(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per (event, country owning its domain); NULL country if none."""
    owners = lookup.select("domain", F.col("country").alias("country_name"))
    return events.join(owners, "domain", "left")


def fact_country_store(events: DataFrame, lookup: DataFrame, dim_store: DataFrame,
                       dim_country: DataFrame) -> DataFrame:
    """Store-by-country fact rows with natural keys alongside."""
    stores = dim_store.select(F.col("id").alias("store_key"), "store_id")
    countries = dim_country.select(F.col("id").alias("country_key"), "domain", "country_name")
    rows = fan_out_countries(events.select(*KEY, "store_id", "domain", "view_date"), lookup)
    return (rows.join(stores, "store_id", "left")
            .join(countries, ["domain", "country_name"], "left")
            .select(*KEY, "store_id", "store_key", "domain", "country_name", "country_key",
                    "view_date"))


def fact_hourly(events: DataFrame, dim_product: DataFrame, dim_user_agent: DataFrame,
                dim_date: DataFrame) -> DataFrame:
    """Hourly fact rows: product, user-agent and hour ids, natural parts alongside."""
    agents = dim_user_agent.select(F.col("id").alias("user_agent_key"), "os", "browser")
    dates = dim_date.select(F.col("id").alias("date_key"), "year", "month", "day", "hour")
    ev = events.select(*KEY, "product_id", "os", "browser", "year", "month", "day",
                       F.col("view_hour").alias("hour"), "view_date")
    return (_with_product_key(ev, dim_product)
            .join(agents, ["os", "browser"], "left")
            .join(dates, ["year", "month", "day", "hour"], "left")
            .select(*KEY, "product_id", "product_key", "user_agent_key", "year", "month",
                    "day", "hour", "date_key", "view_date"))


def fact_daily(events: DataFrame, lookup: DataFrame, dim_product: DataFrame,
               dim_referrer: DataFrame, dim_country: DataFrame,
               dim_date: DataFrame) -> DataFrame:
    """Daily fact rows: country, product, referrer and whole-day ids."""
    referrers = dim_referrer.select(F.col("id").alias("referrer_key"),
                                    F.col("referrer_url").alias("referrer_host"))
    countries = dim_country.select(F.col("id").alias("country_key"), "domain", "country_name")
    days = (dim_date.where(F.col("hour") == 24)
            .select(F.col("id").alias("date_key"), "year", "month", "day"))
    ev = events.select(*KEY, "domain", "product_id", "referrer_host", "view_date",
                       "year", "month", "day")
    return (_with_product_key(fan_out_countries(ev, lookup), dim_product)
            .join(countries, ["domain", "country_name"], "left")
            .join(referrers, "referrer_host", "left")
            .join(days, ["year", "month", "day"], "left")
            .select(*KEY, "country_name", "country_key", "product_id", "product_key",
                    "referrer_host", "referrer_key", "view_date", "date_key"))


# Stored layout of each fact: output column -> column of the builders above.
FACT_COLUMNS = {
    "fact_each_country": {"store_id": "store_key", "country_id": "country_key"},
    "fact_every_hour": {"product_id": "product_key", "user_agent_id": "user_agent_key",
                        "date_id": "date_key"},
    "fact_every_day": {"country_id": "country_key", "product_id": "product_key",
                       "referrer_url_id": "referrer_key", "date_id": "date_key"},
}


def stored_fact(fact: str, rows: DataFrame) -> DataFrame:
    """Fact builder rows in the stored layout (ids only, plus view_date)."""
    return rows.select(*[F.col(src).cast("bigint").alias(dst)
                         for dst, src in FACT_COLUMNS[fact].items()], "view_date")
