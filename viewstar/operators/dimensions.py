"""Dimension members: what a batch carries, what is new, and their ids.

Dimensions are insert-only sets of natural keys.  A batch's new members are
its distinct keys minus the stored ones (an anti-join on the key after both
sides are reduced to distinct keys), so loading the same batch again adds
nothing.  New members get ids from :mod:`viewstar.functions.keys`, checked
for collisions before they are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.functions.keys import date_id, natural_key, surrogate_id

# Logical dimension -> (natural key columns, id namespace).
DIMENSIONS = {
    "dim_product": (["product_id"], "product"),
    "dim_store": (["store_id"], "store"),
    "dim_country": (["domain", "country_name"], "country"),
    "dim_referrer_url": (["referrer_url"], "referrer"),
    "dim_user_agent": (["os", "browser"], "user_agent"),
    "dim_date": (["year", "month", "day", "hour"], "date"),
}


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> F.Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def subtract_null_safe(batch: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Distinct batch keys equal to no stored key, NULL equal to NULL (the
    semantics of ``EXCEPT DISTINCT``)."""
    b = batch.select(*keys).distinct()
    s = stored.select(*keys).distinct()
    return b.join(s, _null_safe_on(b, s, keys), "left_anti")


def subtract_exact(batch: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Distinct non-NULL batch keys equal to no stored key."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    b = batch.select(*keys).where(not_null).distinct()
    s = stored.select(*keys).where(not_null).distinct()
    return b.join(s, keys, "left_anti")


def distinct_members(events: DataFrame) -> DataFrame:
    """(dimension, member): the distinct keys a batch carries for product,
    store, referrer and domain; NULL is one member of each."""
    parts = [
        events.select(F.lit("product").alias("dimension"), F.col("product_id").alias("member")),
        events.select(F.lit("store"), F.col("store_id").cast("string")),
        events.select(F.lit("referrer"), F.col("referrer_host")),
        events.select(F.lit("domain"), F.col("domain")),
    ]
    return reduce(DataFrame.union, parts).distinct()


def new_members(events: DataFrame, stored_product: DataFrame, stored_store: DataFrame,
                stored_referrer: DataFrame) -> DataFrame:
    """(dimension, member) for batch keys not stored yet, compared NULL-safely."""
    pairs = [
        ("product", events.select(F.col("product_id").alias("m")),
         stored_product.select(F.col("product_id").alias("m"))),
        ("store", events.select(F.col("store_id").cast("string").alias("m")),
         stored_store.select(F.col("store_id").cast("string").alias("m"))),
        ("referrer", events.select(F.col("referrer_host").alias("m")),
         stored_referrer.select(F.col("referrer_url").alias("m"))),
    ]
    parts = [subtract_null_safe(b, s, ["m"]).select(F.lit(name).alias("dimension"),
                                                     F.col("m").alias("member"))
             for name, b, s in pairs]
    return reduce(DataFrame.union, parts)


def country_pairs(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """(domain, country, views): page domains matched exactly to the lookup."""
    counts = events.groupBy("domain").agg(F.count(F.lit(1)).alias("views"))
    return counts.join(lookup, "domain", "inner").select("domain", "country", "views")


# Event columns each dimension's natural keys come from.
MEMBER_COLUMNS = {
    "dim_product": ["product_id"],
    "dim_store": ["store_id"],
    "dim_referrer_url": ["referrer_host"],
    "dim_user_agent": ["os", "browser"],
    "dim_date": ["year", "month", "day"],
    "dim_country": ["domain"],
}


def dimension_members(dimension: str, events: DataFrame,
                      lookup: DataFrame | None = None) -> DataFrame:
    """A batch's natural keys of one dimension, before comparison with storage
    (``events`` needs only that dimension's ``MEMBER_COLUMNS``)."""
    if dimension == "dim_referrer_url":
        return events.select(F.col("referrer_host").alias("referrer_url"))
    if dimension == "dim_country":
        return (events.select("domain").distinct()
                .join(lookup, "domain", "inner")
                .select("domain", F.col("country").alias("country_name")))
    return events.select(*MEMBER_COLUMNS[dimension])


def batch_members(events: DataFrame, lookup: DataFrame | None = None) -> dict[str, DataFrame]:
    """A batch's natural keys per dimension, before comparison with storage."""
    dims = [d for d in MEMBER_COLUMNS if d != "dim_country" or lookup is not None]
    return {d: dimension_members(d, events, lookup) for d in dims}


def new_dimension_members(dimension: str, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Members to append to ``dimension``: distinct non-NULL batch keys that
    are not stored.  For ``dim_date`` a new *day* (one with no stored row at
    all) expands into its 25 members, hours 0-23 and 24 for the whole day."""
    keys, _ = DIMENSIONS[dimension]
    if dimension == "dim_date":
        days = subtract_exact(batch, stored, ["year", "month", "day"])
        return explode_day_hours(days)
    return subtract_exact(batch, stored, keys)


def explode_day_hours(days: DataFrame) -> DataFrame:
    """(year, month, day) -> 25 rows with hour 0..24."""
    return days.select("year", "month", "day",
                       F.explode(F.sequence(F.lit(0), F.lit(24))).alias("hour"))


def explode_hours(events: DataFrame) -> DataFrame:
    """The 25 date members of every distinct day in the events."""
    days = events.select("year", "month", "day").where(F.col("year").isNotNull()).distinct()
    return explode_day_hours(days)


def filter_day_members(dim_date: DataFrame) -> DataFrame:
    """Whole-day members (hour 24) of the date dimension."""
    return dim_date.where(F.col("hour") == 24).select("id", "year", "month", "day")


def with_ids(dimension: str, members: DataFrame) -> DataFrame:
    """Members with their surrogate ``id`` column first."""
    keys, namespace = DIMENSIONS[dimension]
    if dimension == "dim_date":
        ident = date_id("year", "month", "day", "hour")
    else:
        ident = surrogate_id(namespace, natural_key(*keys))
    return members.select(ident.alias("id"), *keys)


def checked_ids(new: DataFrame, stored: DataFrame) -> DataFrame:
    """New members with ids, failing the job if two new members share an id
    or a new id is already used by a stored member.

    The check is part of the plan (``assert_true``), so it runs inside the
    write that consumes it instead of as a separate pass.
    """
    per_id = new.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    used = stored.select(F.col("id")).distinct().withColumn("_used", F.lit(True))
    checked = (new.join(per_id, "id").join(used, "id", "left")
               .where(F.assert_true((F.col("_n") == 1) & F.col("_used").isNull(),
                                    "surrogate id collision").isNull()))
    return checked.drop("_n", "_used")


def surrogate_key_table(members: dict[str, DataFrame]) -> DataFrame:
    """(dimension, natural_key, id) for every distinct non-NULL key, failing on
    a collision within a dimension.  ``members`` maps a namespace (product,
    store, referrer, country) to a DataFrame of its key columns."""
    parts = []
    for namespace, df in members.items():
        key = natural_key(*df.columns)
        parts.append(df.select(F.lit(namespace).alias("dimension"), key.alias("natural_key"),
                               surrogate_id(namespace, key).alias("id"))
                     .where(F.col("natural_key").isNotNull()))
    ids = reduce(DataFrame.union, parts).distinct()
    per_id = ids.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("_n"))
    return (ids.join(per_id, ["dimension", "id"])
            .where(F.assert_true(F.col("_n") == 1, "surrogate id collision").isNull())
            .select("dimension", "natural_key", "id"))
