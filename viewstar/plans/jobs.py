"""The job catalog: every report, audit, load and model as a function of a
session and a tables folder.

A tables folder holds the landed ``view_records``, the ``tld_countries``
lookup and an existing warehouse stored as ``wh_*`` tables (see
:data:`viewstar.plans.store.STORED_NAMES`).  Jobs that write -- loads,
maintenance, archives -- never modify that folder: they work on a fresh
warehouse under the session's shared checkpoint directory that starts from
the stored tables, and return what they wrote, read back.

Report parameters default to the days the shop's dashboards open on; pass
others as keyword arguments.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.functions.local_time import local_time_parts as _time_parts
from viewstar.functions.urls import normalize_host as _normalize_host
from viewstar.functions.urls import url_host as _url_host
from viewstar.functions.urls import url_page
from viewstar.functions.urls import url_tld as _url_tld
from viewstar.operators import audience, audits, decode, dimensions, facts, reports
from viewstar.operators.pseudonyms import with_pseudonyms
from viewstar.plans import load as loader
from viewstar.plans.store import STORED_NAMES, Warehouse
from viewstar.session import fresh_dir, table_path
from viewstar.sources.lookup import read_lookup_table, tld_lookup
from viewstar.sources import records as record_source

# The day the daily dashboards open on, and the day of the stored warehouse
# that its own reports open on.
REPORT_DAY = "2024-06-10"
WAREHOUSE_REPORT_DAY = "2024-05-20"


# -- shared inputs -------------------------------------------------------------
def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_source.read_view_records(spark, tables_dir)


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tld_lookup(read_lookup_table(spark, tables_dir))


def accepted(spark: SparkSession, tables_dir: str, columns,
             normalize_hosts: bool = False, distinct: bool = True) -> DataFrame:
    return decode.accepted(records(spark, tables_dir), columns, distinct, normalize_hosts)


def stored(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table of the stored warehouse, under its logical name."""
    return spark.read.parquet(table_path(tables_dir, STORED_NAMES[table]))


def new_warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    """A fresh warehouse under the shared directory, starting from the stored one."""
    return Warehouse(spark, fresh_dir(spark, purpose), seed_dir=tables_dir)


# -- records, decoding and quarantine -----------------------------------------
def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with their reason, written to the rejects table."""
    wh = new_warehouse(spark, tables_dir, "rejects")
    rejects = decode.rejected_records(records(spark, tables_dir))
    wh.write_side_table(loader.REJECTS_TABLE, rejects.withColumn("batch_id", F.lit("all")),
                        ["batch_id"])
    return (wh.read_side_table(loader.REJECTS_TABLE)
            .select("kafka_partition", "kafka_offset", "reason", "value"))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen decoded fields of every record that is one JSON object."""
    return decode.decode_events(records(spark, tables_dir))


def project_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events flattened to the warehouse's fields."""
    return decode.project_event_fields(records(spark, tables_dir))


def tld_lookup_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(domain, country) pairs of the country lookup."""
    return lookup(spark, tables_dir)


def url_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of every distinct page and referrer URL of accepted records."""
    ev = accepted(spark, tables_dir, ["current_url", "referrer_url"])
    urls = (ev.select(F.explode(F.array("current_url", "referrer_url")).alias("url"))
            .where(F.col("url").isNotNull()).distinct())
    return urls.select("url", _url_host("url").alias("host"))


def url_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level domain of every distinct page host of accepted records."""
    hosts = (accepted(spark, tables_dir, ["current_host"])
             .select(F.col("current_host").alias("host"))
             .where(F.col("host").isNotNull()).distinct())
    return hosts.select("host", _url_tld("host").alias("tld"))


def normalize_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct page host with its normalised host and domain."""
    hosts = (accepted(spark, tables_dir, ["current_host"])
             .select(F.col("current_host").alias("host"))
             .where(F.col("host").isNotNull()).distinct())
    return hosts.select("host", _normalize_host("host").alias("normalized_host"),
                        _url_tld(_normalize_host("host")).alias("normalized_tld"))


def local_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and parts of every distinct local_time of JSON-object records."""
    times = (decode.events(records(spark, tables_dir))
             .where(F.col("is_object") & F.col("local_time").isNotNull())
             .select("local_time").distinct())
    return times.select("local_time", *_time_parts("local_time"))


def classify_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser and OS family of every distinct user agent of accepted records."""
    from viewstar.functions.agents import browser_family, os_family
    agents = accepted(spark, tables_dir, ["user_agent"]).select("user_agent").distinct()
    return agents.select("user_agent", browser_family("user_agent").alias("browser"),
                         os_family("user_agent").alias("os"))


# -- members, keys and joins -----------------------------------------------------
def distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct natural keys a batch carries, per dimension."""
    ev = accepted(spark, tables_dir, ["product_id", "store_id", "referrer_host", "domain"])
    return dimensions.distinct_members(ev)


def new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch keys not stored yet, NULL-safe, per dimension."""
    ev = accepted(spark, tables_dir, ["product_id", "store_id", "referrer_host"])
    return dimensions.new_members(ev, stored(spark, tables_dir, "dim_product"),
                                  stored(spark, tables_dir, "dim_store"),
                                  stored(spark, tables_dir, "dim_referrer_url"))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable ids of every product, store, referrer and country key."""
    ev = accepted(spark, tables_dir, ["product_id", "store_id", "referrer_host", "domain"])
    countries = (ev.select("domain").distinct()
                 .join(lookup(spark, tables_dir), "domain")
                 .select("domain", "country"))
    return dimensions.surrogate_key_table({
        "product": ev.select("product_id"),
        "store": ev.select("store_id"),
        "referrer": ev.select("referrer_host"),
        "country": countries,
    })


def country_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(domain, country, views) for page domains the lookup knows."""
    return dimensions.country_pairs(accepted(spark, tables_dir, ["domain"]),
                                    lookup(spark, tables_dir))


def resolve_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's stored product id (NULL when not stored)."""
    return facts.resolve_key(accepted(spark, tables_dir, ["product_id"]),
                             stored(spark, tables_dir, "dim_product"))


def resolve_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's stored date-member id for its hour (NULL when not stored)."""
    ev = accepted(spark, tables_dir, ["year", "month", "day", "view_hour"])
    return facts.resolve_composite_key(ev, stored(spark, tables_dir, "dim_date"))


def filter_day_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-day members of the stored date dimension."""
    return dimensions.filter_day_members(stored(spark, tables_dir, "dim_date"))


def explode_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 date members of every day seen in accepted events."""
    return dimensions.explode_hours(accepted(spark, tables_dir, ["year", "month", "day"]))


# -- dimension and fact loads ------------------------------------------------------
_DIM_OUTPUT = {
    "dim_product": ["product_id"],
    "dim_store": ["store_id"],
    "dim_referrer_url": ["referrer_url"],
    "dim_country": ["domain", "country_name"],
    "dim_date": ["year", "month", "day", "hour"],
    "dim_user_agent": ["os", "browser"],
}


def _load_one_dimension(spark: SparkSession, tables_dir: str, dimension: str) -> DataFrame:
    wh = new_warehouse(spark, tables_dir, dimension)
    ev = accepted(spark, tables_dir, dimensions.MEMBER_COLUMNS[dimension])
    members = dimensions.dimension_members(dimension, ev, lookup(spark, tables_dir))
    appended = loader.load_dimension(wh, dimension, members, "batch-0")
    return appended.select(*_DIM_OUTPUT[dimension])


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids appended to the product dimension."""
    return _load_one_dimension(spark, tables_dir, "dim_product")


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ids appended to the store dimension."""
    return _load_one_dimension(spark, tables_dir, "dim_store")


def dim_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrer hosts appended to the referrer dimension."""
    return _load_one_dimension(spark, tables_dir, "dim_referrer_url")


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(domain, country) pairs appended to the country dimension."""
    return _load_one_dimension(spark, tables_dir, "dim_country")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date members (25 per new day) appended to the date dimension."""
    return _load_one_dimension(spark, tables_dir, "dim_date")


def dim_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(os, browser) pairs appended to the user-agent dimension."""
    return _load_one_dimension(spark, tables_dir, "dim_user_agent")


_FACT_OUTPUT = {
    "fact_each_country": ["kafka_partition", "kafka_offset", "store_id", "store_key", "domain",
                          "country_name", "country_key"],
    "fact_every_hour": ["kafka_partition", "kafka_offset", "product_id", "product_key",
                        "user_agent_key", "year", "month", "day", "hour", "date_key"],
    "fact_every_day": ["kafka_partition", "kafka_offset", "country_name", "country_key",
                       "product_id", "product_key", "referrer_host", "referrer_key",
                       "view_date", "date_key"],
}


_FACT_DIMENSIONS = {
    "fact_each_country": ["dim_store", "dim_country"],
    "fact_every_hour": ["dim_product", "dim_user_agent", "dim_date"],
    "fact_every_day": ["dim_country", "dim_product", "dim_referrer_url", "dim_date"],
}


def _load_one_fact(spark: SparkSession, tables_dir: str, fact: str) -> DataFrame:
    """A fact's rows with their natural keys, after loading the dimensions it refers to.

    The decoded events and the fact's rows are written once to the shared folder and
    used from there."""
    wh = new_warehouse(spark, tables_dir, fact)
    ev = accepted(spark, tables_dir, loader.LOAD_COLUMNS).checkpoint()
    lk = lookup(spark, tables_dir)
    loader.load_dimensions(wh, ev, lk, "batch-0", names=_FACT_DIMENSIONS[fact])
    rows = loader.build_facts(wh, ev, lk)[fact].checkpoint()
    wh.write_batch(fact, facts.stored_fact(fact, rows), "batch-0")
    return rows.select(*_FACT_OUTPUT[fact])


def fact_country_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-by-country fact rows appended for all accepted records."""
    return _load_one_fact(spark, tables_dir, "fact_each_country")


def fact_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fact rows appended for all accepted records."""
    return _load_one_fact(spark, tables_dir, "fact_every_hour")


def fact_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact rows appended for all accepted records."""
    return _load_one_fact(spark, tables_dir, "fact_every_day")


# -- reports over events ---------------------------------------------------------
def top_products(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY,
                 k: int = 10) -> DataFrame:
    """The k most viewed products of a day."""
    return reports.top_products(accepted(spark, tables_dir, ["product_id", "view_date"]), day, k)


def top_countries(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY,
                  k: int = 10, normalize_hosts: bool = False) -> DataFrame:
    """The k countries with most views on a day, by page domain (optionally
    after normalising hosts, so case and ports do not hide a country)."""
    ev = accepted(spark, tables_dir, ["domain", "view_date"], normalize_hosts)
    return reports.top_countries(ev, lookup(spark, tables_dir), day, k)


def top_referrers(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY,
                  k: int = 5) -> DataFrame:
    """The k referrer hosts bringing most views on a day."""
    return reports.top_referrers(accepted(spark, tables_dir, ["referrer_host", "view_date"]),
                                 day, k)


def store_views_by_country(spark: SparkSession, tables_dir: str,
                           country: str | None = None) -> DataFrame:
    """Every country's stores, or those of one ``country``, ranked by all-time views."""
    countries = lookup(spark, tables_dir)
    if country is not None:
        countries = countries.where(F.col("country") == country)
    return reports.store_views_by_country(accepted(spark, tables_dir, ["domain", "store_id"]), countries)


def product_hourly_views(spark: SparkSession, tables_dir: str,
                         day: str = REPORT_DAY, product_id: str | None = None) -> DataFrame:
    """24 hourly view counts for every product viewed on a day, or for one ``product_id``."""
    ev = accepted(spark, tables_dir, ["product_id", "view_date", "view_hour"])
    if product_id is not None:
        ev = ev.where(F.col("product_id") == product_id)
    return reports.product_hourly_views(ev, day)


def browser_os_hourly_views(spark: SparkSession, tables_dir: str,
                            day: str | None = None) -> DataFrame:
    """Views per hour for each browser and OS family, on all days or on one ``day``."""
    ev = accepted(spark, tables_dir, ["view_date", "view_hour", "browser", "os"])
    if day is not None:
        ev = ev.where(F.col("view_date") == F.lit(day).cast("date"))
    return reports.browser_os_hourly_views(ev)


def product_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views per product with a trailing seven-day mean."""
    return reports.product_daily_trend(accepted(spark, tables_dir, ["product_id", "view_date"]))


def product_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's top ten products against the day before."""
    return reports.product_rank_change(accepted(spark, tables_dir, ["product_id", "view_date"]))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views by country and local hour with each hour's share."""
    return reports.hourly_traffic_profile(accepted(spark, tables_dir, ["domain", "view_hour"]),
                                          lookup(spark, tables_dir))


def bot_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of views made by crawlers and scripts."""
    return reports.bot_traffic_share(accepted(spark, tables_dir, ["view_date", "user_agent"]))


def option_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selections and products per option label and value."""
    return reports.option_popularity(accepted(spark, tables_dir, ["product_id", "option"]))


def referrer_product_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each referrer host's three most viewed products."""
    ev = accepted(spark, tables_dir, ["referrer_host", "product_id"])
    return reports.referrer_product_top(ev)


def collection_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily records per event type and their share."""
    return reports.collection_mix_daily(accepted(spark, tables_dir, ["view_date", "collection"]))


def views_rollup_country_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views by country, store and day with subtotals."""
    ev = accepted(spark, tables_dir, ["domain", "store_id", "view_date"])
    return reports.views_rollup_country_store_day(ev, lookup(spark, tables_dir))


# -- reports over the stored warehouse -----------------------------------------------
def _warehouse_day_ids(dim_date: DataFrame, day: str, whole_day_only: bool) -> DataFrame:
    d = F.lit(day).cast("date")
    sel = dim_date.where((F.col("year") == F.year(d)) & (F.col("month") == F.month(d))
                         & (F.col("day") == F.dayofmonth(d)))
    if whole_day_only:
        sel = sel.where(F.col("hour") == 24)
    return sel.select(F.col("id").alias("date_id"))


def warehouse_top_products(spark: SparkSession, tables_dir: str,
                           day: str = WAREHOUSE_REPORT_DAY, k: int = 10) -> DataFrame:
    """The k most viewed products of a day, from the stored hourly fact."""
    fact = stored(spark, tables_dir, "fact_every_hour")
    ids = _warehouse_day_ids(stored(spark, tables_dir, "dim_date"), day, False)
    per_id = (fact.join(ids, "date_id", "left_semi")
              .groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    products = stored(spark, tables_dir, "dim_product").where(F.col("product_id").isNotNull())
    counts = (per_id.join(products, "id").groupBy("product_id")
              .agg(F.sum("n").cast("bigint").alias("views")))
    return reports._ranked_top(counts, "product_id", k)


def warehouse_top_countries(spark: SparkSession, tables_dir: str,
                            day: str = WAREHOUSE_REPORT_DAY, k: int = 10) -> DataFrame:
    """The k countries with most views on a day, from the stored daily fact."""
    fact = stored(spark, tables_dir, "fact_every_day")
    ids = _warehouse_day_ids(stored(spark, tables_dir, "dim_date"), day, True)
    per_id = (fact.join(ids, "date_id", "left_semi")
              .groupBy(F.col("country_id").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    countries = stored(spark, tables_dir, "dim_country")
    counts = (per_id.join(countries, "id").groupBy("country_name")
              .agg(F.sum("n").cast("bigint").alias("views")))
    return reports._ranked_top(counts, "country_name", k)


def warehouse_store_views_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's stores ranked by stored all-time views."""
    from pyspark.sql import Window
    fact = stored(spark, tables_dir, "fact_each_country")
    per_pair = (fact.groupBy("store_id", "country_id").agg(F.count(F.lit(1)).alias("n")))
    stores = (stored(spark, tables_dir, "dim_store").where(F.col("store_id").isNotNull())
              .select(F.col("id").alias("sid"), "store_id"))
    countries = stored(spark, tables_dir, "dim_country").select(F.col("id").alias("cid"),
                                                                "country_name")
    counts = (per_pair.withColumnRenamed("store_id", "sid").withColumnRenamed("country_id", "cid")
              .join(stores, "sid").join(countries, "cid")
              .groupBy("country_name", "store_id").agg(F.sum("n").cast("bigint").alias("views")))
    w = Window.partitionBy("country_name").orderBy(F.desc("views"), F.asc("store_id"))
    return counts.select("country_name", F.row_number().over(w).cast("int").alias("rank"),
                         "store_id", "views")


# -- audits -------------------------------------------------------------------------
def dedupe_redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event id's first arrival and its number of copies."""
    ev = accepted(spark, tables_dir, ["id", "kafka_ts"])
    return audits.dedupe_redelivered_events(ev)


def quality_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily received, accepted, rejected, redelivered and late records."""
    cl = decode.classify(records(spark, tables_dir),
                         ["id", "kafka_ts", "view_date", "arrival_date"])
    return audits.quality_daily_summary(cl)


def payload_form_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each JSON field arrives, counted over records."""
    return audits.payload_form_audit(decode.payload_forms(records(spark, tables_dir)))


def unknown_tld_report(spark: SparkSession, tables_dir: str,
                       normalize_hosts: bool = False) -> DataFrame:
    """Views per page domain the lookup does not know (optionally after
    normalising hosts, to see what normalisation would recover)."""
    return audits.unknown_tld_report(accepted(spark, tables_dir, ["domain"], normalize_hosts),
                                     lookup(spark, tables_dir))


def shared_tld_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains owned by several countries and the fact rows they multiply."""
    return audits.shared_tld_fanout_audit(accepted(spark, tables_dir, ["domain"]),
                                          lookup(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records per arrival date and view date."""
    return audits.late_event_report(accepted(spark, tables_dir, ["arrival_date", "view_date"]))


def _stored_star(spark: SparkSession, tables_dir: str):
    dims = {dim: stored(spark, tables_dir, table) for dim, table in [
        ("product", "dim_product"), ("store", "dim_store"), ("country", "dim_country"),
        ("referrer", "dim_referrer_url"), ("user_agent", "dim_user_agent"),
        ("date", "dim_date")]}
    fcts = {f: stored(spark, tables_dir, f) for f in
            ["fact_every_hour", "fact_every_day", "fact_each_country"]}
    return dims, fcts


def warehouse_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate and NULL members, orphan and NULL fact ids, incomplete days."""
    dims, fcts = _stored_star(spark, tables_dir)
    names = {"product": STORED_NAMES["dim_product"], "store": STORED_NAMES["dim_store"],
             "country": STORED_NAMES["dim_country"],
             "referrer": STORED_NAMES["dim_referrer_url"],
             "user_agent": STORED_NAMES["dim_user_agent"], "date": STORED_NAMES["dim_date"]}
    names.update({f: STORED_NAMES[f] for f in fcts})
    return audits.warehouse_integrity_check(dims, fcts, names)


def hourly_daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: hourly-fact views against daily-fact rows."""
    return audits.hourly_daily_reconciliation(stored(spark, tables_dir, "fact_every_hour"),
                                              stored(spark, tables_dir, "fact_every_day"),
                                              stored(spark, tables_dir, "dim_date"))


# -- loads -----------------------------------------------------------------------------
def load_batch(spark: SparkSession, tables_dir: str, batch_id: str = "batch-0") -> DataFrame:
    """All records as one batch into a warehouse starting from the stored one;
    rows appended per table."""
    wh = new_warehouse(spark, tables_dir, "load")
    return loader.load_batch(wh, records(spark, tables_dir), lookup(spark, tables_dir), batch_id)


def read_warehouse_table(spark: SparkSession, tables_dir: str,
                         table: str = "dim_product") -> DataFrame:
    """A whole stored warehouse table as it stands."""
    wh = Warehouse(spark, fresh_dir(spark, "read"), seed_dir=tables_dir)
    return wh.read(table)


def append_warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension after appending a batch's new members."""
    wh = new_warehouse(spark, tables_dir, "append")
    ev = accepted(spark, tables_dir, ["product_id"])
    loader.load_dimension(wh, "dim_product", ev.select("product_id"), "batch-0")
    return wh.read("dim_product")


# -- streams ------------------------------------------------------------------------
def _run(query) -> None:
    query.awaitTermination()


def read_view_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table read as a stream of distinct records, landed to Parquet."""
    from viewstar.sources.records import stream_view_records
    from viewstar.streaming.live import start_record_landing
    out = fresh_dir(spark, "records")
    _run(start_record_landing(stream_view_records(spark, tables_dir), f"{out}/data", f"{out}/checkpoint",
                              available_now=True))
    return spark.read.schema("kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                             "value string, batch_id string").parquet(f"{out}/data").drop("batch_id")


STREAM_RESULT_COLUMNS = ["kafka_partition", "kafka_offset", "id", "product_id", "store_id",
                         "view_date", "view_hour", "referrer_host", "domain", "browser", "os"]


def stream_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record stream loaded into a warehouse starting from the stored one,
    run until caught up; returns the loaded events."""
    from viewstar.sources.records import stream_view_records
    from viewstar.streaming.warehouse_stream import run_until_caught_up
    wh = new_warehouse(spark, tables_dir, "stream")
    run_until_caught_up(spark, stream_view_records(spark, tables_dir), wh,
                        lookup(spark, tables_dir), fresh_dir(spark, "stream-checkpoint"))
    return wh.read_side_table(loader.EVENTS_TABLE).select(*STREAM_RESULT_COLUMNS)


def backfill_warehouse(spark: SparkSession, tables_dir: str,
                       batch_id: str = "backfill") -> DataFrame:
    """All landed records loaded as one bounded batch; per view date, the
    views loaded and the rows they add to the daily fact."""
    wh = new_warehouse(spark, tables_dir, "backfill")
    lk = lookup(spark, tables_dir)
    loader.load_batch(wh, records(spark, tables_dir), lk, batch_id,
                      skip_loaded_records=True).collect()
    views = (wh.read_side_table(loader.EVENTS_TABLE).where(F.col("batch_id") == batch_id)
             .groupBy("view_date").agg(F.count(F.lit(1)).alias("views")))
    rows = (wh.read_batch("fact_every_day", batch_id)
            .groupBy("view_date").agg(F.count(F.lit(1)).alias("country_rows")))
    return views.join(rows, "view_date")


def live_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's top products kept by a stream; the ranking after the stream
    has caught up."""
    from viewstar.sources.records import stream_view_records
    from viewstar.streaming.live import TOP_SCHEMA, start_live_top_products
    out = fresh_dir(spark, "live-top")
    _run(start_live_top_products(stream_view_records(spark, tables_dir), f"{out}/top",
                                 f"{out}/checkpoint", k, available_now=True))
    return (spark.read.schema(TOP_SCHEMA).parquet(f"{out}/top")
            .select("view_date", "rank", "product_id", "views"))


def live_device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's sessions kept by a stream, and whether they are still open, after it
    has caught up."""
    from viewstar.sources.records import stream_view_records
    from viewstar.streaming.live_sessions import live_sessions, start_live_sessions
    out = fresh_dir(spark, "live-sessions")
    _run(start_live_sessions(stream_view_records(spark, tables_dir), f"{out}/sessions", f"{out}/checkpoint",
                             available_now=True))
    return live_sessions(spark, f"{out}/sessions")


def stream_hourly_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per product per hour kept by a stream, after it has caught up."""
    from viewstar.sources.records import stream_view_records
    from viewstar.streaming.live import HOURLY_SCHEMA, start_hourly_product_views
    out = fresh_dir(spark, "hourly")
    _run(start_hourly_product_views(stream_view_records(spark, tables_dir), f"{out}/table",
                                    f"{out}/checkpoint", available_now=True))
    return (spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/table")
            .select("view_date", "view_hour", "product_id", "views"))


def stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events with redelivered copies dropped by a stream, landed to Parquet."""
    from viewstar.sources.records import stream_view_records
    from viewstar.streaming.live import EVENT_SCHEMA, start_event_dedupe
    out = fresh_dir(spark, "dedupe")
    _run(start_event_dedupe(stream_view_records(spark, tables_dir), f"{out}/data", f"{out}/checkpoint",
                            available_now=True))
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{out}/data").drop("arrival_date", "batch_id")


def trending_products_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per product in one-hour windows sliding every fifteen minutes
    over arrival time, kept by a stream."""
    from viewstar.sources.records import stream_view_records
    from viewstar.streaming.live import WINDOW_SCHEMA, start_trending_windows
    out = fresh_dir(spark, "trending")
    _run(start_trending_windows(stream_view_records(spark, tables_dir), f"{out}/table",
                                f"{out}/checkpoint", available_now=True))
    return (spark.read.schema(WINDOW_SCHEMA).parquet(f"{out}/table")
            .select("window_start", "window_end", "product_id", "views"))


# -- maintenance and landing ----------------------------------------------------------------
def repair_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours appended to complete partly written days of the date dimension."""
    from viewstar.plans import maintenance
    return maintenance.repair_date_dimension(new_warehouse(spark, tables_dir, "repair"))


def dedupe_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate members merged into their smallest id, facts re-pointed,
    published as a new warehouse; returns the mapping."""
    from viewstar.plans import maintenance
    source = new_warehouse(spark, tables_dir, "dedupe-source")
    target = Warehouse(spark, fresh_dir(spark, "dedupe-target"))
    return maintenance.dedupe_dimension_members(source, target)


def compact_fact_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed days of the stored facts rewritten into few files; row counts before and after."""
    from viewstar.plans import maintenance
    return maintenance.compact_facts(new_warehouse(spark, tables_dir, "compact"))


def reprocess_loaded_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of all records built anew with normalised hosts and completed days; per day and
    country, the views that found it before and after."""
    from viewstar.plans import maintenance
    wh, lk = new_warehouse(spark, tables_dir, "reprocess"), lookup(spark, tables_dir)
    loader.load_batch(wh, records(spark, tables_dir), lk, "batch-0")
    maintenance.reprocess_loaded_facts(wh, lk)
    return maintenance.country_gain(maintenance.loaded_events(wh), lk)


def erase_shopper_records(spark: SparkSession, tables_dir: str, addresses: list[str] | None = None) -> DataFrame:
    """The records of one shopper, erased from archive, landed events and rejects.

    Without ``addresses`` it is the shopper of the most used one."""
    from viewstar.plans import erasure, maintenance
    wh, landed = new_warehouse(spark, tables_dir, "erase"), records(spark, tables_dir)
    archive = maintenance.raw_archive_rows(landed)
    wh.write_side_table(erasure.ARCHIVE, archive, ["arrival_date"])
    kept = wh.read_side_table(erasure.ARCHIVE)
    wh.write_side_table(loader.EVENTS_TABLE, decode.accepted(kept, LANDED_COLUMNS, distinct=False)
                        .withColumn("batch_id", F.lit("all")), ["view_date", "batch_id"])
    wh.write_side_table(loader.REJECTS_TABLE, decode.rejected_records(kept, distinct=False)
                        .withColumn("batch_id", F.lit("all")), ["batch_id"])
    shopper = spark.createDataFrame([(a,) for a in addresses], "address string") if addresses is not None else None
    return erasure.erase_shopper_records(wh, shopper)


def daily_product_views_upsert(spark: SparkSession, tables_dir: str,
                               batch_id: str = "batch-0") -> DataFrame:
    """Views per (day, product) merged into a table batch by batch."""
    from viewstar.plans import maintenance
    table = f"{fresh_dir(spark, 'daily-views')}/table"
    maintenance.merge_daily_views(table, records(spark, tables_dir), batch_id)
    return (spark.read.schema(maintenance.COUNTS_SCHEMA).parquet(table)
            .select("view_date", "product_id", "views"))


LANDED_COLUMNS = ["kafka_partition", "kafka_offset", "id", "device_id", "product_id",
                  "store_id", "current_url", "referrer_url", "user_agent", "collection",
                  "view_date", "view_hour"]


def land_decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events written as Parquet partitioned by view date (records
    already landed are skipped); the table read back."""
    from viewstar.plans import maintenance
    table = f"{fresh_dir(spark, 'landed')}/events"
    rows = accepted(spark, tables_dir, LANDED_COLUMNS)
    maintenance.append_new_records(spark, table, rows, ["kafka_partition", "kafka_offset"],
                                   "view_date")
    return spark.read.parquet(table).select(*LANDED_COLUMNS)


def archive_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw records archived by arrival date; records and bytes per day."""
    from viewstar.plans import maintenance
    table = f"{fresh_dir(spark, 'archive')}/records"
    rows = maintenance.raw_archive_rows(records(spark, tables_dir))
    maintenance.append_new_records(spark, table, rows, ["kafka_partition", "kafka_offset"],
                                   "arrival_date")
    return maintenance.archive_summary(spark.read.parquet(table))


# -- behavioural analytics ------------------------------------------------------------------
def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's views split into sessions at 30 minutes of inactivity."""
    from viewstar.operators import analytics
    return analytics.device_sessions(accepted(spark, tables_dir, ["device_id", "time_stamp"]))


def session_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily session counts, views per session and single-view share."""
    from viewstar.operators import analytics
    sessions = analytics.device_sessions(accepted(spark, tables_dir, ["device_id", "time_stamp"]))
    return analytics.session_summary_daily(sessions)


def product_co_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs viewed by one device on one day, in two or more baskets."""
    from viewstar.operators import analytics
    ev = accepted(spark, tables_dir, ["device_id", "view_date", "product_id"])
    return analytics.product_co_views(ev)


def device_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices linked by shared addresses or e-mails, as connected components."""
    from viewstar.operators import analytics
    ev = accepted(spark, tables_dir, ["device_id", "ip", "email_address"])
    return analytics.device_identity_graph(ev)


def host_referral_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of hosts in the referrer-to-page traffic graph."""
    from viewstar.operators import analytics
    ev = accepted(spark, tables_dir, ["referrer_host", "current_host"])
    return analytics.host_referral_rank(ev)


def approx_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per store and day."""
    from viewstar.operators import analytics
    # Copies of a record name no other device, so they need not be removed.
    ev = accepted(spark, tables_dir, ["store_id", "view_date", "device_id"], distinct=False)
    return analytics.approx_distinct_devices(ev)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter products of the whole stream, in one bounded-memory pass."""
    from viewstar.operators import analytics
    return analytics.approx_top_products(accepted(spark, tables_dir, ["product_id"]))


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate quantiles of views per device."""
    from viewstar.operators import analytics
    ev = accepted(spark, tables_dir, ["view_date", "device_id"])
    return analytics.approx_view_quantiles(ev)


def hourly_view_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-hours far above the same hour of the previous seven days."""
    from viewstar.operators import analytics
    ev = accepted(spark, tables_dir, ["product_id", "view_date", "view_hour"])
    return analytics.hourly_view_anomalies(ev)


# -- learned jobs -------------------------------------------------------------------------------
# Views before this day train the recommender; later views are held out.
RECOMMENDATION_CUTOFF = "2024-06-14"
# Last day of history for the store forecasts.
FORECAST_LAST_TRAINING_DAY = "2024-06-13"


def product_recommendations(spark: SparkSession, tables_dir: str,
                            cutoff: str = RECOMMENDATION_CUTOFF) -> DataFrame:
    """Ten unseen products per device, learned from implicit view feedback."""
    from viewstar.operators import models
    ev = accepted(spark, tables_dir, ["device_id", "product_id", "view_date"])
    recs, _ = models.recommend_products(ev, cutoff)
    return recs


def daily_views_forecast(spark: SparkSession, tables_dir: str,
                         last_training_day: str = FORECAST_LAST_TRAINING_DAY) -> DataFrame:
    """Each store's forecast daily views for the next three days."""
    from viewstar.operators import models
    ev = accepted(spark, tables_dir, ["store_id", "view_date"])
    return models.forecast_daily_views(ev, last_training_day)


def device_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural segments of devices from their hour and browsing profile."""
    from viewstar.operators import models
    ev = accepted(spark, tables_dir, ["device_id", "view_hour", "product_id"])
    return models.device_segments(ev)


# -- further audits --------------------------------------------------------------------------
def rejects_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per arrival day, reason and the local_time rule broken."""
    cl = decode.classify(records(spark, tables_dir), ["local_time", "arrival_date"])
    return audits.rejects_by_cause(cl)


def warehouse_country_day_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored views per country and day from the daily fact."""
    return audits.warehouse_country_day_views(stored(spark, tables_dir, "fact_every_day"),
                                              stored(spark, tables_dir, "dim_country"),
                                              stored(spark, tables_dir, "dim_date"))


def landed_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken offset ranges per topic partition and the gaps between them, to find
    records lost before landing."""
    return audits.landed_offset_ranges(records(spark, tables_dir))


# -- audience ------------------------------------------------------------------------------------
def campaign_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views each on-site placement brought."""
    return audience.campaign_views_daily(accepted(spark, tables_dir, ["view_date", "current_url", "device_id"]))


def country_store_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each store's share of its country's views."""
    return audience.country_store_share_change(accepted(spark, tables_dir, ["domain", "store_id", "view_date"]),
                                               lookup(spark, tables_dir))


def device_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a day's new devices seen again, by days since."""
    return audience.device_retention_cohorts(accepted(spark, tables_dir, ["device_id", "view_date"]))


def referrer_session_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, views and products by the host that started each session."""
    return audience.referrer_session_value(accepted(
        spark, tables_dir, ["device_id", "time_stamp", "kafka_ts", "referrer_host", "product_id"]))


def referrer_goal_credit(spark: SparkSession, tables_dir: str, goal: str = "select_product_option") -> DataFrame:
    """What each referrer contributes to shoppers reaching a goal, over all their visits."""
    from viewstar.operators.attribution import referrer_goal_credit as credit
    return credit(accepted(spark, tables_dir, ["device_id", "time_stamp", "kafka_ts", "referrer_host", "collection"]), goal)


def recommendation_follow_up_views(spark: SparkSession, tables_dir: str, window: int = 1800) -> DataFrame:
    """How often devices that were shown a product viewed another one soon after."""
    return audience.recommendation_follow_ups(
        accepted(spark, tables_dir, ["device_id", "time_stamp", "collection", "product_id", "current_url"]), window)


def url_templates(spark: SparkSession, tables_dir: str, max_words: int = 20) -> DataFrame:
    """The kinds of pages viewed: path templates in which changing words are left open."""
    from viewstar.operators.templates import path_templates
    return path_templates(accepted(spark, tables_dir, ["current_url"]), max_words)


def frequent_view_paths(spark: SparkSession, tables_dir: str, min_devices: int = 5, min_share: float = 0.01) -> DataFrame:
    """Products that many devices view one after another within a session."""
    from viewstar.operators import patterns
    return patterns.frequent_view_paths(accepted(spark, tables_dir, ["device_id", "time_stamp", "kafka_ts", "product_id"]),
                                        min_devices, min_share)


def product_view_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When interest in a product lastingly rose or fell."""
    from viewstar.operators import patterns
    return patterns.view_change_points(accepted(spark, tables_dir, ["kafka_ts", "product_id"]))


def top_products_period(spark: SparkSession, tables_dir: str, first_day: str = "2024-05-20",
                        last_day: str = "2024-06-09", k: int = 10) -> DataFrame:
    """The most viewed products of a span of days, over stored and new views."""
    from viewstar.plans import ranking
    stored_views = reports.stored_daily_views(stored(spark, tables_dir, "fact_every_hour"), stored(spark, tables_dir, "dim_product"),
                                              stored(spark, tables_dir, "dim_date"))
    new = (accepted(spark, tables_dir, ["view_date", "product_id"]).where("product_id IS NOT NULL")
           .groupBy("view_date", "product_id").agg(F.count(F.lit(1)).alias("views")))
    table = f"{fresh_dir(spark, 'daily-counts')}/table"
    ranking.file_daily_counts(stored_views.unionByName(new).groupBy("view_date", "product_id").agg(F.sum("views").alias("views")), table)
    return ranking.top_of_days(spark, table, first_day, last_day, k)[0]


PSEUDONYMS = {"device_id": "device_key", "ip": "ip_key", "email_address": "email_key"}


def pseudonymous_event_export(spark: SparkSession, tables_dir: str, secret: str | None = None,
                              table: str | None = None) -> DataFrame:
    """Accepted events for analysts, without personal values or URL queries, written to
    ``table`` and read back; records it holds already are skipped.

    Pass the same ``secret`` to get the same pseudonyms as an earlier export.  Without one
    a random secret is used and forgotten, so this export can be linked to no other.
    """
    from viewstar.plans import maintenance
    table = table or f"{fresh_dir(spark, 'pseudonymous')}/events"
    ev = accepted(spark, tables_dir, ["view_date", "view_hour", "store_id", "product_id", "collection",
                                      "current_url", "referrer_url", *PSEUDONYMS])
    rows = with_pseudonyms(ev, secret or secrets.token_hex(32), PSEUDONYMS).select(
        "kafka_partition", "kafka_offset", "view_date", "view_hour", "store_id", "product_id", "collection",
        url_page("current_url").alias("page_url"), url_page("referrer_url").alias("referrer_url"), *PSEUDONYMS.values())
    maintenance.append_new_records(spark, table, rows, ["kafka_partition", "kafka_offset"], "view_date")
    return spark.read.parquet(table).select(*rows.columns)
