"""Warehouse maintenance: repairs, de-duplication, compaction, merges and
raw archives.

:func:`dedupe_dimension_members` rewrites all tables and publishes them as a *new*
warehouse root, to which the caller switches.  Jobs that change part of the stored rows
(:func:`compact_facts`, :func:`reprocess_loaded_facts`) write just these and publish them
for all tables at once (see :mod:`viewstar.plans.versions`).  Nothing is deleted.  Jobs that
add rows append only what is not there yet, so re-running them adds nothing.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstar.functions.timeutil import utc_date
from viewstar.functions.urls import normalize_host, url_host, url_tld
from viewstar.operators.audits import DIMENSION_KEYS, FACT_REFERENCES
from viewstar.operators.common import with_totals
from viewstar.operators.decode import accepted
from viewstar.operators.dimensions import batch_members, checked_ids, explode_day_hours, with_ids
from viewstar.operators.facts import stored_fact
from viewstar.plans.counts import merge_counts, replace_partitions
from viewstar.plans.ledger import RecordLedger
from viewstar.plans.load import build_facts, load_dimension, run_together
from viewstar.plans.store import FACT_TABLES, MERGED_BATCH, SEED_BATCH, Warehouse, check_batch_id
from viewstar.plans.versions import in_values
from viewstar.session import path_exists, shared_dir
from viewstar.sources.records import distinct_records

_DIM_OF = {"product": "dim_product", "store": "dim_store", "country": "dim_country",
           "referrer": "dim_referrer_url", "user_agent": "dim_user_agent", "date": "dim_date"}


# -- date dimension repair -----------------------------------------------------------
def missing_day_hours(dim_date: DataFrame) -> DataFrame:
    """(year, month, day, hour) for every hour 0-24 a stored day lacks."""
    days = dim_date.select("year", "month", "day").distinct()
    return (explode_day_hours(days)
            .join(dim_date.select("year", "month", "day", "hour"),
                  ["year", "month", "day", "hour"], "left_anti"))


def repair_date_dimension(warehouse: Warehouse, batch_id: str = "repair-dates") -> DataFrame:
    """Append the hours partly written days lack; returns the appended members."""
    stored = warehouse.read("dim_date")
    new = checked_ids(with_ids("dim_date", missing_day_hours(stored)), stored)
    warehouse.write_batch("dim_date", new, batch_id)
    return warehouse.read_batch("dim_date", batch_id).select("year", "month", "day", "hour")


# -- duplicate members ------------------------------------------------------------------
def duplicate_members(dims: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """(table_name, dropped_id, natural_key, kept_id): every id of a non-NULL
    natural key held by several rows, except the smallest, which is kept."""
    parts = []
    for dim, keys in DIMENSION_KEYS.items():
        d = dims[dim]
        not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        w = Window.partitionBy(*keys)
        ranked = (d.where(not_null)
                  .withColumn("kept_id", F.min("id").over(w))
                  .where(F.col("id") != F.col("kept_id")))
        parts.append(ranked.select(
            F.lit(names[dim]).alias("table_name"), F.col("id").alias("dropped_id"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("natural_key"),
            "kept_id"))
    return reduce(DataFrame.unionByName, parts)


def dedupe_dimension_members(source: Warehouse, target: Warehouse) -> DataFrame:
    """Write into ``target`` the warehouse of ``source`` with duplicate members
    merged: dropped rows removed and fact ids pointing at the kept member.
    Fact row counts do not change.  Returns the (dropped, kept) mapping."""
    spark = source.spark
    shared_dir(spark)
    dims = {dim: source.read_all(_DIM_OF[dim]) for dim in DIMENSION_KEYS}
    mapping = duplicate_members(dims, {d: _DIM_OF[d] for d in DIMENSION_KEYS}).checkpoint()
    for dim, table in _DIM_OF.items():
        dropped = (mapping.where(F.col("table_name") == table)
                   .select(F.col("dropped_id").alias("id")))
        target._write(table, dims[dim].join(dropped, "id", "left_anti"))
    for fact in FACT_TABLES:
        rows = source.read_all(fact)
        for column, dim in FACT_REFERENCES[fact].items():
            remap = (mapping.where(F.col("table_name") == _DIM_OF[dim])
                     .select(F.col("dropped_id").alias("_old"), F.col("kept_id").alias("_new")))
            rows = (rows.join(remap, rows[column] == remap["_old"], "left")
                    .withColumn(column, F.coalesce("_new", column)).drop("_old", "_new"))
        target._write(fact, rows)
    source.copy_side_tables(target)
    return mapping


# -- compaction ---------------------------------------------------------------------------
def _with_days(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``fact`` with the ``day`` each row belongs to: the one it was filed under, or that
    of its date member."""
    if "date_id" not in fact.columns:
        return fact.withColumn("day", F.col("view_date"))
    text = F.concat_ws("-", "year", "month", F.col("dim_day"))
    days = (dim_date.withColumnRenamed("day", "dim_day").select("id", F.try_to_date(text, "y-M-d").alias("member_day"))
            .dropDuplicates(["id"]))
    return (fact.join(days, fact["date_id"] == days["id"], "left")
            .select(*fact.columns, F.coalesce("view_date", "member_day").alias("day")))


COMPACTED, REPROCESSED = "compacted", "normalized hosts"


def compact_facts(warehouse: Warehouse) -> DataFrame:
    """Merge the many small files of each closed day's facts into few.

    A day is closed once a later one has been loaded.  Only rows of finished batches are
    merged, and only days that hold rows not merged before; all other partitions stay as they
    are.  Imported rows are filed under their day.  All three facts change at once.  Returns
    each fact's row count before and after.
    """
    before, published = warehouse.pinned(), warehouse.published()
    dim_date, finished = before.read("dim_date"), before.finished_batches().withColumn("done", F.lit(True))
    facts = {fact: _with_days(before.read_all(fact), dim_date) for fact in FACT_TABLES}
    latest = reduce(DataFrame.unionByName, [rows.select("day") for rows in facts.values()]).agg(F.max("day")).first()[0]
    folder, replaces, imported = published.new_folder("compacted"), {}, F.col("batch_id") == SEED_BATCH
    for fact, rows in facts.items():
        closed = rows.join(finished, "batch_id", "left").where(
            F.col("done") & (imported | F.coalesce(F.col("day") < F.lit(latest), F.lit(True))))
        merged = {MERGED_BATCH} | published.replaced_batches(COMPACTED, fact) & {SEED_BATCH}
        new = closed.where(~F.col("batch_id").isin(list(merged))).select(F.col("day").cast("string"), "batch_id").distinct().collect()
        if not new:
            continue
        batches = sorted({r["batch_id"] for r in new} | {MERGED_BATCH})
        days = sorted({r["day"] for r in new} | ({None} if SEED_BATCH in batches else set()), key=str)
        # Imported rows stay apart from loaded ones, which can be built anew from their events.
        before._write(fact, closed.where(in_values("day", days) & F.col("batch_id").isin(batches)).select(
            *before.read(fact).columns, F.col("day").alias("view_date"),
            F.when(imported, F.lit(SEED_BATCH)).otherwise(F.lit(MERGED_BATCH)).alias("batch_id")), root=folder)
        replaces[fact] = {"batch_id": batches, "view_date": days}
    if replaces:
        published.publish(folder, replaces, COMPACTED)
    rows_of = [with_totals(before.read(fact).agg(F.count(F.lit(1)).alias("rows_before")),
                           warehouse.read(fact).agg(F.count(F.lit(1)).alias("rows_after")))
               .select(F.lit(fact).alias("table_name"), "rows_before", "rows_after") for fact in FACT_TABLES]
    return reduce(DataFrame.unionByName, rows_of)


# -- reprocessing ---------------------------------------------------------------------------
def reprocess_loaded_facts(warehouse: Warehouse, lookup: DataFrame) -> None:
    """Build the facts of loaded records anew, with their page hosts normalised.

    Views on hosts spelt with a port, capitals or a final dot gain their country, and views of
    days that the date dimension held in part gain their date.  New members are appended
    first.  The facts of every finished batch not reprocessed before are replaced, in all
    three tables at once; imported rows have no URL and stay.  A second run finds nothing to do.
    """
    published, fact = warehouse.published(), FACT_TABLES[0]
    loaded = {r[0] for r in loaded_events(warehouse).select("batch_id").distinct().collect()}
    batches = loaded - published.replaced_batches(REPROCESSED, fact)
    if not batches:
        return
    replaced = batches
    if batches & published.replaced_batches(COMPACTED, fact):
        # Compaction has put their rows together with those of other batches.
        batches, replaced = loaded, loaded | {MERGED_BATCH}
    # A run that is repeated after a failure goes by the same name.
    run = f"reprocess-{published.number + 1}"
    repair_date_dimension(warehouse, run)
    events = with_normalized_domain(loaded_events(warehouse).where(F.col("batch_id").isin(list(batches))))
    load_dimension(warehouse, "dim_country", batch_members(events, lookup)["dim_country"], run)
    folder, facts = published.new_folder("reprocessed"), build_facts(warehouse, events, lookup)
    written = run_together(*[partial(warehouse._write, name, stored_fact(name, facts[name]).withColumn("batch_id", F.lit(MERGED_BATCH)),
                                     root=folder) for name in FACT_TABLES])
    warehouse.commit_batch(run, warehouse.spark.createDataFrame(list(zip(FACT_TABLES, written)), "table_name string, rows_appended bigint"))
    published.publish(folder, {name: {"batch_id": sorted(replaced)} for name in FACT_TABLES}, REPROCESSED)


def loaded_events(warehouse: Warehouse) -> DataFrame:
    """Landed events of finished batches, with the parts of their date."""
    events = warehouse.read_side_table("events").join(warehouse.finished_batches(), "batch_id", "left_semi")
    return events.withColumns({"year": F.year("view_date"), "month": F.month("view_date"), "day": F.dayofmonth("view_date")})


def with_normalized_domain(events: DataFrame) -> DataFrame:
    return events.withColumn("domain", url_tld(normalize_host(url_host("current_url"))))


def country_gain(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """(view_date, country_name, views_before, views_after): views that find the country by the
    host as written, and by the normalised one.  Views without a country have the name NULL."""
    after = with_normalized_domain(events).select("view_date", "domain", F.lit(0).alias("before"), F.lit(1).alias("after"))
    both = events.select("view_date", "domain", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(after)
    counted = both.groupBy("view_date", "domain").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    owners = lookup.select("domain", F.col("country").alias("country_name")).distinct()
    return (counted.join(owners, "domain", "left").groupBy("view_date", "country_name")
            .agg(F.sum("before").alias("views_before"), F.sum("after").alias("views_after")))


# -- merged daily counts --------------------------------------------------------------------
COUNTS_SCHEMA = "product_id string, views bigint, view_date date"


def merge_daily_views(table: str, records: DataFrame, batch_id: str) -> None:
    """Add a batch of records to the views per (view_date, product_id) in ``table``.

    Records another batch has used are left out, and a replayed batch changes nothing.
    Only the view dates of the batch are rewritten.
    """
    ledger = RecordLedger(records.sparkSession, f"{table}-records")
    new = ledger.unseen(records, check_batch_id(batch_id))
    counts = (accepted(new, ["view_date", "product_id"])
              .groupBy("view_date", "product_id").agg(F.count(F.lit(1)).alias("views")))
    merged = merge_counts(counts, batch_id, table, COUNTS_SCHEMA, "view_date")
    if merged is not None:
        replace_partitions(merged, table, "view_date")
    # Each record is filed under the one batch that counted it.
    ledger.add(distinct_records(new), batch_id)


# -- landed events and raw archive ---------------------------------------------------------------
def append_new_records(spark: SparkSession, table: str, rows: DataFrame, keys,
                       partition_col: str) -> None:
    """Append the rows whose ``keys`` the table does not hold yet.  Only the
    table partitions the new rows fall in are read for the comparison."""
    if path_exists(spark, table):
        present = (spark.read.parquet(table)
                   .join(rows.select(partition_col).distinct(), partition_col, "left_semi")
                   .select(*keys))
        rows = rows.join(present, list(keys), "left_anti")
    rows.write.mode("append").partitionBy(partition_col).parquet(table)


def archive_summary(archive: DataFrame) -> DataFrame:
    """Records and payload bytes per arrival date of a raw archive."""
    return (archive.groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint")
                 .alias("bytes")))


def raw_archive_rows(records: DataFrame) -> DataFrame:
    """Distinct records with their UTC arrival date, payload unchanged."""
    return (records.select("kafka_partition", "kafka_offset", "kafka_ts", "value")
            .distinct().withColumn("arrival_date", utc_date("kafka_ts")))
