"""Loading micro-batches of records into the warehouse.

One batch goes through these steps, in this order:

1. If the batch id is in the batch log, stop: the batch is already loaded.
2. Decode the records once; persist the accepted events for the steps below.
3. Write the batch's rejects with their reasons.
4. For each dimension, append members that are not stored yet, with ids
   checked for collisions (the six dimensions are independent and load
   concurrently, together with the rejects).
5. Build the three facts against the dimensions as they now stand and write
   them, tagged with the batch id and view date (concurrently, with the
   landed events).
6. Add the batch's record keys, accepted or not, to the ledger, if it is used.
7. Write the rows appended per table to the batch log -- the commit marker.

Every write replaces the batch's own partitions, so a crash anywhere before
step 7 is repaired by running the batch again, and a committed batch is never
loaded twice.  With ``skip_loaded_records`` a record already handled by another
batch (a copy landed twice) is skipped, which makes a stream's result
independent of how records were split into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.operators.decode import classify_with_rejects
from viewstar.operators.dimensions import (batch_members, checked_ids,
                                           new_dimension_members, with_ids)
from viewstar.operators.facts import (fact_country_store, fact_daily, fact_hourly,
                                      stored_fact)
from viewstar.plans.ledger import RecordLedger
from viewstar.plans.store import (DIMENSION_TABLES, FACT_TABLES, WAREHOUSE_TABLES,
                                  Warehouse, check_batch_id)

# Decoded and derived columns a load needs; also the landed events' columns.
LOAD_COLUMNS = ["kafka_ts", "id", "device_id", "product_id", "store_id", "current_url",
                "referrer_url", "user_agent", "collection", "view_date", "view_hour", "year",
                "month", "day", "domain", "referrer_host", "browser", "os"]

LANDED_EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "id", "device_id",
                        "product_id", "store_id", "current_url", "referrer_url", "user_agent",
                        "collection", "view_date", "view_hour", "referrer_host", "domain",
                        "browser", "os"]

EVENTS_TABLE = "events"
REJECTS_TABLE = "rejects"
LOADED_TABLE = "loaded_records"


def _zero_counts(spark) -> DataFrame:
    return spark.createDataFrame([(t, 0) for t in WAREHOUSE_TABLES],
                                 "table_name string, rows_appended bigint")


def load_dimension(warehouse: Warehouse, dimension: str, batch_keys: DataFrame,
                   batch_id: str) -> DataFrame:
    """Append a batch's new members of one dimension; returns the members
    this batch appended (re-running the batch returns the same rows)."""
    stored = warehouse.read(dimension)
    new = with_ids(dimension, new_dimension_members(dimension, batch_keys, stored))
    warehouse.write_batch(dimension, checked_ids(new, stored), batch_id)
    return warehouse.read_batch(dimension, batch_id).drop("batch_id")


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent Spark jobs from a thread pool so their (often small)
    stages share the cluster instead of running one after another."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def load_dimensions(warehouse: Warehouse, events: DataFrame, lookup: DataFrame,
                    batch_id: str, also=(), names=tuple(DIMENSION_TABLES)) -> dict[str, DataFrame]:
    """Append the new members of all six dimensions, or those of ``names``
    (independent of each other, so loaded together), plus any ``also`` steps."""
    members = batch_members(events, lookup)
    steps = [partial(load_dimension, warehouse, dim, members[dim], batch_id) for dim in names]
    done = run_together(*steps, *also)
    return dict(zip(names, done))


def build_facts(warehouse: Warehouse, events: DataFrame, lookup: DataFrame) -> dict:
    """The three facts' rows (natural keys alongside) against the dimensions
    as they stand now."""
    dims = {d: warehouse.read(d) for d in DIMENSION_TABLES}
    return {
        "fact_each_country": fact_country_store(events, lookup, dims["dim_store"],
                                                dims["dim_country"]),
        "fact_every_hour": fact_hourly(events, dims["dim_product"], dims["dim_user_agent"],
                                       dims["dim_date"]),
        "fact_every_day": fact_daily(events, lookup, dims["dim_product"],
                                     dims["dim_referrer_url"], dims["dim_country"],
                                     dims["dim_date"]),
    }


def load_batch(warehouse: Warehouse, records: DataFrame, lookup: DataFrame, batch_id: str,
               distinct: bool = True, skip_loaded_records: bool = False,
               land_events: bool = True) -> DataFrame:
    """Load one batch of records; returns (table_name, rows_appended).

    ``records`` has the record columns (partition, offset, arrival time,
    payload); ``lookup`` is the (domain, country) table.  A batch id already
    committed appends nothing and returns zeros.
    """
    spark = warehouse.spark
    check_batch_id(batch_id)
    if warehouse.batch_committed(batch_id):
        return _zero_counts(spark)

    decoded = classify_with_rejects(records, LOAD_COLUMNS, distinct).persist(StorageLevel.MEMORY_AND_DISK)
    ledger = RecordLedger(spark, warehouse.path(LOADED_TABLE))
    classified = decoded
    if skip_loaded_records:
        classified = ledger.unseen(decoded, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Materialise the decoded batch once: the concurrent jobs below would
        # otherwise each decode the same uncached partitions.
        classified.count()
        events = (classified.where(F.col("reason").isNull())
                  .drop("reason", "rejected_value"))
        rejects = (classified.where(F.col("reason").isNotNull())
                   .select("kafka_partition", "kafka_offset", "reason",
                           F.col("rejected_value").alias("value"))
                   .withColumn("batch_id", F.lit(batch_id)))
        write_rejects = partial(warehouse.write_side_table, REJECTS_TABLE, rejects, ["batch_id"])
        members = load_dimensions(warehouse, events, lookup, batch_id, also=[write_rejects])

        facts = build_facts(warehouse, events, lookup)
        steps = [partial(warehouse.write_batch, fact, stored_fact(fact, facts[fact]), batch_id)
                 for fact in FACT_TABLES]
        if land_events:
            # Few files per day: writing one per day and task takes longer than all else here.
            landed = (events.select(*LANDED_EVENT_COLUMNS).withColumn("batch_id", F.lit(batch_id))
                      .hint("rebalance", "view_date"))
            steps.append(partial(warehouse.write_side_table, EVENTS_TABLE, landed,
                                 ["view_date", "batch_id"]))
        written = dict(zip(FACT_TABLES, run_together(*steps)))
        if skip_loaded_records:
            ledger.add(classified, batch_id)

        # Members may come from an earlier attempt, so they are counted as stored.
        counts = reduce(DataFrame.unionByName, [
            rows.agg(F.count(F.lit(1)).alias("rows_appended")).select(F.lit(t).alias("table_name"), "rows_appended")
            for t, rows in members.items()]).unionByName(
                spark.createDataFrame(list(written.items()), "table_name string, rows_appended bigint"))
        warehouse.commit_batch(batch_id, counts)
    finally:
        classified.unpersist()
        decoded.unpersist()
        lookup.unpersist()
    return (warehouse.batch_log()
            .where(F.col("batch_id") == batch_id)
            .select("table_name", F.col("rows_appended").cast("bigint")))
