"""Erasing a shopper's records from all tables that hold single records.

A shopper is known by e-mail addresses.  The devices that used one of them are the shopper's
too, but other addresses seen on these devices are not: they may be someone else's.  Payloads
that cannot be read are searched for the addresses and device ids as text.

Only partitions that hold such records are written anew, without them, and all tables change
at once (see :mod:`viewstar.plans.versions`).  The replaced files must then be removed by
whoever runs the storage; ``Published.replaced_paths`` lists them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.functions.timeutil import utc_date
from viewstar.operators.decode import RECORD_KEY, parse_payloads
from viewstar.operators.search import rows_containing
from viewstar.plans.store import SIDE_TABLES, Warehouse
from viewstar.session import fresh_dir

ARCHIVE = "archive"
ERASED_SCHEMA = "kafka_partition int, kafka_offset bigint, arrival_date date"


def shopper_fields(archive: DataFrame) -> DataFrame:
    """What tells whose records these are: address and device, or the payload if it cannot be read."""
    read = parse_payloads(archive.select(*RECORD_KEY, "kafka_ts", "value"), keep_payload=True)
    return read.select(*RECORD_KEY, "kafka_ts", "email_address", "device_id", F.when(~F.col("is_object"), F.col("value")).alias("unreadable"))


def most_used_address(fields: DataFrame) -> DataFrame:
    """The non-empty e-mail address on most records, the first in code-point order of several."""
    return (fields.where("email_address <> ''").groupBy("email_address").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "email_address").limit(1).select("email_address"))


def records_of_shopper(fields: DataFrame, addresses: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, arrival_date) of every record of the shopper with these addresses."""
    listed = addresses.toDF("email_address").where("email_address <> ''").distinct()
    keys = [*RECORD_KEY, "kafka_ts"]
    by_address = fields.join(listed, "email_address", "left_semi")
    devices = by_address.select("device_id").where("device_id <> ''").distinct()
    by_device = fields.join(devices, "device_id", "left_semi")
    found = rows_containing(fields.select(*keys, "unreadable").where("unreadable IS NOT NULL"), "unreadable",
                            listed.toDF("text").union(devices.toDF("text")), "text")
    return (by_address.select(*keys).union(by_device.select(*keys)).union(found.select(*keys))
            .select(*RECORD_KEY, utc_date("kafka_ts").alias("arrival_date")).distinct())


def erase_shopper_records(warehouse: Warehouse, addresses: DataFrame | None = None) -> DataFrame:
    """Erase the shopper's records from the raw archive, the landed events and the rejects.

    Without ``addresses`` it is the shopper of the most used one.  The archive's payloads are
    read once.  What is found in them is cached, not filed, so no copy outlives the erasure.
    Returns the erased records.  A second run finds none and changes nothing.
    """
    spark, published, before = warehouse.spark, warehouse.published(), warehouse.pinned()
    path = fresh_dir(spark, "erased")
    fields = shopper_fields(before.read_side_table(ARCHIVE)).persist(StorageLevel.MEMORY_AND_DISK)
    listed = (most_used_address(fields) if addresses is None else addresses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records_of_shopper(fields, listed).write.parquet(path)
    finally:
        listed.unpersist()
        fields.unpersist()
    erased = spark.read.schema(ERASED_SCHEMA).parquet(path)
    folder, replaces = published.new_folder("erased"), {}
    for table in (ARCHIVE, "events", "rejects"):
        rows, part = before.read_side_table(table), SIDE_TABLES[table][0]
        if not set(RECORD_KEY) <= set(rows.columns):
            continue  # nothing was ever written to it
        hit = [r[0] for r in rows.join(erased.select(*RECORD_KEY), RECORD_KEY, "left_semi")
               .select(F.col(part).cast("string")).distinct().collect()]
        if hit:
            left = rows.where(F.col(part).cast("string").isin(hit)).join(erased.select(*RECORD_KEY), RECORD_KEY, "left_anti")
            warehouse.write_side_table(table, left.select(*rows.columns), SIDE_TABLES[table], root=folder)
            replaces[table] = {part: sorted(hit)}
    if replaces:
        published.publish(folder, replaces, "erased")
    return erased
