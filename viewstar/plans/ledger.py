"""Which landed records have been used already.

A stream may meet a record twice: landed as two copies, or replayed after a failure.  The
ledger holds the (topic partition, offset) keys of every record a batch used, under the
batch's id.  A batch skips what *other* batches used; keys under its own id come from an
attempt that failed, so a replay handles those records again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.session import path_exists

RECORD_KEY = ["kafka_partition", "kafka_offset"]
# Keys are filed in blocks of this many offsets per topic partition, so a batch
# reads only the blocks its offsets fall in.
OFFSET_BLOCK = 1_000_000
SCHEMA = "kafka_offset bigint, batch_id string, kafka_partition int, offset_block bigint"


def _block() -> Column:
    return F.floor(F.col("kafka_offset") / OFFSET_BLOCK).cast("bigint")


class RecordLedger:
    """Record keys in a table that is only ever appended to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def unseen(self, records: DataFrame, batch_id: str) -> DataFrame:
        """The records no other batch used; records without a key always are.

        One offset range per topic partition is looked up, which prunes the table
        to the blocks of the batch.
        """
        if not path_exists(self.spark, self.path):
            return records
        ranges = (records.where("kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL").groupBy("kafka_partition")
                  .agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high")).collect())
        if not ranges:
            return records
        wanted = [(F.col("kafka_partition") == r["kafka_partition"])
                  & F.col("offset_block").between(r["low"] // OFFSET_BLOCK, r["high"] // OFFSET_BLOCK)
                  & F.col("kafka_offset").between(r["low"], r["high"]) for r in ranges]
        seen = (self.spark.read.schema(SCHEMA).parquet(self.path)
                .where(reduce(lambda a, b: a | b, wanted) & (F.col("batch_id") != batch_id))
                .select(*RECORD_KEY).distinct())
        return records.join(seen, RECORD_KEY, "left_anti")

    def add(self, records: DataFrame, batch_id: str) -> None:
        """File the keys of a batch; done once all else of the batch is written."""
        (records.select(*RECORD_KEY).where("kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL")
         .withColumn("batch_id", F.lit(batch_id)).withColumn("offset_block", _block())
         .repartition("kafka_partition", "offset_block").sortWithinPartitions(*RECORD_KEY)
         .write.mode("append").partitionBy("kafka_partition", "offset_block").parquet(self.path))
