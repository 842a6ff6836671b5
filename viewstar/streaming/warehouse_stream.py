"""The warehouse load as a continuous stream.

Each micro-batch is loaded with :func:`viewstar.plans.load.load_batch` inside
``foreachBatch``.  Batch ids are the stream's epoch ids qualified with a name
derived from the checkpoint location, so a restart from the same checkpoint
replays an unfinished batch under the same id (and the batch log turns a
finished one into a no-op), while a new checkpoint never collides with an old
one.  Records already loaded by an earlier batch -- copies landed twice -- are
skipped, so the warehouse does not depend on how records were split into
batches.  Nothing is dropped for lateness: a late view is booked to its own
``local_time``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewstar.plans.load import load_batch
from viewstar.plans.store import Warehouse

DEFAULT_TRIGGER = "60 seconds"


def stream_name(checkpoint: str) -> str:
    """A short, stable name for the stream owning ``checkpoint``."""
    return "s" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:10]


def start_warehouse_stream(records: DataFrame, warehouse: Warehouse, lookup: DataFrame,
                           checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                           available_now: bool = False,
                           query_name: str | None = None) -> StreamingQuery:
    """Start loading a record stream into ``warehouse``.

    ``trigger`` is the processing-time interval (60 seconds by default);
    ``available_now`` instead processes what is available and stops.
    """
    name = stream_name(checkpoint)

    def load(batch: DataFrame, epoch_id: int) -> None:
        load_batch(warehouse, batch, lookup, f"{name}-{epoch_id}", skip_loaded_records=True)

    writer = (records.writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_caught_up(spark: SparkSession, records: DataFrame, warehouse: Warehouse,
                        lookup: DataFrame, checkpoint: str) -> None:
    """Process everything the source holds now, then stop (a bounded run of
    the same stream, resuming from ``checkpoint``)."""
    query = start_warehouse_stream(records, warehouse, lookup, checkpoint, available_now=True)
    query.awaitTermination()
