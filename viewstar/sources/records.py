"""Product-view records: the raw topic, landed copies of it, or JSON-lines files.

Every reader returns the same columns -- ``kafka_partition``,
``kafka_offset``, ``kafka_ts`` and the payload ``value`` as text -- so the
decoding and loading code does not care where records came from.  A record is
identified by (partition, offset); landed tables may hold whole-row copies,
which :func:`distinct_records` collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.session import table_path

# Layout of a landed record table.
LANDED_RECORD_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]
RECORD_KEY = ["kafka_partition", "kafka_offset"]

DEFAULT_TOPIC = "product_view"


def _standard(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        F.col("kafka_ts").cast("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed records from Parquet (a file or a folder), declared schema."""
    return _standard(spark.read.schema(LANDED_RECORD_SCHEMA).parquet(path))


def read_view_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``view_records`` table of a tables folder, as records."""
    return read_landed_records(spark, table_path(tables_dir, "view_records"))


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Accepted events already decoded and landed as Parquet partitioned by
    ``view_date`` (see ``land_decoded_events`` and the warehouse's ``events``
    table).  Reports fed from it skip JSON decoding, and a filter on
    ``view_date`` prunes whole partitions."""
    return spark.read.parquet(path)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_records(spark: SparkSession, options: dict[str, str],
                       topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A bounded read of the topic, from the earliest offsets.

    ``options`` carries the connection settings (``kafka.bootstrap.servers``,
    SASL settings, ...) exactly as the Kafka source expects them.
    """
    opts = {"subscribe": topic, "startingOffsets": "earliest",
            "endingOffsets": "latest", **options}
    return _from_kafka(spark.read.format("kafka").options(**opts).load())


def stream_kafka_records(spark: SparkSession, options: dict[str, str],
                         topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic as a stream; the first run starts from the earliest offset,
    later runs resume from the query's checkpoint.  Offsets that expired before
    they were read stop the query, unless ``failOnDataLoss`` is set to false."""
    opts = {"subscribe": topic, "startingOffsets": "earliest",
            **options}
    return _from_kafka(spark.readStream.format("kafka").options(**opts).load())


def stream_landed_records(spark: SparkSession, folder: str,
                          file_pattern: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet record files in ``folder`` as a stream.

    ``file_pattern`` restricts the files read (for instance one table's file
    in a folder of tables); new files are picked up as they land.
    """
    reader = spark.readStream.schema(LANDED_RECORD_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _standard(reader.parquet(folder))


def stream_view_records(spark: SparkSession, tables_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``view_records`` table of a tables folder, one file or a folder of
    part files, read as a stream."""
    path = table_path(tables_dir, "view_records")
    # A plain path must be a folder; a pattern that only this name fits may be a file.
    return stream_landed_records(spark, f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=max_files_per_trigger)


def _json_lines(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"),
        F.col("value"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited JSON files; each line is one record's payload."""
    return _json_lines(spark.read.text(path))


def stream_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of newline-delimited JSON files as a stream of payloads."""
    return _json_lines(spark.readStream.text(folder))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset).  Copies are whole-row equal, so any
    row of a key stands for it; the aggregation is partial on the map side.  Records
    without a key are never copies."""
    keyless = F.when(F.col("kafka_offset").isNull(), F.monotonically_increasing_id())
    return records.withColumn("_keyless", keyless).dropDuplicates([*RECORD_KEY, "_keyless"]).drop("_keyless")
