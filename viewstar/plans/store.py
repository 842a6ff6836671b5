"""The warehouse's tables on shared storage.

Tables are Parquet folders under one root.  Dimensions and facts are
partitioned by ``batch_id`` (facts also by ``view_date``), and every batch is
written with dynamic partition overwrite: re-running a batch replaces exactly
the partitions it wrote before, so a replay can never duplicate rows, and the
rows a batch appended are one pruned partition read away.

A warehouse can start from an existing one (``seed_dir``): the stored tables
are a read-only base layer under batch id ``imported``, read together with
everything written under the root, so nothing has to be copied before the
first load.  Missing tables read as empty with their declared columns.

Jobs that change stored rows publish replacements of partitions (see
:mod:`viewstar.plans.versions`), which every read follows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.plans.versions import Published, stored_schema
from viewstar.session import table_path

TABLE_SCHEMAS = {
    "dim_product": "id bigint, product_id string",
    "dim_store": "id bigint, store_id int",
    "dim_country": "id bigint, domain string, country_name string",
    "dim_referrer_url": "id bigint, referrer_url string",
    "dim_user_agent": "id bigint, os string, browser string",
    "dim_date": "id bigint, year int, month int, day int, hour int",
    "fact_each_country": "store_id bigint, country_id bigint",
    "fact_every_hour": "product_id bigint, user_agent_id bigint, date_id bigint",
    "fact_every_day": "country_id bigint, product_id bigint, referrer_url_id bigint, "
                      "date_id bigint",
}

DIMENSION_TABLES = ["dim_product", "dim_store", "dim_country", "dim_referrer_url",
                    "dim_user_agent", "dim_date"]
FACT_TABLES = ["fact_each_country", "fact_every_hour", "fact_every_day"]
WAREHOUSE_TABLES = DIMENSION_TABLES + FACT_TABLES

# File names under which an earlier loader stored the same tables.
STORED_NAMES = {
    "dim_product": "wh_product",
    "dim_store": "wh_store",
    "dim_country": "wh_country",
    "dim_referrer_url": "wh_referrer",
    "dim_user_agent": "wh_user_agent",
    "dim_date": "wh_date",
    "fact_each_country": "wh_fact_country",
    "fact_every_hour": "wh_fact_hour",
    "fact_every_day": "wh_fact_day",
}

SEED_BATCH = "imported"
# Rows of finished batches that compaction has put together.
MERGED_BATCH = "merged"
# Tables outside the star and their partition columns; the batch log comes last.
SIDE_TABLES = {"rejects": ["batch_id"], "events": ["view_date", "batch_id"],
               "archive": ["arrival_date"], "loaded_records": ["kafka_partition", "offset_block"], "batches": ["batch_id"]}
BATCH_LOG_SCHEMA = "table_name string, rows_appended bigint, batch_id string"
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.\-]+$")


def check_batch_id(batch_id: str) -> str:
    if not isinstance(batch_id, str) or not _BATCH_ID.match(batch_id):
        raise ValueError(f"batch id must match {_BATCH_ID.pattern}: {batch_id!r}")
    return batch_id


def schema_of(table: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_SCHEMAS[table])


class Warehouse:
    """The nine warehouse tables plus rejects, landed events and the batch log."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None,
                 seed_names: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self.seed_names = dict(STORED_NAMES if seed_names is None else seed_names)
        self._pinned: Published | None = None

    # -- published replacements ----------------------------------------------
    def published(self) -> Published:
        return self._pinned or Published(self.spark, self.root).newest()

    def pinned(self) -> Warehouse:
        """This warehouse for a reader of several tables: what is published meanwhile does
        not show."""
        same = Warehouse(self.spark, self.root, self.seed_dir, self.seed_names)
        same._pinned = self.published()
        return same

    # -- paths -------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def _has_rows(self, path: str) -> bool:
        """Whether a partitioned table holds any partition."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*=*")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.globStatus(pattern))

    def _seed_path(self, table: str) -> str | None:
        if not self.seed_dir or table not in self.seed_names:
            return None
        path = table_path(self.seed_dir, self.seed_names[table])
        return path if self._exists(path) else None

    # -- reads -------------------------------------------------------------
    def _read_seed(self, table: str, path: str) -> DataFrame:
        schema = schema_of(table)
        df = self.spark.read.parquet(path)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        extra = [F.lit(SEED_BATCH).alias("batch_id")]
        if table in FACT_TABLES:
            extra.insert(0, F.lit(None).cast("date").alias("view_date"))
        return df.select(*cols, *extra)

    def read_all(self, table: str) -> DataFrame:
        """The table with its partition columns (``batch_id``, ``view_date``)."""
        fields = list(schema_of(table).fields)
        if table in FACT_TABLES:
            fields.append(T.StructField("view_date", T.DateType()))
        fields.append(T.StructField("batch_id", T.StringType()))
        full = T.StructType(fields)
        path = self.path(table)
        layers = []
        if self._exists(path):
            # Declaring the partition columns keeps batch ids strings even
            # when every id happens to look like a number.
            layers.append(self.spark.read.schema(full).parquet(path))
        seed = self._seed_path(table)
        if seed:
            layers.append(self._read_seed(table, seed).select(*full.fieldNames()))
        if not layers:
            return self.spark.createDataFrame([], full)
        out = layers[0]
        for layer in layers[1:]:
            out = out.unionByName(layer)
        return self.published().apply(table, out)

    def read(self, table: str) -> DataFrame:
        """The table's own columns, every stored row as it stands."""
        return self.read_all(table).select(*schema_of(table).fieldNames())

    def finished_batches(self) -> DataFrame:
        """The ids of batches the batch log marks done, and of imported and merged rows."""
        done = self.batch_log().select("batch_id").distinct()
        return done.unionByName(self.spark.createDataFrame([(SEED_BATCH,), (MERGED_BATCH,)], "batch_id string"))

    def read_committed(self, table: str) -> DataFrame:
        """Rows of finished batches: what a reader should see while a load may be half
        way through a batch."""
        return self.read_all(table).join(self.finished_batches(), "batch_id", "left_semi")

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """The rows a batch appended.  A dimension's lie in one folder, so however many
        batches there are, no other is listed."""
        if table in FACT_TABLES or batch_id == SEED_BATCH:
            return self.read_all(table).where(F.col("batch_id") == check_batch_id(batch_id))
        folder, schema = f"{self.path(table)}/batch_id={check_batch_id(batch_id)}", schema_of(table)
        rows = (self.spark.read.schema(schema).parquet(folder) if self._exists(folder)
                else self.spark.createDataFrame([], schema))
        return rows.withColumn("batch_id", F.lit(batch_id))

    # -- writes ------------------------------------------------------------
    def _materialize_seed(self, table: str) -> None:
        if self._exists(self.path(table)):
            return
        seed = self._seed_path(table)
        if seed:
            self._write(table, self._read_seed(table, seed))

    def _write(self, table: str, df: DataFrame, mode: str = "overwrite", root: str | None = None) -> int:
        """Write rows, under another root if given, and return their number, counted on the way."""
        parts = ["view_date", "batch_id"] if table in FACT_TABLES else ["batch_id"]
        if table in FACT_TABLES:
            # Few files per day, and several tasks for a day with many rows.
            df = df.hint("rebalance", "view_date")
        written = Observation()
        (df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts)
         .parquet(f"{root or self.root}/{table}"))
        return written.get["rows"]

    def write_batch(self, table: str, df: DataFrame, batch_id: str) -> int:
        """Write a batch's rows of a table, replacing any earlier attempt."""
        check_batch_id(batch_id)
        return self._write(table, df.withColumn("batch_id", F.lit(batch_id)))

    def write_side_table(self, name: str, df: DataFrame, partition_by, root: str | None = None) -> None:
        """Write a table outside the star (rejects, landed events, logs)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(f"{root or self.root}/{name}"))

    def read_side_table(self, name: str, schema: str | T.StructType | None = None) -> DataFrame:
        """A side table; ``schema`` (DDL, partition columns included) fixes the
        column types, and is what a table that does not exist yet reads as."""
        path = self.path(name)
        if self._exists(path):
            return self.published().apply(name, self.spark.read.schema(schema or stored_schema(self.spark, path)).parquet(path))
        return self.spark.createDataFrame([], schema or "batch_id string")

    def copy_all(self) -> None:
        """Copy every seed table into the root, after which the seed is no
        longer needed (an explicit import)."""
        for table in WAREHOUSE_TABLES:
            self._materialize_seed(table)
        self.seed_dir = None

    def copy_side_tables(self, target: Warehouse) -> None:
        """Copy rejects, landed events, the ledger and, last, the batch log, so that
        ``target`` skips what this warehouse has loaded."""
        for name, parts in SIDE_TABLES.items():
            if self._has_rows(self.path(name)):
                target.write_side_table(name, self.read_side_table(name), parts)

    # -- batch log -----------------------------------------------------------
    def batch_committed(self, batch_id: str) -> bool:
        return self._exists(f"{self.path('batches')}/batch_id={check_batch_id(batch_id)}")

    def batch_log(self) -> DataFrame:
        return self.read_side_table("batches", BATCH_LOG_SCHEMA)

    def commit_batch(self, batch_id: str, counts: DataFrame) -> None:
        self.write_side_table("batches", counts.withColumn("batch_id", F.lit(batch_id)),
                              ["batch_id"])
