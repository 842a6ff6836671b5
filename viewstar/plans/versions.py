"""Published replacements of parts of a warehouse's tables.

A job that changes stored rows writes the new ones into a folder of their own and then
publishes a *layer*: for each table, which partitions the folder stands in for.  All layers
are listed in one small file, and the newest such file is what readers follow.  So several
tables change at the same moment, partitions that do not change are neither copied nor
listed, and batches loaded later simply add to what is there.

Replaced files stay where they are.  Readers that began before keep them; the storage's own
expiry rules, or an administrator, remove them (see :meth:`Published.replaced_paths`).  Only
one maintenance job may publish at a time: a second one fails instead of undoing the first.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def in_values(column: str, values: list[str | None]) -> Column:
    """Whether a column's value, as text, is one of ``values``; NULL is a value like others."""
    some = [v for v in values if v is not None]
    return F.coalesce(F.col(column).cast("string").isin(some), F.lit(None in values))


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns of a partitioned table.  Batch ids stay text even if all look like numbers."""
    return T.StructType([T.StructField(f.name, T.StringType() if f.name == "batch_id" else f.dataType)
                         for f in spark.read.parquet(path).schema])


class Published:
    """The layers of a warehouse, as of the moment they were read."""

    def __init__(self, spark: SparkSession, root: str, layers: list[dict] | None = None, number: int = 0):
        self.spark, self.root, self.layers, self.number = spark, root, layers or [], number

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/published/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def newest(self) -> Published:
        """What readers should follow now."""
        pattern, fs = self._path("*.json")
        found = sorted(s.getPath().getName() for s in fs.globStatus(pattern) or [])
        if not found:
            return Published(self.spark, self.root)
        path, fs = self._path(found[-1])
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Published(self.spark, self.root, json.loads(text), int(found[-1].split(".")[0]))

    def replaced_batches(self, purpose: str, table: str) -> set[str]:
        """The batches whose rows in a table were replaced for a purpose."""
        return {b for layer in self.layers if layer["purpose"] == purpose
                for b in layer["replaces"].get(table, {}).get("batch_id", [])}

    def new_folder(self, purpose: str) -> str:
        return f"{self.root}/versions/{purpose}-{uuid.uuid4().hex[:12]}"

    def publish(self, folder: str, replaces: dict[str, dict[str, list]], purpose: str) -> None:
        """Let the tables in ``folder`` stand in for the rows whose partition columns hold the
        given values, from now on and in all these tables at once."""
        layers = [*self.layers, {"folder": folder, "purpose": purpose, "replaces": replaces}]
        name = f"{self.number + 1:09d}.json"
        part, fs = self._path(f".{name}-{uuid.uuid4().hex}")
        out = fs.create(part, False)
        out.write(json.dumps(layers).encode())
        out.close()
        path, _ = self._path(name)
        if fs.exists(path) or not fs.rename(part, path):
            raise RuntimeError(f"another job has published {name} meanwhile; run this one again")

    def apply(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` as first stored, with what later layers put in their place."""
        for layer in self.layers:
            if table not in layer["replaces"]:
                continue
            replaced = reduce(and_, [in_values(c, values) for c, values in layer["replaces"][table].items()])
            rows = rows.where(~replaced)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{layer['folder']}/{table}")
            if path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
                new = self.spark.read.schema(rows.schema).parquet(f"{layer['folder']}/{table}")
                rows = rows.unionByName(new.select(*rows.columns))
        return rows

    def replaced_paths(self, table: str, stored: str) -> list[str]:
        """The table's files that hold no row a reader of these layers gets: once older readers
        have ended, they may be removed."""
        folders = [stored, *(f"{layer['folder']}/{table}" for layer in self.layers if table in layer["replaces"])]
        schema = stored_schema(self.spark, stored)

        def files(rows: DataFrame) -> set[str]:
            return {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}

        held = set().union(*(files(self.spark.read.schema(schema).parquet(f)) for f in folders))
        return sorted(held - files(self.apply(table, self.spark.read.schema(schema).parquet(stored))))
