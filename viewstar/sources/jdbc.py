"""Warehouse tables in a relational database, over JDBC.

Reads of large tables are split into ``num_partitions`` range queries on a
numeric column (the id), with bounds taken from the table itself, so they run
in parallel instead of as one task.  Appends write in batches from every
partition of the DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = "id",
                    num_partitions: int | None = None, quote: str = '"') -> DataFrame:
    """A whole table as it stands.  With ``partition_column`` and more than
    one partition, the read is split into range queries over its min..max.
    ``quote`` quotes the column in the bounds query (standard SQL: ``"``)."""
    props = dict(properties or {})
    parts = num_partitions or spark.sparkContext.defaultParallelism
    if partition_column and parts > 1:
        bounds = (spark.read.format("jdbc").options(url=url, **props)
                  .option("query", f"SELECT MIN({quote}{partition_column}{quote}) AS lo, "
                                   f"MAX({quote}{partition_column}{quote}) AS hi FROM {table}")
                  .load().first())
        if bounds is not None and bounds[0] is not None:
            lo, hi = int(bounds[0]), int(bounds[1])
            return (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
                    .option("partitionColumn", partition_column)
                    .option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
                    .option("numPartitions", str(max(1, min(parts, hi - lo + 1))))
                    .load())
    return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()


def append_jdbc_table(df: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None,
                      batch_size: int = 10000) -> None:
    """Append rows to a table (created on first write)."""
    (df.write.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
     .option("batchsize", str(batch_size)).mode("append").save())
