"""Warehouse tables over JDBC, against an in-process Derby database."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from viewstar.sources.jdbc import append_jdbc_table, read_jdbc_table


@pytest.fixture()
def derby_url():
    return f"jdbc:derby:memory:viewstar{uuid.uuid4().hex[:8]};create=true"


def test_parallel_read_returns_every_row(spark, derby_url, sf0001):
    stored = (spark.read.parquet(f"{sf0001}/wh_store.parquet")
              .where(F.col("store_id").isNotNull()))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_jdbc_table(stored, derby_url, "dim_store", props)
    df = read_jdbc_table(spark, derby_url, "dim_store", props, "id", 4)
    assert df.rdd.getNumPartitions() == 4
    got = sorted((int(r.id), r.store_id) for r in df.collect())
    assert got == sorted((r.id, r.store_id) for r in stored.collect())


def test_append_adds_rows(spark, derby_url):
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    first = spark.createDataFrame([(1, 10), (2, 11)], "id bigint, store_id int")
    append_jdbc_table(first, derby_url, "dim_store", props)
    append_jdbc_table(spark.createDataFrame([(3, 12)], "id bigint, store_id int"),
                      derby_url, "dim_store", props)
    df = read_jdbc_table(spark, derby_url, "dim_store", props, None)
    assert sorted(int(r.id) for r in df.collect()) == [1, 2, 3]
