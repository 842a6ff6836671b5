"""Warehouse load laws: dimensions first, replay safety, conservation, fan-out."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import event, records_df
from viewstar.plans.load import load_batch
from viewstar.plans.store import WAREHOUSE_TABLES, Warehouse
from viewstar.session import table_path
from viewstar.sources.lookup import read_lookup_csv, read_lookup_table, tld_lookup


def _lookup(spark):
    # Made-up lookup: 'fr' is shared by two countries, 'de' has one.
    return spark.createDataFrame([("fr", "France"), ("fr", "Outre-Mer"), ("de", "Germany")],
                                 "domain string, country string")


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def _counts(df):
    return {r.table_name: r.rows_appended for r in df.collect()}


def _table_sizes(wh):
    return {t: wh.read(t).count() for t in WAREHOUSE_TABLES}


def _batch(spark, start=0, n=12):
    values = [json.dumps(event(i)) for i in range(start, start + n)]
    values.append(json.dumps(event(99, current_url="https://www.shop.example.de/x",
                                   product_id=None, store_id=None)))
    values.append(json.dumps(event(98, current_url="https://shop.example.com/x")))
    values.append("{bad")
    return records_df(spark, [(1, start * 100 + i, v) for i, v in enumerate(values)])


def test_load_counts_conservation_and_fan_out(spark):
    wh = _warehouse(spark)
    counts = _counts(load_batch(wh, _batch(spark), _lookup(spark), "b1"))
    accepted = 14
    assert counts["fact_every_hour"] == accepted
    # 12 views on .fr (two countries each), one on .de, one on .com (no country).
    assert counts["fact_each_country"] == 12 * 2 + 1 + 1
    assert counts["fact_every_day"] == counts["fact_each_country"]
    assert counts["dim_product"] == 4 and counts["dim_store"] == 3
    assert counts["dim_country"] == 3
    assert counts["dim_date"] == 25
    assert wh.read("dim_product").where(F.col("product_id").isNull()).count() == 0
    hourly = wh.read("fact_every_hour")
    assert hourly.where(F.col("product_id").isNull()).count() == 1
    rejects = wh.read_side_table("rejects").collect()
    assert [r.reason for r in rejects] == ["bad_json"]


def test_replaying_a_batch_changes_nothing(spark):
    wh = _warehouse(spark)
    load_batch(wh, _batch(spark), _lookup(spark), "b1").collect()
    before = _table_sizes(wh)
    again = _counts(load_batch(wh, _batch(spark), _lookup(spark), "b1"))
    assert set(again.values()) == {0}
    assert _table_sizes(wh) == before


def test_new_batch_id_with_same_records_appends_facts_only(spark):
    wh = _warehouse(spark)
    load_batch(wh, _batch(spark), _lookup(spark), "b1").collect()
    counts = _counts(load_batch(wh, _batch(spark), _lookup(spark), "b2"))
    assert counts["fact_every_hour"] == 14
    assert all(counts[t] == 0 for t in WAREHOUSE_TABLES if t.startswith("dim_"))


def test_interrupted_batch_is_completed_by_a_rerun(spark):
    wh = _warehouse(spark)
    recs, lk = _batch(spark), _lookup(spark)
    load_batch(wh, recs, lk, "b1").collect()
    # Simulate a crash before the batch log was written: drop the log only.
    crashed = Warehouse(spark, wh.root)
    crashed.batch_committed = lambda batch_id: False
    before = _table_sizes(wh)
    load_batch(crashed, recs, lk, "b1").collect()
    assert _table_sizes(wh) == before


def test_two_overlapping_loads_equal_one(spark):
    one, two = _warehouse(spark), _warehouse(spark)
    lk = _lookup(spark)
    load_batch(one, _batch(spark, 0, 12), lk, "all").collect()
    load_batch(two, _batch(spark, 0, 6), lk, "first").collect()
    load_batch(two, _batch(spark, 0, 12), lk, "second").collect()
    for dim in [t for t in WAREHOUSE_TABLES if t.startswith("dim_")]:
        a = sorted(tuple(r) for r in one.read(dim).collect())
        b = sorted(tuple(r) for r in two.read(dim).collect())
        assert a == b, dim


def test_loads_on_top_of_a_stored_warehouse(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed_dir=sf0001)
    stored = _table_sizes(wh)
    lk = tld_lookup(read_lookup_table(spark, sf0001))
    counts = _counts(load_batch(wh, _batch(spark), lk, "b1"))
    after = _table_sizes(wh)
    assert all(after[t] == stored[t] + counts[t] for t in WAREHOUSE_TABLES)
    assert not os.path.exists(os.path.join(sf0001, "dim_product"))


def test_lookup_csv_layout(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "countries.csv")
    # Made-up lookup rows in the lookup file's CSV layout.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('country, tld\n"Korea, Republic of", .kr\nFrance, .fr\n"Réunion", .re\n'
                 'Outre-Mer, .fr\nFrance, .fr\n')
    pairs = sorted(tuple(r) for r in tld_lookup(read_lookup_csv(spark, path)).collect())
    assert pairs == [("fr", "France"), ("fr", "Outre-Mer"), ("kr", "Korea, Republic of"),
                     ("re", "Réunion")]


def test_missing_table_reads_empty(spark):
    wh = _warehouse(spark)
    df = wh.read("dim_product")
    assert df.count() == 0 and df.columns == ["id", "product_id"]
    assert table_path("/x", "t").endswith("t.parquet")


def test_empty_first_batch(spark):
    wh = _warehouse(spark)
    empty = spark.createDataFrame([], "kafka_partition int, kafka_offset bigint, "
                                      "kafka_ts timestamp, value string")
    counts = _counts(load_batch(wh, empty, _lookup(spark), "b0", skip_loaded_records=True))
    assert set(counts.values()) == {0}
    assert wh.read("fact_every_hour").count() == 0


def test_committed_reads_hide_unfinished_batches(spark):
    wh = _warehouse(spark)
    load_batch(wh, _batch(spark), _lookup(spark), "b1").collect()
    wh.write_batch("fact_every_hour",
                   wh.read("fact_every_hour").limit(3).withColumn("view_date", F.lit(None)
                                                                  .cast("date")), "b2")
    assert wh.read_all("fact_every_hour").count() == 17
    assert wh.read_committed("fact_every_hour").count() == 14


def test_reruns_add_nothing(spark):
    from viewstar.operators.decode import accepted
    from viewstar.plans import maintenance
    from viewstar.plans.load import load_dimension
    recs = _batch(spark)
    wh = _warehouse(spark)
    products = accepted(recs, ["product_id"]).select("product_id")
    first = load_dimension(wh, "dim_product", products, "b1").count()
    again = load_dimension(wh, "dim_product", products, "b1").count()
    assert first == again == wh.read("dim_product").count() == 4
    table = os.path.join(tempfile.mkdtemp(prefix="landed-"), "events")
    rows = accepted(recs, ["product_id", "view_date"])
    for _ in range(2):
        maintenance.append_new_records(spark, table, rows, ["kafka_partition", "kafka_offset"],
                                       "view_date")
    assert spark.read.parquet(table).count() == rows.count()
    archive = os.path.join(tempfile.mkdtemp(prefix="archive-"), "records")
    raw = maintenance.raw_archive_rows(recs)
    for _ in range(2):
        maintenance.append_new_records(spark, archive, raw, ["kafka_partition", "kafka_offset"],
                                       "arrival_date")
    assert spark.read.parquet(archive).count() == raw.count()


@pytest.mark.parametrize("broken", ["dim_product", "fact_every_hour"])
def test_replay_after_a_failed_write_loses_nothing(spark, monkeypatch, broken):
    whole, wh = _warehouse(spark), _warehouse(spark)
    for batch_id, batch in (("b1", _batch(spark)), ("b2", _batch(spark).unionByName(_batch(spark, 50)))):
        load_batch(whole, batch, _lookup(spark), batch_id, skip_loaded_records=True)
        write = Warehouse.write_batch

        def fail(self, table, df, batch):
            if table == broken:
                raise OSError("the disk went away")
            write(self, table, df, batch)

        monkeypatch.setattr(Warehouse, "write_batch", fail)
        with pytest.raises(OSError):
            load_batch(wh, batch, _lookup(spark), batch_id, skip_loaded_records=True)
        monkeypatch.undo()
        load_batch(wh, batch, _lookup(spark), batch_id, skip_loaded_records=True)
    assert _table_sizes(wh) == _table_sizes(whole)
    assert wh.read_side_table("rejects").count() == whole.read_side_table("rejects").count() == 2


def test_landed_events_lie_in_few_files(spark):
    wh = _warehouse(spark)
    values = [json.dumps(event(i, local_time=f"2024-06-{10 + i % 2} 08:00:00")) for i in range(60)]
    load_batch(wh, records_df(spark, [(0, i, v) for i, v in enumerate(values)]), _lookup(spark), "b1").collect()
    assert wh.read_side_table("events").count() == 60
    files = [f for _, _, names in os.walk(wh.path("events")) for f in names if f.endswith(".parquet")]
    assert len(files) == 2
