"""Compaction and merged counts keep every row, whatever the batch split."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import event, records_df
from viewstar.plans.load import load_batch
from viewstar.plans.maintenance import (COUNTS_SCHEMA, compact_facts, country_gain, loaded_events, merge_daily_views,
                                        reprocess_loaded_facts)
from viewstar.plans.store import MERGED_BATCH, WAREHOUSE_TABLES, Warehouse


def _day(spark, day, first, n=6):
    return records_df(spark, [(0, first + i, json.dumps(event(i, local_time=f"2024-06-{day} 10:00:00"))) for i in range(n)])


LOOKUP = [("fr", "France"), ("de", "Germany"), ("de", "Example Islands")]


def _rows(warehouse, table):
    return Counter(tuple(r) for r in warehouse.read(table).collect())


def _loaded(spark, sf0001, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", seed_dir=sf0001)
    lookup = spark.createDataFrame(LOOKUP, "domain string, country string")
    for batch, (day, first) in {"1": (10, 0), "2": (10, 10), "3": (11, 20)}.items():
        load_batch(wh, _day(spark, day, first), lookup, batch, skip_loaded_records=True)
    return wh, lookup


def test_compaction_merges_closed_days_and_leaves_the_rest(spark, sf0001, tmp_path):
    wh, lookup = _loaded(spark, sf0001, tmp_path)
    before, reader = {t: _rows(wh, t) for t in WAREHOUSE_TABLES}, wh.pinned()
    for _ in range(2):  # a second run finds nothing to merge
        assert all(r.rows_before == r.rows_after for r in compact_facts(wh).collect())
        assert len(wh.published().layers) == 1
        assert {t: _rows(wh, t) for t in WAREHOUSE_TABLES} == before
    assert {t: _rows(reader, t) for t in WAREHOUSE_TABLES} == before
    assert all(wh.read_committed(t).count() == wh.read(t).count() for t in WAREHOUSE_TABLES)
    files = wh.read_all("fact_every_hour").where("view_date >= '2024-06-10'").select("view_date", "batch_id", F.input_file_name()).distinct().collect()
    assert sorted((str(r.view_date), r.batch_id) for r in files) == [("2024-06-10", MERGED_BATCH), ("2024-06-11", "3")]
    assert len(wh.published().replaced_paths("fact_every_hour", wh.path("fact_every_hour"))) == 2
    # What was loaded before stays known, and what comes later adds to it.
    assert load_batch(wh, _day(spark, 10, 0), lookup, "1").agg(F.sum("rows_appended")).first()[0] == 0
    load_batch(wh, _day(spark, 10, 4), lookup, "4", skip_loaded_records=True)
    assert wh.read("fact_every_hour").count() == sum(before["fact_every_hour"].values()) + 4
    compact_facts(wh)
    assert wh.read("fact_every_hour").count() == sum(before["fact_every_hour"].values()) + 4


def test_reprocessing_replaces_loaded_facts_once(spark, sf0001, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", seed_dir=sf0001)
    lookup = spark.createDataFrame(LOOKUP, "domain string, country string")
    urls = ["https://a.example.de:8443/x", "https://A.EXAMPLE.FR./", "https://a.example.fr/", "direct"]
    half = "2024-06-02"  # the date dimension holds this day in part

    def load(batch, first):
        load_batch(wh, records_df(spark, [(0, first + i, json.dumps(event(i, current_url=u, local_time=f"{half} 20:00:00")))
                                          for i, u in enumerate(urls)]), lookup, batch)

    def loaded_facts():
        names = {r.id: r.country_name for r in wh.read("dim_country").collect()}
        days = wh.read_all("fact_every_day").where(F.col("batch_id") != "imported")
        hours = wh.read_all("fact_every_hour").where(F.col("batch_id") != "imported")
        return Counter(names.get(r.country_id) for r in days.collect()), hours.where("date_id IS NULL").count() + days.where("date_id IS NULL").count()

    imported = _rows(wh, "fact_every_day")
    load("1", 0)
    assert loaded_facts() == (Counter({None: 3, "France": 1}), 8)
    twice = Counter({"France": 2, "Germany": 1, "Example Islands": 1, None: 1})
    for _ in range(2):
        reprocess_loaded_facts(wh, lookup)
        assert loaded_facts() == (twice, 0) and len(wh.published().layers) == 1
    # Batches that compaction has merged are built anew with all others.
    load("2", 10)
    compact_facts(wh)
    reprocess_loaded_facts(wh, lookup)
    load_batch(wh, _day(spark, 11, 50), lookup, "3")
    compact_facts(wh)
    reprocess_loaded_facts(wh, lookup)
    facts, undated = loaded_facts()
    assert facts == twice + twice + Counter({"France": 6}) and undated == 0
    assert not imported - _rows(wh, "fact_every_day")
    gain = {r.country_name: (r.views_before, r.views_after) for r in country_gain(loaded_events(wh).where("batch_id = '1'"), lookup).collect()}
    assert gain == {"France": (1, 2), "Germany": (0, 1), "Example Islands": (0, 1), None: (3, 1)}


def test_daily_views_merge_in_any_split_and_order(spark, tmp_path):
    table = f"{tmp_path}/views"
    first, second = _day(spark, 10, 0), _day(spark, 10, 3)  # offsets 3 to 5 landed twice
    for records, batch, total in [(first, "a", 6), (second, "b", 9), (first, "a", 9), (second, "b", 9)]:
        merge_daily_views(table, records, batch)
        assert spark.read.schema(COUNTS_SCHEMA).parquet(table).agg(F.sum("views")).first()[0] == total
