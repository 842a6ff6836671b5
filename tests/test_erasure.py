"""Erasing a shopper's records, and searching many strings at once."""

from __future__ import annotations

import json

from tests.helpers import counting_reads, event, records_df
from viewstar.operators import decode
from viewstar.operators.search import rows_containing
from viewstar.plans import erasure, maintenance
from viewstar.plans.store import Warehouse


def test_rows_containing_many_strings(spark):
    texts = [(i, None if i == 7 else f"{{broken user{i}@mail.example, dev" + "x" * (i % 5)) for i in range(3000)]
    wanted = [(f"user{i}@mail.example",) for i in range(0, 3000, 3)] + [("",), (None,)]
    found = rows_containing(spark.createDataFrame(texts, "n int, value string"), "value",
                            spark.createDataFrame(wanted, "s string"), "s", strings_at_once=300).collect()
    # user0@ and so on also end longer names: user10@ holds no user0@, as the text before differs.
    assert sorted(r.n for r in found) == list(range(0, 3000, 3))


def test_erasure_removes_a_shopper_everywhere_and_nothing_else(spark, tmp_path):
    # Made-up shoppers: each address and device is invented for the test.
    addresses = [f"person{i}@mail.example" for i in range(1000)]
    rows = [event(0, email_address=addresses[0], device_id="phone-a"), event(1, email_address="", device_id="phone-a"),
            event(2, email_address="other@mail.example", device_id="phone-a"), event(3, email_address="other@mail.example", device_id="tv"),
            event(4, email_address=addresses[999], device_id="", local_time="never"), event(5, email_address="", device_id=""),
            event(6, email_address=addresses[5].upper(), device_id="tablet")]
    values = [json.dumps(r) for r in rows] + ['{"device_id": "phone-a", "id"', f"[{addresses[7]}", "{broken", None]
    records = records_df(spark, [(0, i, v) for i, v in enumerate(values)])
    wh = Warehouse(spark, f"{tmp_path}/wh")
    wh.write_side_table("archive", maintenance.raw_archive_rows(records), ["arrival_date"])
    kept = ["kafka_partition", "kafka_offset", "device_id", "view_date"]
    wh.write_side_table("events", decode.accepted(records, kept).selectExpr("*", "'b' AS batch_id"), ["view_date", "batch_id"])
    wh.write_side_table("rejects", decode.rejected_records(records).selectExpr("*", "'b' AS batch_id"), ["batch_id"])
    reader = wh.pinned()
    shopper = spark.createDataFrame([(a,) for a in addresses], "address string")

    def offsets(warehouse, table):
        return sorted(r.kafka_offset for r in warehouse.read_side_table(table).collect())

    assert sorted(r.kafka_offset for r in erasure.erase_shopper_records(wh, shopper).collect()) == [0, 1, 2, 4, 7, 8]
    for _ in range(2):
        assert [offsets(wh, t) for t in ("archive", "events", "rejects")] == [[3, 5, 6, 9, 10], [3, 5, 6], [9, 10]]
        assert erasure.erase_shopper_records(wh, shopper).count() == 0 and len(wh.published().layers) == 1
    assert offsets(reader, "archive") == list(range(11))
    left = {r.kafka_offset: r.value for r in wh.read_side_table("archive").collect()}
    assert left == {i: values[i] for i in left}
    assert len(wh.published().replaced_paths("archive", wh.path("archive"))) >= 1


def test_erasure_reads_payloads_once_to_find_and_once_to_rewrite(spark, tmp_path, monkeypatch):
    # Made-up shoppers.
    values = [json.dumps(event(i, email_address=f"person{i % 7 // 2}@mail.example", device_id=f"phone-{i % 7}")) for i in range(70)] + ["{broken"]
    wh = Warehouse(spark, f"{tmp_path}/wh")
    wh.write_side_table("archive", maintenance.raw_archive_rows(records_df(spark, [(0, i, v) for i, v in enumerate(values)])), ["arrival_date"])
    stored, counters = Warehouse.read_side_table, []

    def read(self, name, schema=None):
        rows = stored(self, name, schema)
        if name != "archive":
            return rows
        rows, reads = counting_reads(rows, "value")
        counters.append(reads)
        return rows

    monkeypatch.setattr(Warehouse, "read_side_table", read)
    erased = erasure.erase_shopper_records(wh)
    # Three addresses are equally common; the first in order counts.
    assert sorted(r.kafka_offset for r in erased.collect()) == [i for i in range(70) if i % 7 in (0, 1)]
    assert 0 < sum(c.value for c in counters) <= 2 * len(values)
