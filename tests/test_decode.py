"""Decoding and quarantine of records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.helpers import event, records_df
from viewstar.operators import decode


def _decoded(spark, values):
    recs = records_df(spark, [(0, i, v) for i, v in enumerate(values)])
    return {r.kafka_offset: r for r in decode.decode_events(recs).collect()}


def test_store_id_and_time_stamp_forms(spark):
    values = [
        json.dumps(event(0, store_id=85, time_stamp=1718020800)),
        json.dumps(event(1, store_id="85", time_stamp="1718020800")),
        json.dumps(event(2, store_id=" 85 ", time_stamp=" 1718020800")),
        json.dumps(event(3, store_id="n/a", time_stamp=1.5)),
        json.dumps(event(4, store_id=85.5, time_stamp=True)),
    ]
    got = _decoded(spark, values)
    assert [got[i].store_id for i in range(5)] == [85, 85, 85, None, None]
    assert [got[i].time_stamp for i in range(5)] == [1718020800, 1718020800, None, None, None]


def test_text_fields_hold_strings_only(spark):
    values = [json.dumps(event(0, product_id=5, ip=True, id="7", collection="{a", api_version="2")),
              json.dumps(event(1, email_address=3, device_id="5")).replace('"device_id"', '"device\\u005fid"'),
              json.dumps(event(2)).replace('"id"', '"x": NaN, "id"')]
    got = _decoded(spark, values)
    assert set(got) == {0, 1}
    assert (got[0].product_id, got[0].ip, got[0].id, got[0].collection, got[0].api_version) == (None, None, "7", "{a", "2")
    assert (got[1].email_address, got[1].device_id, got[1].product_id) == (None, "5", "101")


def test_email_alias_and_options(spark):
    e1 = event(0)
    e1.pop("email_address")
    e1["email"] = "old@mail.example"
    values = [
        json.dumps(e1),
        json.dumps(event(1, option={"option_label": "alloy"})),
        json.dumps(event(2, option="alloy")),
        json.dumps(event(3, option=[{"option_label": "stone", "option_id": 7}])),
    ]
    got = _decoded(spark, values)
    assert got[0].email_address == "old@mail.example"
    assert got[1].option is None and got[2].option is None
    assert got[3].option[0].option_label == "stone"
    assert got[3].option[0].option_id == "7"
    assert got[3].option[0].value_label is None


def test_quarantine_reasons_and_law(spark):
    good = json.dumps(event(0))
    values = [good, "{bad", None, "42", "[]", '"view"', "﻿" + good,
              json.dumps(event(7, local_time=None)), json.dumps(event(8, local_time="2024-02-30 01:00:00")),
              json.dumps(event(9, local_time="2024-05-28 24:00:00")),
              json.dumps({k: v for k, v in event(10).items() if k != "local_time"}),
              json.dumps(event(11, local_time=20240610))]
    rows = [(0, i, v) for i, v in enumerate(values)]
    rows.append((0, 0, good))  # the same record landed twice
    recs = records_df(spark, rows)
    rejected = {r.kafka_offset: r.reason for r in decode.rejected_records(recs).collect()}
    assert rejected == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json",
                        5: "bad_json", 6: "bad_json", 7: "bad_local_time", 8: "bad_local_time",
                        9: "bad_local_time", 10: "bad_local_time", 11: "bad_local_time"}
    accepted = decode.accepted(recs, ["product_id"]).collect()
    assert [r.kafka_offset for r in accepted] == [0]
    distinct = recs.select("kafka_partition", "kafka_offset").distinct().count()
    assert len(accepted) + len(rejected) == distinct


def test_field_order_and_unknown_fields_do_not_matter(spark):
    e = event(0)
    reordered = json.dumps(dict(reversed(list(e.items()))) | {"extra": {"nested": [1]}})
    got = _decoded(spark, [json.dumps(e), reordered])
    cols = ["id", "store_id", "local_time", "product_id", "current_url"]
    assert [getattr(got[0], c) for c in cols] == [getattr(got[1], c) for c in cols]


def test_parse_happens_once_per_record(spark):
    recs = records_df(spark, [(0, 0, json.dumps(event(0)))])
    plan = decode.accepted(recs, ["product_id", "view_date"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan


def test_payload_forms_sum_to_records(spark):
    values = [json.dumps(event(0)), json.dumps(event(1, store_id="85", option="x")), "{bad"]
    recs = records_df(spark, [(0, i, v) for i, v in enumerate(values)])
    forms = decode.payload_forms(recs)
    per_field = forms.groupBy("field").count().collect()
    assert {r["count"] for r in per_field} == {2}
    store = {r.form for r in forms.where(F.col("field") == "store_id").collect()}
    assert store == {"number", "string"}


def test_normalised_hosts_recover_countries(spark):
    values = [json.dumps(event(0, current_url="https://SHOP.EXAMPLE.FR:8443/a")),
              json.dumps(event(1, current_url="https://shop.example.fr./a?x=1"))]
    recs = records_df(spark, [(0, i, v) for i, v in enumerate(values)])
    plain = sorted(r.domain for r in decode.accepted(recs, ["domain"]).collect())
    norm = sorted(r.domain for r in decode.accepted(recs, ["domain"],
                                                     normalize_hosts=True).collect())
    assert plain == ["", "FR:8443"]
    assert norm == ["fr", "fr"]


def test_only_one_whole_object_is_accepted(spark):
    # Deliberately broken payloads, made up for the test.
    good = json.dumps(event(1))
    broken = [good + ' {"x":1}', good + "}", good + "," + good, good.replace('"', "'"), good[:-1], "[" + good + "]"]
    rows = decode.classify(records_df(spark, [(0, i, v) for i, v in enumerate([good, f"  {good}\n", *broken])]), ["product_id"]).collect()
    assert {r["kafka_offset"] for r in rows if r["reason"] is None} == {0, 1}
    typed = records_df(spark, [(0, 0, json.dumps(event(1, product_id={"a": 1}, time_stamp=-5))), (None, None, good, None), (None, None, good, None)])
    found = decode.accepted(typed, ["product_id", "time_stamp"]).collect()
    assert len(found) == 3 and {(r["product_id"], r["time_stamp"]) for r in found if r["kafka_offset"] == 0} == {(None, -5)}


def test_wrongly_typed_fields_are_null_and_strings_stay_as_given(spark):
    # Made-up payloads with fields of the wrong JSON type.
    options = [{"option_label": "colour", "value_label": "red"}]
    found = _decoded(spark, [
        json.dumps(event(0, product_id="[new] {1}", time_stamp="17", option=options)),
        json.dumps(event(1, product_id=["1"], user_agent={"a": 1}, time_stamp="-17", option=json.dumps(options))),
        json.dumps(event(2, time_stamp="17\n", option={"option_label": "colour"})),
        json.dumps(event(3, time_stamp=-17, option=[1]))])
    rows = [found[i] for i in range(4)]
    assert [r.time_stamp for r in rows] == [17, None, None, -17]
    assert rows[0].product_id == "[new] {1}" and rows[1].product_id is None and rows[1].user_agent is None
    assert rows[0].option[0].value_label == "red" and rows[0].option[0].option_id is None
    assert [r.option for r in rows[1:]] == [None] * 3


def test_audit_and_decoder_agree_on_what_an_object_is(spark):
    # A made-up payload that names a field twice.
    twice = json.dumps(event(0))[:-1] + ', "product_id": "2"}'
    recs = records_df(spark, [(0, 0, twice), (0, 1, "{bad")])
    assert {r.kafka_offset for r in decode.payload_forms(recs).collect()} == {0}
    assert {r.kafka_offset for r in decode.decode_events(recs).collect()} == {0}
