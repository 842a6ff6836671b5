"""Sessions kept by a stream equal those of one batch, whatever the order of arrival."""

from __future__ import annotations

import json
import tempfile

from tests.helpers import event, records_df
from viewstar.operators import analytics, decode
from viewstar.sources.records import stream_landed_records
from viewstar.streaming import live_sessions

MIDNIGHT = 1717977600


def _rows(df):
    return sorted(tuple(r)[:4] for r in df.collect())


def test_late_views_extend_and_join_sessions(spark):
    # Made-up views around midnight: the middle ones, which join the others, arrive last.
    seconds = [[-7200, 3000, 3000, 9000], [-1500, 1500, 43000], [0, -5400, 7300]]
    folder, out, number = tempfile.mkdtemp(prefix="views-"), tempfile.mkdtemp(prefix="live-"), 0
    everything = None
    for k, part in enumerate(seconds):
        rows = []
        for at in part:
            for device in ("a", "b")[:1 + (at % 3000 == 0)]:
                rows.append((0, number, json.dumps(event(number, device_id=device, time_stamp=MIDNIGHT + at))))
                number += 1
        records = records_df(spark, rows + [(1, k, "{bad")])
        everything = records if everything is None else everything.unionByName(records)
        # The first record lands again with every later file.
        landed = records if k == 0 else records.unionByName(everything.where("kafka_partition = 0 AND kafka_offset = 0"))
        landed.coalesce(1).write.parquet(f"{folder}/part-{k}")
        # A restart for each file: the stream goes on from its checkpoint.
        stream = stream_landed_records(spark, folder + "/*", max_files_per_trigger=1)
        live_sessions.start_live_sessions(stream, f"{out}/s", f"{out}/c", available_now=True).awaitTermination()
        want = analytics.device_sessions(decode.accepted(everything, ["device_id", "time_stamp"]))
        assert _rows(live_sessions.live_sessions(spark, f"{out}/s")) == _rows(want)
    assert {r["is_open"] for r in live_sessions.live_sessions(spark, f"{out}/s").collect()} == {True, False}


def test_no_batches_no_sessions(spark):
    assert live_sessions.live_sessions(spark, tempfile.mkdtemp(prefix="none-") + "/s").count() == 0
