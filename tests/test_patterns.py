"""View paths and change points against plain searches over small made-up views."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from viewstar.operators.patterns import best_cuts, frequent_view_paths, view_change_points

UTC = dt.timezone.utc
VIEWS = "device_id string, time_stamp long, kafka_ts timestamp, kafka_partition int, kafka_offset long, product_id string"


def paths_by_hand(rows, least, share):
    sessions, last = {}, {}
    for device, ts, *_, product in sorted((r for r in rows if r[0] is not None), key=lambda r: r[:5]):
        if device not in last or ts - last[device][0] > 1800:
            last[device] = (ts, ts)
        last[device] = (ts, last[device][1])
        steps = sessions.setdefault((device, last[device][1]), [])
        if product is not None and steps[-1:] != [product]:
            steps.append(product)
    found = {}
    for (device, _), steps in sessions.items():
        for k in range(2, len(steps) + 1):
            for path in set(combinations(steps, k)):
                found.setdefault(path, set()).add(device)
    walkers = {device for (device, _), steps in sessions.items() if len(steps) > 1}
    return {p: len(d) for p, d in found.items() if len(d) >= max(least, share * len(walkers))}


@pytest.mark.parametrize("least, share", [(3, 0.01), (2, 0.25)])
def test_paths_match_all_subsequences(spark, least, share):
    made = random.Random(5)
    rows = []
    for i in range(260):
        ts = 1718020000 + made.randrange(8) * 1500
        rows.append((made.choice([*"abcdefghijklmnopqrst", None]), ts, dt.datetime.fromtimestamp(ts + made.randrange(3), UTC), 0, i,
                     made.choice(["p", "q", "r", "s", None])))
    got = frequent_view_paths(spark.createDataFrame(rows, VIEWS), least, share).collect()
    want = paths_by_hand(rows, least, share)
    assert len(got) == len(want) and max(map(len, want)) > 2
    assert {tuple(r.path): r.devices for r in got} == want


def test_no_views_have_no_paths_and_no_changes(spark):
    none = spark.createDataFrame([], VIEWS)
    assert frequent_view_paths(none).count() == view_change_points(none).count() == 0


def cuts_by_hand(series, weights):
    """All places for the last cut, for every beginning of the series."""
    n, best = len(series), [(0.0, 0, ())]
    for end in range(1, n + 1):
        options = []
        for start in range(end):
            s, w = sum(series[start:end]), sum(weights[start:end]) / sum(weights)
            cost, cuts, where = best[start]
            options.append((round(cost - (2 * s * math.log(s / w) if s else 0) + (2 * math.log(n) if start else 0), 8),
                            cuts + (start > 0), where + ((start,) if start else ())))
        best.append(min(options))
    return list(best[-1][2])


def test_cuts_match_a_full_search():
    made, several = np.random.default_rng(3), 0
    for case in range(60):
        n = int(made.integers(2, 50))
        rates = np.repeat(made.choice([0.0, 0.3, 2, 9], 5), -(-n // 5))[:n]
        weights = made.choice([0, 1, 3], n) if case % 2 else np.ones(n, int)
        series = made.poisson(rates) * (weights > 0)
        if not series.any():
            continue
        hours = np.flatnonzero(series)
        found = best_cuts(hours, series[hours], np.r_[0, np.cumsum(weights)])
        assert found == cuts_by_hand(series.tolist(), weights.tolist()), case
        several += len(found) > 1
    assert several > 5


def test_a_lasting_rise_is_found_and_the_rhythm_of_the_day_is_not(spark):
    rows = []
    for hour in range(96):
        at = dt.datetime(2024, 6, 10, tzinfo=UTC) + dt.timedelta(hours=hour)
        busy = 6 if hour % 24 >= 12 else 1
        rows += [("steady", at)] * 4 * busy + [("rising", at)] * (busy if hour < 48 else 5 * busy) + [(None, at)]
    got = view_change_points(spark.createDataFrame(rows, "product_id string, kafka_ts timestamp")
                             ).selectExpr("product_id", "unix_seconds(change_hour) AS at", "daily_before", "daily_after").collect()
    assert [(r.product_id, r.at) for r in got] == [("rising", int(dt.datetime(2024, 6, 12, tzinfo=UTC).timestamp()))]
    assert got[0].daily_after == pytest.approx(5 * got[0].daily_before)
