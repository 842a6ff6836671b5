"""Referrer credit against a direct solution of the chain for every host left out."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest

from tests.helpers import event, records_df
from viewstar.operators import attribution, decode


def _reach(steps: Counter, without: str | None = None) -> float:
    """The chance to reach the goal from the start by solving the linear equations."""
    states = sorted({s for s, _ in steps})
    a, b = np.eye(len(states)), np.zeros(len(states))
    for i, s in enumerate(states):
        total = sum(n for (source, _), n in steps.items() if source == s)
        for (source, target), n in steps.items():
            if source != s or target in (without, "lost"):
                continue
            if target == "goal":
                b[i] += n / total
            else:
                a[i, states.index(target)] -= n / total
    return float(np.linalg.solve(a, b)[states.index("start")])


def _steps(journeys) -> Counter:
    return Counter(pair for j in journeys for pair in zip(["start", *j], j))


def test_removal_effects_equal_the_direct_solution():
    rng = np.random.default_rng(3)
    journeys = [[f"host {h}" for h in rng.integers(0, 9, rng.integers(1, 12))] + [("goal", "lost")[int(rng.random() < 0.7)]]
                for _ in range(200)]
    steps = _steps(journeys)
    source, target, n = (np.array(c) for c in zip(*((s, t, n) for (s, t), n in steps.items())))
    found = {}
    for part in range(4):
        found |= dict(zip(*attribution.solve_chain(source, target, n, part, 4)))
    whole = _reach(steps)
    assert found == pytest.approx({f"host {h}": 1 - _reach(steps, f"host {h}") / whole for h in range(9)}, abs=1e-10)


def test_credit_from_records(spark):
    # Made-up visits: per device, the host that led to each session and whether it reached the goal.
    visits = {"a": [("x.example", 0), ("y.example", 1), ("x.example", 0)], "b": [("y.example", 0), (None, 0)],
              "c": [(None, 1), ("x.example", 1)], "d": [("z.example", 0)]}
    rows, journeys = [], []
    for device, sessions in visits.items():
        journeys.append([])
        for k, (host, success) in enumerate(sessions):
            for step in range(2):
                rows.append(json.dumps(event(len(rows), device_id=device, time_stamp=1718000000 + 9000 * k + step,
                                             referrer_url=f"https://{host}/" if host and not step else "",
                                             collection="select_product_option" if success and step else "view_product_detail")))
            journeys[-1].append(f"host {host}" if host else "no host")
            if success:
                journeys[-1].append("goal")
                journeys.append([])
        if journeys[-1]:
            journeys[-1].append("lost")
    events = decode.accepted(records_df(spark, [(0, i, v) for i, v in enumerate(rows)]),
                             ["device_id", "time_stamp", "kafka_ts", "referrer_host", "collection"])
    found = {r["entry_host"]: r for r in attribution.referrer_goal_credit(events, "select_product_option").collect()}
    steps = _steps([j for j in journeys if j])
    whole = _reach(steps)
    assert {h: r["sessions"] for h, r in found.items()} == {"x.example": 3, "y.example": 2, None: 2, "z.example": 1}
    for host, row in found.items():
        assert row["removal_effect"] == pytest.approx(1 - _reach(steps, f"host {host}" if host else "no host") / whole)
    assert sum(r["credit"] for r in found.values()) == pytest.approx(3)
    none = attribution.referrer_goal_credit(events, "no such collection").collect()
    assert len(none) == 4 and all(r["removal_effect"] == r["credit"] == 0 for r in none)
    assert attribution.referrer_goal_credit(events.limit(0), "select_product_option").count() == 0
