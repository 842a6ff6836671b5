"""Graph, session, pair and sketch jobs against brute-force computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewstar.operators.components import connected_components
from viewstar.operators import analytics
from viewstar.plans import jobs


def _union_find_components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = defaultdict(list)
    for v, a in edges:
        by_attr[a].append(v)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_identity_graph_matches_union_find(spark):
    rnd = random.Random(7)
    # Made-up devices sharing invented addresses; includes a long chain.
    rows = []
    for i in range(60):
        rows.append((f"d{i:02d}", f"10.0.0.{rnd.randrange(40)}", ""))
    for i in range(10):
        rows.append((f"c{i}", "", f"m{i}@mail.example"))
        rows.append((f"c{i + 1}", "", f"m{i}@mail.example"))
    rows.append(("lonely", "", ""))
    rows.append((None, "10.0.0.1", ""))
    ev = spark.createDataFrame(rows, "device_id string, ip string, email_address string")
    got = {r.device_id: (r.component_id, r.component_size)
           for r in analytics.device_identity_graph(ev).collect()}
    edges = [(d, "ip:" + ip) for d, ip, _ in rows if d and ip] + \
            [(d, "em:" + m) for d, _, m in rows if d and m]
    vertices = {d for d, _, _ in rows if d}
    assert got == _union_find_components(edges, vertices)


def test_identity_graph_on_tables_matches_union_find(spark, sf001):
    ev = jobs.accepted(spark, sf001, ["device_id", "ip", "email_address"]).collect()
    got = {r.device_id: (r.component_id, r.component_size)
           for r in jobs.device_identity_graph(spark, sf001).collect()}
    edges = [(r.device_id, "ip:" + r.ip) for r in ev if r.device_id and r.ip] + \
            [(r.device_id, "em:" + r.email_address) for r in ev
             if r.device_id and r.email_address]
    assert got == _union_find_components(edges, {r.device_id for r in ev if r.device_id})


def _numpy_pagerank(edges, d=0.85, tol=1e-10):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    while True:
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - d) / n + d * (m @ share + r[out == 0].sum() / n)
        change = np.abs(new - r).sum()
        r = new
        if change < tol:
            return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(3)
    # Made-up host graph with self-edges and dangling hosts.
    edges = [(f"h{rnd.randrange(12)}", f"h{rnd.randrange(15)}", rnd.randrange(1, 5))
             for _ in range(50)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.rank_score for r in analytics.pagerank(df).collect()}
    want = _numpy_pagerank(edges)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_host_rank_on_tables(spark, sf0001):
    got = {r.host: r.rank_score for r in jobs.host_referral_rank(spark, sf0001).collect()}
    ev = jobs.accepted(spark, sf0001, ["referrer_host", "current_host"]).collect()
    counts = Counter((r.referrer_host, r.current_host) for r in ev
                     if r.referrer_host is not None and r.current_host is not None)
    want = _numpy_pagerank([(s, t, w) for (s, t), w in counts.items()])
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want) and got.keys() == want.keys()


def _brute_sessions(rows, gap=1800):
    by_dev = defaultdict(list)
    for d, ts in rows:
        if d is not None and ts is not None:
            by_dev[d].append(ts)
    out = set()
    for d, tss in by_dev.items():
        tss.sort()
        start = prev = tss[0]
        n = 1
        for ts in tss[1:]:
            if ts - prev > gap:
                out.add((d, start, prev, n))
                start, n = ts, 0
            n += 1
            prev = ts
        out.add((d, start, prev, n))
    return out


def test_sessions_across_hour_buckets_and_ties(spark):
    rnd = random.Random(11)
    base = 1718020800
    rows = []
    for d in range(6):
        t = base + rnd.randrange(3600)
        for _ in range(80):
            t += rnd.choice([0, 0, 60, 600, 1799, 1800, 1801, 3000, 7200])
            rows.append((f"dev{d}", t))
    rows += [("dev0", base), ("dev0", base), (None, base), ("devx", None)]
    df = spark.createDataFrame(rows, "device_id string, time_stamp long")
    got = {(r.device_id, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp())
            if r.session_start.tzinfo is None else int(r.session_start.timestamp()),
            int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp())
            if r.session_end.tzinfo is None else int(r.session_end.timestamp()), r.views)
           for r in analytics.device_sessions(df).collect()}
    assert got == _brute_sessions(rows)


def test_chunked_pairs_equal_plain_pairs(spark):
    rnd = random.Random(5)
    # One heavy made-up basket and many small ones.
    rows = [("big", "d", f"p{i}") for i in range(60)]
    rows += [(f"b{i}", "d", f"p{rnd.randrange(70)}") for i in range(400)]
    items = spark.createDataFrame(rows, "device_id string, view_date string, product_id string") \
        .distinct()
    small = analytics.basket_pairs(items, ["device_id", "view_date"], chunk=7)
    plain = analytics.basket_pairs(items, ["device_id", "view_date"], chunk=10 ** 6)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, plain.collect()))


def test_approx_distinct_devices_accuracy(spark, sf001):
    ev = jobs.accepted(spark, sf001, ["store_id", "view_date", "device_id"])
    exact = {(r.store_id, r.view_date): r.n for r in
             ev.where(F.col("store_id").isNotNull()).groupBy("store_id", "view_date")
             .agg(F.count_distinct("device_id").alias("n")).collect()}
    got = {(r.store_id, r.view_date): r.devices
           for r in jobs.approx_distinct_devices(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 10:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.1 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_top_products_bounds(spark, folder):
    from tests.conftest import data_root
    import os
    sf = os.path.join(data_root(), folder)
    ev = jobs.accepted(spark, sf, ["product_id"]).where(F.col("product_id").isNotNull())
    n = ev.count()
    exact = {r.product_id: r["count"] for r in ev.groupBy("product_id").count().collect()}
    got = {r.product_id: r.views for r in jobs.approx_top_products(spark, sf).collect()}
    for p, v in exact.items():
        if v >= 0.01 * n:
            assert p in got
        if v < 0.005 * n:
            assert p not in got
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_approx_quantiles_ranks(spark, sf001):
    ev = jobs.accepted(spark, sf001, ["view_date", "device_id"])
    per = defaultdict(list)
    for r in (ev.where(F.col("device_id").isNotNull()).groupBy("view_date", "device_id")
              .count().collect()):
        per[r.view_date].append(r["count"])
    for r in jobs.approx_view_quantiles(spark, sf001).collect():
        values = sorted(per[r.view_date])
        size = len(values)
        assert r.devices == size
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert got in values
            lo = values.index(got)
            hi = size - 1 - values[::-1].index(got)
            target = q * size
            assert lo - 0.01 * size - 1 <= target <= hi + 0.01 * size + 1


def test_dense_index_numbers_values_without_gaps(spark):
    from viewstar.operators.common import dense_index
    df = spark.createDataFrame([(f"v{i % 37}",) for i in range(500)] + [(None,)], "v string") \
        .repartition(5)
    got = dense_index(df, "v", "ix").collect()
    assert sorted(r.ix for r in got) == list(range(37))
    assert len({r.v for r in got}) == 37


def test_components_of_a_long_chain(spark):
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(links.limit(1))).collect()
    assert len(found) == 1001 and {r["component"] for r in found} == {0}


def test_top_of_days_reads_only_the_head_of_long_lists(spark, tmp_path):
    from viewstar.plans import ranking

    rng = random.Random(3)
    days = [f"2024-06-{d:02d}" for d in range(1, 6)]
    head = [(d, f"p{p}", 1000 + 10 * p + rng.randint(0, 9)) for d in days for p in range(12)]
    tail = [(d, f"t{rng.randint(0, 9)}-{n}", rng.randint(1, 7)) for d in days for n in range(2000)]
    rows = head + tail + [(days[0], "q", 10**7), ("2024-06-09", "late", 10**9), (days[2], "", 1050)]
    rows = [r for r in rows if not (r[1] == "p3" and r[0] == days[4])] + [(days[4], "p3", 2)]
    counts = spark.createDataFrame(rows, "view_date string, product_id string, views long").withColumn("view_date", F.to_date("view_date"))
    ranking.file_daily_counts(counts, f"{tmp_path}/t")
    for first, last, k in ((days[0], days[4], 10), (days[1], days[1], 3), (days[0], days[4], 5000), ("2020-01-01", "2020-01-02", 5)):
        total = Counter()
        for d, p, n in rows:
            if first <= d <= last:
                total[p] += n
        want = sorted(total.items(), key=lambda r: (-r[1], r[0]))[:k]
        top, lowest = ranking.top_of_days(spark, f"{tmp_path}/t", first, last, k)
        assert [(r["rank"], r["product_id"], r["views"]) for r in top.orderBy("rank").collect()] == [(i, *r) for i, r in enumerate(want, 1)]
        assert lowest > 3 or k == 5000 or not want


def test_follow_ups_match_all_pairs(spark):
    from viewstar.operators.audience import recommendation_follow_ups

    rng, shown = random.Random(4), "product_detail_recommendation_visible"
    rows = [(rng.choice("abc"), rng.randint(-9000, 40_000), rng.choice([shown, "view", None]), rng.choice(["p", "q", "r", None, ""]),
             rng.choice([None, "http://x/?itm_source=recommendation", "http://x/?itm_source=search"])) for _ in range(600)]
    rows += [("a", t, shown, "p", None) for t in (2**63 - 1, -2**63, 2**63 - 3)] + [(None, 5, shown, "p", None), ("a", None, shown, "p", None)]
    count = {}
    usable = [r for r in rows if r[0] is not None and r[1] is not None]
    for device, ts, kind, product, _ in usable:
        if kind == shown:
            entry = count.setdefault(product, [0, 0, set()])
            after = {i for i, v in enumerate(usable) if v[0] == device and 1 <= v[1] - ts <= 1800 and abs(ts) < 2**62 and v[3] is not None and v[3] != product}
            entry[0] += 1
            entry[1] += bool(after)
            entry[2] |= after
    want = {p: (n, f, len(v), sum("recommendation" in (usable[i][4] or "") for i in v)) for p, (n, f, v) in count.items()}
    df = spark.createDataFrame(rows, "device_id string, time_stamp long, collection string, product_id string, current_url string")
    found = {r[0]: tuple(r)[1:5] for r in recommendation_follow_ups(df).collect()}
    assert found == want


def test_path_templates_match_a_walk_over_all_paths(spark):
    import re

    from viewstar.operators.templates import path_templates

    rng = random.Random(6)
    paths = ["".join(rng.choice(["ring", "gem", f"sku{rng.randint(0, 9)}", "*", ""]) + rng.choice("/-_.") for _ in range(rng.randint(0, 4)))
             + rng.choice(["html", f"{rng.randint(0, 30)}", ""]) for _ in range(300)]
    urls = [f"https://shop.example/{p}{rng.choice(['', '?a=/b', '#x'])}" for p in paths] + [None, "direct", "http://shop.example", "a/b/c/" + "x-" * 400]
    known = Counter(re.split("[?#]", u)[0].split("/", 3)[3] if u and re.split("[?#]", u)[0].count("/") > 2 else None for u in urls)
    parts = {p: re.split(r"([/_.\-])", p) for p in known if p is not None}
    template = {p: "" for p in parts}
    for at in range(0, max(map(len, parts.values())), 2):
        ways = defaultdict(set)
        for p, words in parts.items():
            if at < len(words):
                ways[template[p]].add(words[at])
        for p, words in parts.items():
            if at < len(words):
                template[p] += ("*" if len(ways[template[p]]) > 4 else words[at]) + "".join(words[at + 1:at + 2])
    want = {None: [0, known[None]]}
    for p, t in template.items():
        entry = want.setdefault(t, [0, 0])
        entry[0] += 1
        entry[1] += known[p]
    found = path_templates(spark.createDataFrame([(u,) for u in urls], "current_url string").repartition(3), 4)
    assert {r["template"]: [r["paths"], r["views"]] for r in found.collect()} == want
