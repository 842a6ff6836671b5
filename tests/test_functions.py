"""Column expressions: URL hosts and domains, local time, agents, ids."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from viewstar.functions.agents import browser_family, is_automated, os_family
from viewstar.functions.keys import natural_key, surrogate_id
from viewstar.functions.local_time import local_time_parts
from viewstar.functions.urls import normalize_host, url_host, url_tld

URLS = [
    ("https://www.shop.co.uk/a", "www.shop.co.uk", "uk"),
    ("https://shop.de:8443/a", "shop.de:8443", "de:8443"),
    ("https://shop.de?x=1.5", "shop.de?x=1.5", "5"),
    ("https://SHOP.DE/", "SHOP.DE", "DE"),
    ("https://shop.de/a b", "shop.de", "de"),
    ("https://shop.de./", "shop.de.", ""),
    ("shop.de/a/b.html", "b.html", "html"),
    ("file:///a", "", ""),
    ("direct", None, None),
    ("", None, None),
    (None, None, None),
]


def test_url_host_and_tld(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URLS], "url string")
    got = df.select("url", url_host("url").alias("h"), url_tld(url_host("url")).alias("t")).collect()
    assert [(r.url, r.h, r.t) for r in got] == URLS


def test_normalize_host_cases_and_idempotence(spark):
    cases = {"SHOP.DE": "shop.de", "shop.de:8443": "shop.de", "shop.de?x=1.5": "shop.de",
             "a:80.": "a", "a.:80:81..": "a", "a.b?x\ny": "a.b", "shop.de.": "shop.de", "www.shop.co.uk": "www.shop.co.uk", "": ""}
    df = spark.createDataFrame([(h,) for h in cases], "h string")
    once = df.select("h", normalize_host("h").alias("n"))
    twice = once.select("h", "n", normalize_host("n").alias("nn"), url_tld(F.col("n")).alias("t"))
    for r in twice.collect():
        assert r.n == cases[r.h]
        assert r.nn == r.n
    assert {r.t for r in twice.collect()} >= {"de", "uk"}


LOCAL_TIMES = [
    ("2024-06-10 13:05:09", True, 2024, 6, 10, 13),
    ("2024-02-29 00:00:00", True, 2024, 2, 29, 0),
    ("2024-02-30 01:00:00", False, None, None, None, None),
    ("2024-13-01 01:00:00", False, None, None, None, None),
    ("2024-05-28 24:00:00", False, None, None, None, None),
    ("2024-05-28", False, None, None, None, None),
    ("2024-05-28T10:00:00", False, None, None, None, None),
    (" 2024-05-28 10:00:00 ", False, None, None, None, None),
    ("2024-05-28 10:00:00.123", False, None, None, None, None),
    ("junk", False, None, None, None, None),
]


def test_local_time_parts(spark):
    df = spark.createDataFrame([(t[0],) for t in LOCAL_TIMES], "lt string")
    got = df.select("lt", *local_time_parts("lt")).collect()
    assert [tuple(r) for r in got] == LOCAL_TIMES


def test_local_time_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        df = spark.createDataFrame([("2024-03-31 02:30:00",)], "lt string")
        row = df.select(*local_time_parts("lt")).first()
        assert (row.valid, row.hour) == (True, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


AGENTS = [
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_4 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like "
     "Gecko) Version/17.4 Mobile/15E148 Safari/604.1", "Mobile Safari", "iOS"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/125.0.0.0 Safari/537.36", "Chrome", "Windows"),
    ("Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/125.0.0.0 Mobile Safari/537.36", "Chrome Mobile", "Android"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:126.0) Gecko/20100101 Firefox/126.0", "Firefox", "Linux"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) "
     "Version/17.4 Safari/605.1.15", "Safari", "Mac OS X"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/125.0.0.0 Safari/537.36 Edg/125.0.0.0", "Edge", "Windows"),
    ("Mozilla/5.0 (Linux; Android 14; SM-S911B) AppleWebKit/537.36 (KHTML, like Gecko) "
     "SamsungBrowser/25.0 Chrome/121.0.0.0 Mobile Safari/537.36", "Samsung Internet", "Android"),
    ("Mozilla/5.0 (compatible; Googlebot/2.1; +http://www.google.com/bot.html)", "Googlebot",
     "Other"),
    ("Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/125.0.0.0 Safari/537.36", "Chrome", "Chrome OS"),
    ("Mozilla/5.0 (iPad; CPU OS 17_5 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) "
     "CriOS/125.0.6422.80 Mobile/15E148 Safari/604.1", "Chrome Mobile iOS", "iOS"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_5 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like "
     "Gecko) Mobile/15E148 [FBAN/FBIOS;FBAV/466.0.0.40.108]", "Facebook", "iOS"),
    ("Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Version/4.0 Chrome/125.0.0.0 Mobile Safari/537.36 Instagram 333.0.0.42.91", "Instagram",
     "Android"),
    ("Mozilla/5.0 (Linux; Android 10; K) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/125.0.0.0 Mobile Safari/537.36 OPR/82.0.0.0", "Opera Mobile", "Android"),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows"),
    ("curl/8.4.0", "curl", "Other"),
    ("python-requests/2.31.0", "Python Requests", "Other"),
    ("", "Other", "Other"),
    (None, "Other", "Other"),
]


def test_agent_families(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AGENTS], "ua string")
    got = df.select(browser_family("ua").alias("b"), os_family("ua").alias("o")).collect()
    assert [(r.b, r.o) for r in got] == [(b, o) for _, b, o in AGENTS]


def test_long_agent_is_classified(spark):
    # A made-up agent several kilobytes long.
    ua = "Mozilla/5.0 (Linux; Android 12; " + "; ".join(f"ext{i}/{i}.0" for i in range(400)) + ")"
    row = spark.createDataFrame([(ua,)], "ua string").select(
        browser_family("ua").alias("b"), os_family("ua").alias("o")).first()
    assert (row.b, row.o) == ("Other", "Android")


def test_automation_markers(spark):
    df = spark.createDataFrame([("Seeklybot/1.0",), ("CURL/8",), ("Mozilla/5.0",), (None,), ("",)],
                               "ua string")
    assert [r.a for r in df.select(is_automated("ua").alias("a")).collect()] == \
        [True, True, False, False, False]


def test_surrogate_ids_are_stable_and_match_duckdb(spark):
    df = spark.createDataFrame([("123",), ("abc",), ("",), (None,)], "k string")
    got = [r.id for r in df.select(surrogate_id("product", F.col("k")).alias("id")).collect()]
    con = duckdb.connect()
    want = [con.execute("SELECT ('0x' || substr(md5(? ), 1, 15))::BIGINT",
                        ["product\x1f" + k]).fetchone()[0] if k is not None else None
            for k in ["123", "abc", "", None]]
    assert got == want
    assert all(i is None or 0 <= i < 2 ** 60 for i in got)


@pytest.mark.parametrize("parts", [("a", None), (None, "a")])
def test_composite_key_with_null_part_is_null(spark, parts):
    df = spark.createDataFrame([parts], "x string, y string")
    assert df.select(natural_key("x", "y").alias("k")).first().k is None
