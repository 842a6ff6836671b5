"""URL parameters, offset ranges and pseudonyms on small made-up rows."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F
from viewstar.operators.pseudonyms import with_pseudonyms
from viewstar.functions.urls import url_parameter
from viewstar.plans import jobs


def test_url_parameter_takes_the_first_exact_name(spark):
    cases = {"https://a.example/?x=1&itm=a%20b&itm=c": "a%20b", "https://a.example/?itm": "", "https://a.example/?itm=": "",
             "https://a.example/?itm=a=b?c#itm=d": "a=b?c", "https://a.example/#?itm=a": None, "https://a.example/?Itm=a": None,
             "https://a.example/itm=a": None, "https://a.example/?itms=a&itm=b": "b", "": None}
    df = spark.createDataFrame([(u,) for u in [*cases, None]], "url string")
    got = {r.url: r.v for r in df.select("url", url_parameter("url", "itm").alias("v")).collect()}
    assert got == {**cases, None: None}


def test_pseudonyms_are_keyed_hashes_and_hide_the_secret(spark):
    df = spark.createDataFrame([("dev-1",), ("dev-2",), ("",), (None,)], "device string")
    out = with_pseudonyms(df, "made-up secret", {"device": "key"})
    want = [hmac.new(b"made-up secret", f"device:{d}".encode(), hashlib.sha256).hexdigest() for d in ("dev-1", "dev-2")]
    assert {r.key for r in out.collect()} == {*want, None}
    assert out.columns == ["key"]
    assert "made-up secret" not in out._jdf.queryExecution().toString()


def test_export_is_repeatable_and_adds_nothing_twice(spark, sf0001, tmp_path):
    first = jobs.pseudonymous_event_export(spark, sf0001, "made-up secret", f"{tmp_path}/a")
    rows = set(map(tuple, first.collect()))
    again = jobs.pseudonymous_event_export(spark, sf0001, "made-up secret", f"{tmp_path}/a").collect()
    assert len(again) == len(rows) and set(map(tuple, again)) == rows
    other = jobs.pseudonymous_event_export(spark, sf0001, table=f"{tmp_path}/b")
    assert not {r.device_key for r in other.collect()} & {r.device_key for r in first.collect()} - {None}


def test_reports_narrow_to_one_country_product_or_day(spark, sf0001):
    every = jobs.store_views_by_country(spark, sf0001).collect()
    country = every[0].country_name
    assert ({tuple(r) for r in jobs.store_views_by_country(spark, sf0001, country=country).collect()}
            == {tuple(r) for r in every if r.country_name == country})
    hourly = jobs.product_hourly_views(spark, sf0001).collect()
    product = hourly[0].product_id
    assert ({tuple(r) for r in jobs.product_hourly_views(spark, sf0001, product_id=product).collect()}
            == {tuple(r) for r in hourly if r.product_id == product})
    families = jobs.browser_os_hourly_views(spark, sf0001)
    day = families.first().view_date
    assert (jobs.browser_os_hourly_views(spark, sf0001, day=str(day)).count()
            == families.where(F.col("view_date") == day).count())
