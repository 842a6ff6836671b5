"""Physical plans: no Python per row, no pair products, pruned scans."""

from __future__ import annotations

import pytest

from viewstar.plans import jobs

JOBS = [jobs.top_products, jobs.top_countries, jobs.store_views_by_country,
        jobs.product_hourly_views, jobs.browser_os_hourly_views, jobs.quarantine_bad_records,
        jobs.project_event_fields, jobs.product_daily_trend, jobs.hourly_view_anomalies,
        jobs.device_sessions, jobs.product_co_views, jobs.quality_daily_summary,
        jobs.views_rollup_country_store_day, jobs.warehouse_top_products,
        jobs.warehouse_integrity_check, jobs.approx_top_products, jobs.approx_view_quantiles]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_pair_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_record_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.top_products(spark, sf0001))
    scans = [line for line in plan.splitlines() if "view_records" in line]
    assert scans and all("msg_key" not in s and "topic" not in s for s in scans)
    assert all("kafka_ts" not in s for s in scans)


def test_day_filter_is_applied_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_products(spark, sf0001))
    head, _, tail = plan.partition("Exchange hashpartitioning(kafka_partition")
    assert "2024-06-10" in tail or "19884" in tail  # the day, as text or as a day number
