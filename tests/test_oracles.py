"""Every job with DuckDB SQL stating its result returns the same rows."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_rows, rows_match
from viewstar.plans import jobs
from viewstar.plans import jobs_sql as sql

CASES = [
    (jobs.quarantine_bad_records, sql.QUARANTINED_RECORDS_SQL),
    (jobs.project_event_fields, sql.EVENT_FIELDS_SQL),
    (jobs.tld_lookup_scan, sql.LOOKUP_PAIRS_SQL),
    (jobs.url_host, sql.URL_HOSTS_SQL),
    (jobs.url_tld, sql.HOST_TLDS_SQL),
    (jobs.normalize_host, sql.NORMALIZED_HOSTS_SQL),
    (jobs.local_time_parts, sql.LOCAL_TIME_PARTS_SQL),
    (jobs.distinct_members, sql.DISTINCT_MEMBERS_SQL),
    (jobs.new_members, sql.NEW_MEMBERS_SQL),
    (jobs.country_lookup_join, sql.COUNTRY_MATCHES_SQL),
    (jobs.resolve_key, sql.RESOLVED_PRODUCT_KEYS_SQL),
    (jobs.resolve_composite_key, sql.RESOLVED_DATE_KEYS_SQL),
    (jobs.filter_day_members, sql.WHOLE_DAY_MEMBERS_SQL),
    (jobs.explode_hours, sql.DAY_HOUR_MEMBERS_SQL),
    (jobs.dim_product, sql.NEW_PRODUCTS_SQL),
    (jobs.dim_store, sql.NEW_STORES_SQL),
    (jobs.dim_referrer, sql.NEW_REFERRERS_SQL),
    (jobs.dim_country, sql.NEW_COUNTRIES_SQL),
    (jobs.dim_date, sql.NEW_DATES_SQL),
    (jobs.top_products, sql.TOP_PRODUCTS_SQL),
    (jobs.top_countries, sql.TOP_COUNTRIES_SQL),
    (jobs.top_referrers, sql.TOP_REFERRERS_SQL),
    (jobs.store_views_by_country, sql.STORE_VIEWS_BY_COUNTRY_SQL),
    (jobs.product_hourly_views, sql.PRODUCT_HOURLY_VIEWS_SQL),
    (jobs.product_daily_trend, sql.PRODUCT_DAILY_TREND_SQL),
    (jobs.product_rank_change, sql.PRODUCT_RANK_CHANGE_SQL),
    (jobs.hourly_traffic_profile, sql.HOURLY_TRAFFIC_PROFILE_SQL),
    (jobs.bot_traffic_share, sql.BOT_TRAFFIC_SHARE_SQL),
    (jobs.option_popularity, sql.OPTION_POPULARITY_SQL),
    (jobs.referrer_product_top, sql.REFERRER_PRODUCT_TOP_SQL),
    (jobs.collection_mix_daily, sql.COLLECTION_MIX_DAILY_SQL),
    (jobs.views_rollup_country_store_day, sql.VIEWS_ROLLUP_SQL),
    (jobs.warehouse_top_products, sql.WAREHOUSE_TOP_PRODUCTS_SQL),
    (jobs.warehouse_top_countries, sql.WAREHOUSE_TOP_COUNTRIES_SQL),
    (jobs.warehouse_store_views_by_country, sql.WAREHOUSE_STORE_VIEWS_SQL),
    (jobs.dedupe_redelivered_events, sql.FIRST_ARRIVALS_SQL),
    (jobs.quality_daily_summary, sql.QUALITY_DAILY_SQL),
    (jobs.unknown_tld_report, sql.UNKNOWN_TLDS_SQL),
    (jobs.shared_tld_fanout_audit, sql.SHARED_TLD_FANOUT_SQL),
    (jobs.late_event_report, sql.LATE_EVENTS_SQL),
    (jobs.hourly_daily_reconciliation, sql.HOURLY_DAILY_RECONCILIATION_SQL),
    (jobs.device_sessions, sql.DEVICE_SESSIONS_SQL),
    (jobs.session_summary_daily, sql.SESSION_SUMMARY_SQL),
    (jobs.product_co_views, sql.PRODUCT_CO_VIEWS_SQL),
    (jobs.hourly_view_anomalies, sql.HOURLY_VIEW_ANOMALIES_SQL),
    (jobs.rejects_by_cause, sql.REJECTS_BY_CAUSE_SQL),
    (jobs.warehouse_country_day_views, sql.WAREHOUSE_COUNTRY_DAY_VIEWS_SQL),
    (jobs.stream_hourly_product_views, sql.STREAM_HOURLY_VIEWS_SQL),
    (jobs.live_top_products, sql.LIVE_TOP_PRODUCTS_SQL),
    (jobs.trending_products_windows, sql.TRENDING_WINDOWS_SQL),
    (jobs.backfill_warehouse, sql.BACKFILL_DAILY_SQL),
    (jobs.land_decoded_events, sql.LANDED_EVENTS_SQL),
    (jobs.archive_raw_records, sql.RAW_ARCHIVE_SQL),
    (jobs.daily_product_views_upsert, sql.DAILY_PRODUCT_VIEWS_SQL),
    (jobs.surrogate_keys, sql.SURROGATE_KEYS_SQL),
    (jobs.repair_date_dimension, sql.MISSING_DAY_HOURS_SQL),
    (jobs.dedupe_dimension_members, sql.DUPLICATE_MEMBERS_SQL),
    (jobs.read_warehouse_table, sql.STORED_PRODUCTS_SQL),
    (jobs.append_warehouse_table, sql.APPENDED_PRODUCTS_SQL),
    (jobs.fact_country_store, sql.FACT_COUNTRY_STORE_SQL),
    (jobs.fact_daily, sql.FACT_DAILY_SQL),
    (jobs.payload_form_audit, sql.PAYLOAD_FORMS_SQL),
    (jobs.decode_events, sql.DECODED_EVENTS_WITH_OPTIONS_SQL),
    (jobs.warehouse_integrity_check, sql.WAREHOUSE_INTEGRITY_SQL),
    (jobs.classify_user_agents, sql.AGENT_FAMILIES_SQL),
    (jobs.dim_user_agent, sql.NEW_AGENT_PAIRS_SQL),
    (jobs.browser_os_hourly_views, sql.BROWSER_OS_HOURLY_SQL),
    (jobs.stream_to_warehouse, sql.STREAMED_EVENTS_SQL),
    (jobs.read_view_records, sql.DISTINCT_RECORDS_SQL),
    (jobs.fact_hourly, sql.FACT_HOURLY_SQL),
    (jobs.load_batch, sql.LOAD_COUNTS_SQL),
    (jobs.compact_fact_partitions, sql.COMPACTED_FACT_COUNTS_SQL),
    (jobs.reprocess_loaded_facts, sql.REPROCESSED_VIEWS_SQL),
    (jobs.erase_shopper_records, sql.ERASED_RECORDS_SQL),
    (jobs.top_products_period, sql.PERIOD_TOP_PRODUCTS_SQL),
    (jobs.recommendation_follow_up_views, sql.RECOMMENDATION_FOLLOW_UPS_SQL),
    (jobs.landed_offset_ranges, sql.LANDED_OFFSET_RANGES_SQL),
    (jobs.campaign_views_daily, sql.CAMPAIGN_VIEWS_SQL),
    (jobs.country_store_share_change, sql.STORE_SHARE_CHANGE_SQL),
    (jobs.device_retention_cohorts, sql.RETENTION_COHORTS_SQL),
    (jobs.referrer_session_value, sql.REFERRER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, expected_sql):
    got = job(spark, sf001).collect()
    want = duckdb_rows(sf001, expected_sql)
    ok, why = rows_match(got, want)
    assert ok, why


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, expected_sql):
    """The same on tables with NULLs, repeated rows and repeated keys."""
    got = job(spark, odd_dir).collect()
    want = duckdb_rows(odd_dir, expected_sql)
    ok, why = rows_match(got, want)
    assert ok, why
