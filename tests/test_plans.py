"""Physical plans: what the jobs ask Spark to do, checked on the real tables.

The jobs must stay in the JVM (no Python evaluation), read only the columns
they use with the cleaning filters pushed into the Parquet scan, rank with a
distributed top-k, and never gather a whole group or table into one task.
"""

from __future__ import annotations

import pytest

from accesslens.plans import jobs
from log_tables import warehouse

BATCH_JOBS = [
    "clean_log", "reload_clean_log", "explore_raw_log", "column_audit", "preview_raw_log",
    "duplicate_rows_report", "extract_error_requests", "extract_successful_requests",
    "extract_requests_with_body", "enrich_requests", "top_urls", "top_hosts", "top_error_hosts",
    "top_error_urls", "top_urls_by_avg_bytes", "top_urls_by_total_bytes", "top_hosts_by_bytes",
    "top_error_rate_hosts", "top_urls_per_day", "top_hosts_per_day", "approx_top_urls",
    "status_distribution", "traffic_by_hour", "traffic_by_local_hour", "traffic_by_weekday",
    "method_distribution", "bytes_by_resource_type", "traffic_summary", "bytes_by_hour",
    "hourly_error_rate", "status_class_by_hour", "status_class_by_weekday", "weekday_hour_traffic",
    "method_by_status_class", "host_traffic_summary", "url_traffic_summary",
    "resource_type_summary", "bytes_by_status", "daily_traffic", "distinct_clients_and_urls",
    "approx_distinct_clients_and_urls", "status_share", "traffic_by_hour_label", "sql_reports",
    "query_log", "traffic_reports", "history_daily_traffic", "row_count", "cleaning_report",
    "requests_per_hour_series", "url_status_mix", "host_sessions", "error_burst_hours",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return warehouse("sf0.01")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, sf):
    text = plan(jobs.top_urls(spark, sf))
    assert "ReadSchema: struct<host:string,url:string,response:string>" in text
    assert "PushedFilters: [IsNotNull(host), IsNotNull(url), IsNotNull(response)]" in text


@pytest.mark.parametrize(
    "name", ["top_urls", "top_hosts", "top_error_hosts", "top_urls_by_avg_bytes", "preview_raw_log"]
)
def test_rankings_use_distributed_top_k(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert "TakeOrderedAndProject" in text
    assert "Sort [" not in text


@pytest.mark.parametrize("name", ["top_urls_per_day", "top_hosts_per_day"])
def test_per_day_rankings_limit_before_the_shuffle(spark, sf, name):
    df = getattr(jobs, name)(spark, sf)
    df.collect()
    text = plan(df)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_summary_is_one_aggregate_over_one_scan(spark, sf):
    text = plan(jobs.traffic_summary(spark, sf))
    assert text.count("FileScan parquet") == 1
    assert text.count("HashAggregate") == 2


def test_status_share_scans_once(spark, sf):
    text = plan(jobs.status_share(spark, sf))
    assert text.count("FileScan parquet") == 1


def test_groupings_aggregate_partially_before_shuffling(spark, sf):
    for name in ("top_urls", "host_traffic_summary", "daily_traffic", "method_distribution"):
        text = plan(getattr(jobs, name)(spark, sf))
        assert "partial_count" in text, name


def test_sessions_order_buckets_not_requests(spark, sf):
    text = plan(jobs.host_sessions(spark, sf))
    window_input = text[text.index("Window"):]
    # The per-host ordering sits above the (host, bucket) aggregate.
    assert "HashAggregate(keys=[host" in window_input
    assert text.count("Exchange hashpartitioning") == 2


def test_cleaning_report_is_one_scan(spark, sf):
    text = plan(jobs.cleaning_report(spark, sf))
    assert text.count("FileScan parquet") == 1
