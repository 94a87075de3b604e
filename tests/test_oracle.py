"""Each warehouse job against its standard SQL statement, run in DuckDB.

The jobs run on Spark; the statements state the same results independently
over DuckDB views of the same Parquet tables.  Both the regular test data
and a small data set full of NULLs, repeated rows and repeated keys are
used.
"""

from __future__ import annotations

import pytest

from accesslens.operators import aggregates as agg
from accesslens.operators import (
    audience,
    automation,
    broken_links,
    cleaning,
    filters,
    navigation,
    profiling,
    running,
    sessions,
    topk,
)
from accesslens.plans import jobs, nightly, reports
from log_tables import assert_rows_equal, duck_rows, warehouse

# (job, statement, whether row order is part of the result)
CASES = {
    "clean_log": (jobs.clean_log, "SELECT * FROM clean_log", False),
    "reload_clean_log": (jobs.reload_clean_log, "SELECT * FROM reloaded_export", False),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, cleaning.REJECTED_ROWS_SQL, False),
    "etl_clean_log": (jobs.etl_clean_log, profiling.CLEANING_REPORT_SQL, False),
    "explore_raw_log": (jobs.explore_raw_log, profiling.DESCRIBE_LOG_SQL, False),
    "column_audit": (jobs.column_audit, profiling.COLUMN_AUDIT_SQL, False),
    "preview_raw_log": (jobs.preview_raw_log, profiling.PREVIEW_RAW_LOG_SQL, False),
    "duplicate_rows_report": (jobs.duplicate_rows_report, profiling.DUPLICATE_ROWS_REPORT_SQL, False),
    "extract_error_requests": (jobs.extract_error_requests, filters.EXTRACT_ERROR_REQUESTS_SQL, False),
    "extract_successful_requests": (
        jobs.extract_successful_requests,
        filters.EXTRACT_SUCCESSFUL_REQUESTS_SQL,
        False,
    ),
    "extract_requests_with_body": (
        jobs.extract_requests_with_body,
        filters.EXTRACT_REQUESTS_WITH_BODY_SQL,
        False,
    ),
    "enrich_requests": (jobs.enrich_requests, filters.ENRICH_REQUESTS_SQL, False),
    "top_urls": (jobs.top_urls, topk.TOP_URLS_SQL, True),
    "top_hosts": (jobs.top_hosts, topk.TOP_HOSTS_SQL, True),
    "top_error_hosts": (jobs.top_error_hosts, topk.TOP_ERROR_HOSTS_SQL, True),
    "top_error_urls": (jobs.top_error_urls, topk.TOP_ERROR_URLS_SQL, True),
    "top_urls_by_avg_bytes": (jobs.top_urls_by_avg_bytes, topk.TOP_URLS_BY_AVG_BYTES_SQL, True),
    "top_urls_by_total_bytes": (jobs.top_urls_by_total_bytes, topk.TOP_URLS_BY_TOTAL_BYTES_SQL, True),
    "top_hosts_by_bytes": (jobs.top_hosts_by_bytes, topk.TOP_HOSTS_BY_BYTES_SQL, True),
    "top_error_rate_hosts": (jobs.top_error_rate_hosts, topk.TOP_ERROR_RATE_HOSTS_SQL, True),
    "top_urls_per_day": (jobs.top_urls_per_day, topk.TOP_URLS_PER_DAY_SQL, False),
    "top_hosts_per_day": (jobs.top_hosts_per_day, topk.TOP_HOSTS_PER_DAY_SQL, False),
    "broken_link_sources": (jobs.broken_link_sources, broken_links.BROKEN_LINK_SOURCES_SQL, False),
    "status_distribution": (jobs.status_distribution, agg.STATUS_DISTRIBUTION_SQL, True),
    "traffic_by_hour": (jobs.traffic_by_hour, agg.TRAFFIC_BY_HOUR_SQL, True),
    "traffic_by_local_hour": (jobs.traffic_by_local_hour, agg.TRAFFIC_BY_LOCAL_HOUR_SQL, False),
    "traffic_by_weekday": (jobs.traffic_by_weekday, agg.TRAFFIC_BY_WEEKDAY_SQL, True),
    "method_distribution": (jobs.method_distribution, agg.METHOD_DISTRIBUTION_SQL, True),
    "bytes_by_resource_type": (jobs.bytes_by_resource_type, agg.BYTES_BY_RESOURCE_TYPE_SQL, True),
    "traffic_summary": (jobs.traffic_summary, agg.TRAFFIC_SUMMARY_SQL, False),
    "bytes_by_hour": (jobs.bytes_by_hour, agg.BYTES_BY_HOUR_SQL, False),
    "hourly_error_rate": (jobs.hourly_error_rate, agg.HOURLY_ERROR_RATE_SQL, False),
    "status_class_by_hour": (jobs.status_class_by_hour, agg.STATUS_CLASS_BY_HOUR_SQL, False),
    "status_class_by_weekday": (jobs.status_class_by_weekday, agg.STATUS_CLASS_BY_WEEKDAY_SQL, False),
    "weekday_hour_traffic": (jobs.weekday_hour_traffic, agg.WEEKDAY_HOUR_TRAFFIC_SQL, False),
    "method_by_status_class": (jobs.method_by_status_class, agg.METHOD_BY_STATUS_CLASS_SQL, False),
    "host_traffic_summary": (jobs.host_traffic_summary, agg.HOST_TRAFFIC_SUMMARY_SQL, False),
    "url_traffic_summary": (jobs.url_traffic_summary, agg.URL_TRAFFIC_SUMMARY_SQL, False),
    "resource_type_summary": (jobs.resource_type_summary, agg.RESOURCE_TYPE_SUMMARY_SQL, False),
    "bytes_by_status": (jobs.bytes_by_status, agg.BYTES_BY_STATUS_SQL, False),
    "daily_traffic": (jobs.daily_traffic, agg.DAILY_TRAFFIC_SQL, False),
    "distinct_clients_and_urls": (
        jobs.distinct_clients_and_urls,
        agg.DISTINCT_CLIENTS_AND_URLS_SQL,
        False,
    ),
    "requests_per_hour_series": (jobs.requests_per_hour_series, agg.REQUESTS_PER_HOUR_SERIES_SQL, True),
    "cleaning_report": (jobs.cleaning_report, profiling.CLEANING_REPORT_SQL, False),
    "row_count": (jobs.row_count, agg.ROW_COUNT_SQL, False),
    "url_status_mix": (jobs.url_status_mix, agg.URL_STATUS_MIX_SQL, False),
    "host_sessions": (jobs.host_sessions, sessions.HOST_SESSIONS_SQL, False),
    "error_burst_hours": (jobs.error_burst_hours, agg.ERROR_BURST_HOURS_SQL, True),
    "status_share": (jobs.status_share, agg.STATUS_SHARE_SQL, True),
    "traffic_by_hour_label": (jobs.traffic_by_hour_label, agg.TRAFFIC_BY_HOUR_LABEL_SQL, True),
    "sql_reports": (jobs.sql_reports, reports.SQL_REPORTS_SQL, False),
    "traffic_reports": (jobs.traffic_reports, reports.TRAFFIC_REPORTS_SQL, False),
    "history_daily_traffic": (jobs.history_daily_traffic, reports.HISTORY_DAILY_TRAFFIC_SQL, False),
    "publish_log_table": (
        jobs.publish_log_table,
        "SELECT host, time, method, url, bytes, datetime, response FROM clean_log",
        False,
    ),
    "incremental_table_load": (
        jobs.incremental_table_load,
        "SELECT host, time, method, url, bytes, datetime, response FROM request_table "
        "UNION ALL SELECT host, time, method, url, bytes, datetime, response FROM clean_log",
        False,
    ),
    "nightly_log_load": (jobs.nightly_log_load, nightly.NIGHTLY_LOG_LOAD_SQL, False),
    "page_flow": (jobs.page_flow, navigation.PAGE_FLOW_SQL, False),
    "arrival_delays": (jobs.arrival_delays, running.ARRIVAL_DELAYS_SQL, False),
    "client_retention": (jobs.client_retention, audience.CLIENT_RETENTION_SQL, False),
    "compare_url_periods": (jobs.compare_url_periods, audience.COMPARE_URL_PERIODS_SQL, False),
    "section_traffic": (jobs.section_traffic, audience.SECTION_TRAFFIC_SQL, False),
    "automated_clients": (jobs.automated_clients, automation.AUTOMATED_CLIENTS_SQL, False),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_standard_sql(spark, name, data):
    job, sql, ordered = CASES[name]
    folder = warehouse(data)
    got = job(spark, folder).collect()
    assert_rows_equal(got, duck_rows(folder, sql), ordered=ordered)
