"""Jobs over a log warehouse folder.

A warehouse folder holds the three forms of the request log as Parquet
tables: ``access_log`` (the raw log, all text, as a CSV reader returns it),
``archive_requests`` (an earlier cleaned log, as the partitioned request
table returns it) and ``cleaned_export`` (a clean CSV export read back as
text).  Each job here takes ``(spark, warehouse)`` and returns the result of
one report or pipeline on those tables, always over whole tables.  Jobs
that write place their output under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import aggregates as agg
from accesslens.operators import (
    audience,
    automation,
    broken_links,
    caching,
    filters,
    forecast,
    navigation,
    profiling,
    running,
    sessions,
    topk,
)
from accesslens.operators.cleaning import clean_log as _clean
from accesslens.operators.cleaning import enforce_types
from accesslens.plans import etl, nightly, reports
from accesslens.schema import RAW_SCHEMA, TABLE_COLUMNS
from accesslens.sources import catalog
from accesslens.sources.files import current_export, read_clean_log
from accesslens.sources.storage import files_key, new_location, stable_location


def table_path(warehouse: str, name: str) -> str:
    """Location of table ``name`` in a warehouse folder."""
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def raw_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The raw log, every column as text (the index column may be absent)."""
    df = spark.read.parquet(table_path(warehouse, "access_log"))
    cols = [c for c in RAW_SCHEMA.fieldNames() if c in df.columns]
    return df.select(*[df[c].cast("string").alias(c) for c in cols])


def clean(spark: SparkSession, warehouse: str, tz: str = "UTC") -> DataFrame:
    """The clean rows of the raw log, with datetime in zone ``tz``."""
    return _clean(raw_log(spark, warehouse), tz)


def archive(spark: SparkSession, warehouse: str) -> DataFrame:
    """The earlier cleaned log, in the request table's columns."""
    return spark.read.parquet(table_path(warehouse, "archive_requests")).select(*TABLE_COLUMNS)


def reloaded_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """The clean export read back with its declared clean types."""
    return enforce_types(spark.read.parquet(table_path(warehouse, "cleaned_export")))


# Cleaning and its side outputs.


def clean_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean rows of the raw log (UTC)."""
    return clean(spark, warehouse)


def reload_clean_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The clean export read back with clean types, every row kept."""
    return reloaded_export(spark, warehouse)


def quarantine_rejected_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw rows that cleaning removes, set aside in a quarantine folder."""
    return etl.quarantine_rejected(raw_log(spark, warehouse), new_location(spark, "quarantine"))


def etl_clean_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean the raw log, export it as CSV parts, return the loss metrics.

    A rerun replaces the export.  The session's view ``clean_export`` then shows
    it, and its ``inputFiles()`` say where it lies.
    """
    dst = stable_location(spark, "exports", "clean_log")
    losses = etl.run_etl(spark, table_path(warehouse, "access_log"), dst, fmt="parquet")
    read_clean_log(spark, current_export(spark, dst)).createOrReplaceTempView("clean_export")
    return losses


# Profiles of the raw log.


def explore_raw_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-column profile of the raw log as read."""
    return etl.profile_raw_log(spark, table_path(warehouse, "access_log"), fmt="parquet")


def column_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-column NULL, sentinel and unparsable-number counts of the raw log."""
    return profiling.column_audit(raw_log(spark, warehouse))


def preview_raw_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The first ten raw rows in index order."""
    return profiling.preview_raw_log(raw_log(spark, warehouse))


def duplicate_rows_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return profiling.duplicate_rows_report(raw_log(spark, warehouse))


def cleaning_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows in, kept and removed by cleaning, without exporting."""
    return profiling.cleaning_report(raw_log(spark, warehouse))


# Row extracts and labels.


def extract_error_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean requests with status 400 and above."""
    return filters.error_requests(clean(spark, warehouse))


def extract_successful_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean requests with status 200 to 299."""
    return filters.successful_requests(clean(spark, warehouse))


def extract_requests_with_body(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean requests with a size above zero."""
    return filters.requests_with_body(clean(spark, warehouse))


def enrich_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean requests labelled with status class, resource type, hour and weekday."""
    return filters.enrich_requests(clean(spark, warehouse))


# Rankings.


def top_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten most requested URLs."""
    return topk.top_urls(clean(spark, warehouse))


def top_hosts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten client hosts with the most requests."""
    return topk.top_hosts(clean(spark, warehouse))


def top_error_hosts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten client hosts with the most error responses."""
    return topk.top_error_hosts(clean(spark, warehouse))


def top_error_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten URLs with the most error responses."""
    return topk.top_error_urls(clean(spark, warehouse))


def top_urls_by_avg_bytes(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten URLs with the largest mean size among well-supported ones."""
    return topk.top_urls_by_avg_bytes(clean(spark, warehouse))


def top_urls_by_total_bytes(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten URLs that served the most bytes."""
    return topk.top_urls_by_total_bytes(clean(spark, warehouse))


def top_hosts_by_bytes(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten client hosts that received the most bytes."""
    return topk.top_hosts_by_bytes(clean(spark, warehouse))


def top_error_rate_hosts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten busy hosts with the highest share of errors."""
    return topk.top_error_rate_hosts(clean(spark, warehouse))


def top_urls_per_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten most requested URLs of each day."""
    return topk.top_urls_per_day(clean(spark, warehouse))


def top_hosts_per_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten busiest client hosts of each day."""
    return topk.top_hosts_per_day(clean(spark, warehouse))


def approx_top_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sketch estimate of the ten most requested URLs."""
    return topk.approx_top_urls(clean(spark, warehouse))


# Grouped reports.


def row_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Number of clean requests."""
    return agg.row_count(clean(spark, warehouse))


def status_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per status code with class labels."""
    return agg.status_distribution(clean(spark, warehouse))


def traffic_by_hour(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per hour of day."""
    return agg.traffic_by_hour(clean(spark, warehouse))


def traffic_by_local_hour(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per hour of day in New York time."""
    return agg.traffic_by_hour(clean(spark, warehouse, tz="America/New_York"))


def traffic_by_weekday(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per weekday with Spanish names."""
    return agg.traffic_by_weekday(clean(spark, warehouse))


def method_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per HTTP method."""
    return agg.method_distribution(clean(spark, warehouse))


def bytes_by_resource_type(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bytes and requests per resource type."""
    return agg.bytes_by_resource_type(clean(spark, warehouse))


def traffic_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """One-row traffic summary."""
    return agg.traffic_summary(clean(spark, warehouse))


def bytes_by_hour(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bytes and requests per hour of day."""
    return agg.bytes_by_hour(clean(spark, warehouse))


def hourly_error_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests, errors and error percent per hour of day."""
    return agg.hourly_error_rate(clean(spark, warehouse))


def status_class_by_hour(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per hour of day and status class."""
    return agg.status_class_by_hour(clean(spark, warehouse))


def status_class_by_weekday(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per weekday and status class."""
    return agg.status_class_by_weekday(clean(spark, warehouse))


def weekday_hour_traffic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per weekday and hour: the weekly heat map."""
    return agg.weekday_hour_traffic(clean(spark, warehouse))


def method_by_status_class(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per HTTP method and status class."""
    return agg.method_by_status_class(clean(spark, warehouse))


def host_traffic_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Traffic per client host."""
    return agg.host_traffic_summary(clean(spark, warehouse))


def url_traffic_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Traffic per URL."""
    return agg.url_traffic_summary(clean(spark, warehouse))


def host_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Client visits split at 30 minutes of inactivity."""
    return sessions.host_sessions(clean(spark, warehouse))


def url_status_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per URL and status class."""
    return agg.url_status_mix(clean(spark, warehouse))


def resource_type_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Traffic per resource type."""
    return agg.resource_type_summary(clean(spark, warehouse))


def bytes_by_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests, bytes and mean size per status code."""
    return agg.bytes_by_status(clean(spark, warehouse))


def daily_traffic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests, errors, bytes and distinct hosts per day."""
    return agg.daily_traffic(clean(spark, warehouse))


def error_burst_hours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Hours whose error share is at least twice their day's."""
    return agg.error_burst_hours(clean(spark, warehouse))


def requests_per_hour_series(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per calendar hour."""
    return agg.requests_per_hour_series(clean(spark, warehouse))


def distinct_clients_and_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests and exact distinct hosts and URLs."""
    return agg.distinct_clients_and_urls(clean(spark, warehouse))


def approx_distinct_clients_and_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests and sketch estimates of distinct hosts and URLs."""
    return agg.approx_distinct_clients_and_urls(clean(spark, warehouse))


# Visitors, sections and the log's own behaviour.


def page_flow(spark: SparkSession, warehouse: str) -> DataFrame:
    """Moves from page to page within visits, with their first and last pages."""
    return navigation.page_flow(clean(spark, warehouse))


def section_traffic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests, bytes and distinct hosts per section of the site, at every depth."""
    return audience.section_traffic(clean(spark, warehouse))


def arrival_delays(spark: SparkSession, warehouse: str) -> DataFrame:
    """How late requests arrive in the raw log."""
    return running.arrival_delays(raw_log(spark, warehouse))


def client_retention(spark: SparkSession, warehouse: str) -> DataFrame:
    """How many clients come back in later months, over the request table, the raw log and the export."""
    return audience.client_retention(
        archive(spark, warehouse), clean(spark, warehouse), reloaded_export(spark, warehouse)
    )


def compare_url_periods(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each URL's requests and errors in the request table and in the newer raw log."""
    return audience.compare_url_periods(archive(spark, warehouse), clean(spark, warehouse))


def automated_clients(spark: SparkSession, warehouse: str) -> DataFrame:
    """The signs of automation in each host's requests."""
    return automation.automated_clients(clean(spark, warehouse))


def cache_savings(spark: SparkSession, warehouse: str) -> DataFrame:
    """What a cache that keeps responses for an hour would save, per URL."""
    return caching.cache_savings(clean(spark, warehouse))


def broken_link_sources(spark: SparkSession, warehouse: str) -> DataFrame:
    """The pages from which visitors run into missing URLs."""
    return broken_links.broken_link_sources(clean(spark, warehouse))


def redirect_suggestions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The working path most like each path that is always missing."""
    return broken_links.redirect_suggestions(clean(spark, warehouse))


def traffic_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Expected requests of each hour in the week from 24 November 2025 on."""
    return forecast.traffic_forecast(clean(spark, warehouse), dt.datetime(2025, 11, 24))


# Reports on the request table and the reloaded export.


def _register_archive(spark: SparkSession, warehouse: str) -> str:
    """Expose the warehouse's archive table in the session catalog; return its name."""
    archive(spark, warehouse).createOrReplaceTempView("archive_requests")
    return "archive_requests"


def status_share(spark: SparkSession, warehouse: str) -> DataFrame:
    """Share of each status code in the request table."""
    return agg.status_share(archive(spark, warehouse))


def traffic_by_hour_label(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per two-digit hour in the request table."""
    return agg.traffic_by_hour_label(archive(spark, warehouse))


def sql_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """The five SQL reports on the request table, summarized."""
    return reports.sql_reports_summary(spark, _register_archive(spark, warehouse))


def query_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """A caller's query on the request table exposed as ``logs``: requests per method."""
    logs = catalog.read_log_table(spark, _register_archive(spark, warehouse))
    return catalog.query_log(
        logs,
        "SELECT method, count(*) AS requests, count_if(response >= 400) AS errors "
        "FROM logs GROUP BY method",
    )


def traffic_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten traffic reports on the reloaded export, summarized."""
    path = table_path(warehouse, "cleaned_export")
    return reports.traffic_reports_from_export(spark, path, fmt="parquet")[1]


def history_daily_traffic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily traffic over the request table, the raw log and the export."""
    return reports.history_daily_traffic(
        archive(spark, warehouse), clean(spark, warehouse), reloaded_export(spark, warehouse)
    )


# Catalog tables.


def publish_log_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish the clean log as the table ``request_log``, partitioned by status; return its rows."""
    return catalog.publish_log_table(clean(spark, warehouse), "request_log")


def incremental_table_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Seed a request table with the archive, then load the clean raw log once.

    There is one table per archive, and batches are known by their files, so
    running this job again (after a stop or after success, in this session or
    another) leaves the table as after one run, while a changed log is loaded.
    """
    archived = files_key(spark, table_path(warehouse, "archive_requests"))
    logged = files_key(spark, table_path(warehouse, "access_log"))
    name = f"requests_{archived}"
    catalog.create_request_table(spark, name, stable_location(spark, "request_table", name))
    catalog.load_batch_once(archive(spark, warehouse), name, "archive_requests")
    catalog.load_batch_once(clean(spark, warehouse), name, f"access_log-{logged}")
    return catalog.request_table(spark, name)


def nightly_log_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Take in the raw log on top of the archive and return the request table's daily summary.

    As in ``incremental_table_load`` there is one table per archive and a batch
    is known by its files, so a rerun adds nothing.
    """
    archived = files_key(spark, table_path(warehouse, "archive_requests"))
    logged = files_key(spark, table_path(warehouse, "access_log"))
    name = f"nightly_{archived}"
    nightly.create_nightly_tables(spark, name, stable_location(spark, "nightly", name))
    nightly.adopt_requests(archive(spark, warehouse), name, "archive_requests")
    nightly.load_delivery(raw_log(spark, warehouse), name, f"access_log-{logged}")
    return nightly.daily_summary(spark, name)


def over_warehouse_views(sql: str) -> str:
    """Prefix a standard SQL statement with the derived log views it may read.

    The statement may read ``clean_log`` (the clean rows of ``access_log``),
    ``delivered_log`` (the same without repeated deliveries),
    ``request_table`` (``archive_requests``) and ``reloaded_export`` (the
    typed ``cleaned_export``), defined here over the warehouse tables.
    """
    from accesslens.operators.cleaning import CLEAN_LOG_SQL, RELOAD_CLEAN_LOG_SQL

    views = (
        f"WITH clean_log AS ({CLEAN_LOG_SQL}),\n"
        f"delivered_log AS ({CLEAN_LOG_SQL.replace('FROM access_log', 'FROM (SELECT DISTINCT * FROM access_log)')}),\n"
        f"request_table AS (SELECT * FROM archive_requests),\n"
        f"reloaded_export AS ({RELOAD_CLEAN_LOG_SQL})"
    )
    sql = sql.strip()
    return f"{views},\n{sql.removeprefix('WITH ')}" if sql.startswith("WITH ") else f"{views}\n{sql}"
