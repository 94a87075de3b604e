"""Report bundles: the ten traffic reports, the five SQL reports, history.

A bundle returns its report tables as lazy DataFrames keyed by name, plus a
summary of one row per report (its row count and the sum of its count
column).  Nothing is cached: the caller may persist a shared input.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import is_error, is_success, resource_type, status_class, weekday_name
from accesslens.operators import aggregates as agg
from accesslens.operators import topk
from accesslens.sources.catalog import query_log, read_log_table
from accesslens.sources.files import read_clean_log
from accesslens.sources.storage import new_location

_SQL_DIR = Path(__file__).with_name("sql")

# The ten traffic reports in their customary order, with each one's count column.
TRAFFIC_REPORTS = (
    ("top_urls", topk.top_urls, "requests"),
    ("top_hosts", topk.top_hosts, "requests"),
    ("status_distribution", agg.status_distribution, "requests"),
    ("traffic_by_hour", agg.traffic_by_hour, "requests"),
    ("traffic_by_weekday", agg.traffic_by_weekday, "requests"),
    ("method_distribution", agg.method_distribution, "requests"),
    ("top_urls_by_avg_bytes", topk.top_urls_by_avg_bytes, "requests"),
    ("bytes_by_resource_type", agg.bytes_by_resource_type, "requests"),
    ("top_error_hosts", topk.top_error_hosts, "errors"),
    ("traffic_summary", agg.traffic_summary, "requests"),
)

# The five SQL reports over the view ``logs``, with each one's count column.
SQL_REPORTS = (
    ("row_count", "requests"),
    ("status_share", "requests"),
    ("top_urls", "requests"),
    ("traffic_by_hour_label", "requests"),
    ("top_error_hosts", "errors"),
)


# Dimensions of the shared report aggregate, in grouping-id bit order.
_DIMENSIONS = ("url", "host", "response", "hour", "weekday", "method", "resource_type")


def report_aggregate(df: DataFrame) -> DataFrame:
    """One aggregate over grouping sets that feeds all ten traffic reports.

    Each input row is counted once per dimension (URL, host, status, hour,
    weekday, method, resource type) and once in a grand total, inside one
    ``groupingSets`` aggregate: one scan, one map-side partial aggregation
    and one shuffle for all reports.  ``gid`` tells the sets apart.
    """
    keyed = df.select(
        "url",
        "host",
        "response",
        F.hour("datetime").alias("hour"),
        F.dayofweek("datetime").alias("weekday"),
        "method",
        resource_type("url").alias("resource_type"),
        "bytes",
    )
    sets = [[d] for d in _DIMENSIONS] + [[]]
    return keyed.groupingSets(sets, *_DIMENSIONS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_success("response")).alias("successes"),
        F.count_if(is_error("response")).alias("errors"),
        F.try_sum("bytes").alias("total_bytes"),
        F.count_if(F.col("bytes") > 0).alias("body_requests"),
        F.try_sum(F.when(F.col("bytes") > 0, F.col("bytes"))).alias("body_bytes"),
    )


def _grouped_by(cube: DataFrame, dimension: str | None) -> DataFrame:
    n = len(_DIMENSIONS)
    gid = (1 << n) - 1
    if dimension is not None:
        gid -= 1 << (n - 1 - _DIMENSIONS.index(dimension))
    return cube.where(F.col("gid") == gid)


def traffic_reports(df: DataFrame, materialize: bool = True) -> dict[str, DataFrame]:
    """The ten traffic reports on a clean log, in order, keyed by name.

    All ten derive from :func:`report_aggregate`.  With ``materialize`` (the
    default) that aggregate is computed once, now, and written to the
    session's shared checkpoint folder as Parquet partitioned by dimension:
    the input is scanned and cleaned once for all ten reports, and each report
    reads only the columns and the partition of its own dimension.  Without it the
    reports stay fully lazy and each recomputes the aggregate.
    """
    cube = report_aggregate(df)
    if materialize:
        path = new_location(df.sparkSession, "report_aggregate")
        cube.write.partitionBy("gid").parquet(path)
        cube = df.sparkSession.read.schema(cube.schema).parquet(path)
    by = {d: _grouped_by(cube, d) for d in _DIMENSIONS}
    total = _grouped_by(cube, None)
    by_avg = by["url"].where(F.col("body_requests") > 5).select(
        "url",
        F.round(F.col("body_bytes") / F.col("body_requests"), 2).alias("avg_bytes"),
        F.col("body_requests").alias("requests"),
    )
    errors_by_host = by["host"].where(F.col("errors") > 0).select("host", "errors")
    return {
        "top_urls": topk.top_k(
            by["url"].select("url", "requests"), [F.desc("requests"), F.asc("url")]
        ),
        "top_hosts": topk.top_k(
            by["host"].select("host", "requests"), [F.desc("requests"), F.asc("host")]
        ),
        "status_distribution": by["response"]
        .select("response", "requests", status_class("response").alias("status_class"))
        .orderBy(F.col("response").asc_nulls_first()),
        "traffic_by_hour": by["hour"]
        .select("hour", "requests")
        .orderBy(F.col("hour").asc_nulls_first()),
        "traffic_by_weekday": by["weekday"]
        .select("weekday", weekday_name("weekday").alias("weekday_name"), "requests")
        .orderBy(F.col("weekday").asc_nulls_first()),
        "method_distribution": by["method"]
        .select("method", "requests")
        .orderBy(F.col("requests").desc(), F.col("method").asc_nulls_first()),
        "top_urls_by_avg_bytes": topk.top_k(by_avg, [F.desc("avg_bytes"), F.asc("url")]),
        "bytes_by_resource_type": by["resource_type"]
        .select("resource_type", "total_bytes", "requests")
        .orderBy(F.col("total_bytes").desc_nulls_last(), "resource_type"),
        "top_error_hosts": topk.top_k(errors_by_host, [F.desc("errors"), F.asc("host")]),
        # A global aggregate over the one grand-total row keeps the summary a
        # single row even when the input is empty.
        "traffic_summary": agg.traffic_summary_from_counts(
            total.agg(
                F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
                F.coalesce(F.sum("successes"), F.lit(0)).alias("successes"),
                F.coalesce(F.sum("errors"), F.lit(0)).alias("errors"),
                F.try_sum("total_bytes").alias("total_bytes"),
            )
        ),
    }


def summarize(reports: dict[str, DataFrame], count_cols: dict[str, str], label: str) -> DataFrame:
    """One row per report: ``label`` (its name), ``rows`` and ``total`` of its count column."""
    parts = [
        reports[name].agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(count_cols[name]), F.lit(0)).cast("bigint").alias("total"),
        ).select(F.lit(name).alias(label), "rows", "total")
        for name in reports
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def traffic_reports_summary(df: DataFrame) -> DataFrame:
    """Summary of :func:`traffic_reports`: report, rows, total."""
    return summarize(traffic_reports(df), {n: c for n, _, c in TRAFFIC_REPORTS}, "report")


def traffic_reports_from_export(
    spark: SparkSession, path: str, fmt: str = "csv"
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Reload a clean export at ``path`` with its clean types and run the ten reports.

    Returns the report tables keyed by name and their summary (report,
    rows, total).  Status and size are typed as integers and the datetime
    as a ``timestamp_ntz`` whatever the file holds, and no row is dropped.
    """
    tables = traffic_reports(read_clean_log(spark, path, fmt))
    return tables, summarize(tables, {n: c for n, _, c in TRAFFIC_REPORTS}, "report")


def sql_report_text(name: str) -> str:
    """The Spark SQL text of one of the five SQL reports."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def sql_reports(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """Run the five SQL reports on catalog table ``table``, exposed as view ``logs``.

    The reports are row count, status share, top URLs, traffic per two-digit
    hour text and top error hosts.  Each reads the view in standard SQL;
    Catalyst prunes columns down to what each query uses.
    """
    logs = read_log_table(spark, table)
    return {name: query_log(logs, sql_report_text(name), "logs") for name, _ in SQL_REPORTS}


def sql_reports_summary(spark: SparkSession, table: str) -> DataFrame:
    """Summary of :func:`sql_reports`: query, rows, total."""
    return summarize(sql_reports(spark, table), dict(SQL_REPORTS), "query")


def history_daily_traffic(*sources: DataFrame) -> DataFrame:
    """Requests, errors and bytes per calendar day over several clean sources.

    Sources are stacked as they are (nothing is deduplicated across them);
    each needs ``datetime``, ``response`` and ``bytes``.  The stack is a
    narrow union, so Spark aggregates partially inside each source's scan
    tasks before the one shuffle by day.
    """
    cols = ("datetime", "response", "bytes")
    stacked = sources[0].select(*cols)
    for s in sources[1:]:
        stacked = stacked.unionByName(s.select(*cols))
    return (
        stacked.groupBy(F.to_date("datetime").alias("log_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_error("response")).alias("errors"),
            F.try_sum("bytes").alias("total_bytes"),
        )
        .orderBy(F.col("log_date").asc_nulls_first())
    )


# Standard SQL statement of history_daily_traffic over views named
# request_table, clean_log and reloaded_export.
HISTORY_DAILY_TRAFFIC_SQL = """
SELECT CAST(datetime AS DATE) AS log_date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE response >= 400) AS BIGINT) AS errors,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (SELECT datetime, response, bytes FROM request_table
      UNION ALL SELECT datetime, response, bytes FROM clean_log
      UNION ALL SELECT datetime, response, bytes FROM reloaded_export)
GROUP BY 1
"""


def _summary_sql(parts, label: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(coalesce(sum({col}), 0) AS BIGINT) AS total FROM ({sql}) AS r"
        for name, sql, col in parts
    )


def _over(sql: str, view: str) -> str:
    return sql.replace("FROM clean_log", f"FROM {view}")


# Standard SQL statement of traffic_reports_summary over a view named
# reloaded_export.
TRAFFIC_REPORTS_SQL = _summary_sql(
    [
        ("top_urls", _over(topk.TOP_URLS_SQL, "reloaded_export"), "requests"),
        ("top_hosts", _over(topk.TOP_HOSTS_SQL, "reloaded_export"), "requests"),
        ("status_distribution", _over(agg.STATUS_DISTRIBUTION_SQL, "reloaded_export"), "requests"),
        ("traffic_by_hour", _over(agg.TRAFFIC_BY_HOUR_SQL, "reloaded_export"), "requests"),
        ("traffic_by_weekday", _over(agg.TRAFFIC_BY_WEEKDAY_SQL, "reloaded_export"), "requests"),
        ("method_distribution", _over(agg.METHOD_DISTRIBUTION_SQL, "reloaded_export"), "requests"),
        (
            "top_urls_by_avg_bytes",
            _over(topk.TOP_URLS_BY_AVG_BYTES_SQL, "reloaded_export"),
            "requests",
        ),
        (
            "bytes_by_resource_type",
            _over(agg.BYTES_BY_RESOURCE_TYPE_SQL, "reloaded_export"),
            "requests",
        ),
        ("top_error_hosts", _over(topk.TOP_ERROR_HOSTS_SQL, "reloaded_export"), "errors"),
        ("traffic_summary", _over(agg.TRAFFIC_SUMMARY_SQL, "reloaded_export"), "requests"),
    ],
    "report",
)

# Standard SQL statement of sql_reports_summary over a view named request_table.
SQL_REPORTS_SQL = _summary_sql(
    [
        ("row_count", _over(agg.ROW_COUNT_SQL, "request_table"), "requests"),
        ("status_share", agg.STATUS_SHARE_SQL, "requests"),
        ("top_urls", _over(topk.TOP_URLS_SQL, "request_table"), "requests"),
        ("traffic_by_hour_label", agg.TRAFFIC_BY_HOUR_LABEL_SQL, "requests"),
        ("top_error_hosts", _over(topk.TOP_ERROR_HOSTS_SQL, "request_table"), "errors"),
    ],
    "query",
)
