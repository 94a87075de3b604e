"""Grouped traffic reports over the clean log.

Every report is one ``groupBy``/``agg``: Spark aggregates partially inside
each scan task and shuffles only one row per group and task, so a hot key
(a URL that holds a tenth of all rows, say) never lands whole in one task.
A NULL key forms a group of its own unless a report says otherwise.  Counts
are bigint; a sum over only NULL sizes is NULL.

Each ``*_SQL`` constant states the same result in standard SQL over a view
named ``clean_log`` (or the table the report reads); tests run it in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import (
    floor_ratio,
    hour_label,
    hour_of_day,
    is_error,
    is_success,
    percent,
    resource_type,
    status_class,
    weekday_name,
    weekday_number,
)


def _count(name: str = "requests"):
    return F.count(F.lit(1)).alias(name)


def _errors(name: str = "errors"):
    return F.count_if(is_error("response")).alias(name)


def _successes():
    return F.count_if(is_success("response")).alias("successes")


def _total_bytes():
    return F.try_sum("bytes").alias("total_bytes")


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``requests``, the number of rows."""
    return df.agg(_count())


def status_distribution(df: DataFrame) -> DataFrame:
    """Requests per status code with its class label, by code, NULL first."""
    return (
        df.groupBy("response")
        .agg(_count())
        .withColumn("status_class", status_class("response"))
        .orderBy(F.col("response").asc_nulls_first())
    )


def status_share(df: DataFrame) -> DataFrame:
    """Requests per status code and percent of all rows, largest first.

    The total is a window over the grouped rows, one per distinct status
    code, so the source is scanned once.
    """
    grouped = df.groupBy("response").agg(_count())
    total = F.sum("requests").over(Window.partitionBy())
    return grouped.withColumn("pct", percent("requests", total, 2)).orderBy(
        F.col("requests").desc(), F.col("response").asc_nulls_first()
    )


def traffic_by_hour(df: DataFrame) -> DataFrame:
    """Requests per hour of day 0-23 over all days; NULL times form a group."""
    return (
        df.groupBy(hour_of_day("datetime").alias("hour"))
        .agg(_count())
        .orderBy(F.col("hour").asc_nulls_first())
    )


def traffic_by_hour_label(df: DataFrame) -> DataFrame:
    """Requests per two-digit hour text ``00``-``23``; rows without a time go."""
    return (
        df.where(F.col("datetime").isNotNull())
        .groupBy(hour_label("datetime").alias("hour"))
        .agg(_count())
        .orderBy("hour")
    )


def traffic_by_weekday(df: DataFrame) -> DataFrame:
    """Requests per weekday, 1 Sunday to 7 Saturday, with its Spanish name."""
    return (
        df.groupBy(weekday_number("datetime").alias("weekday"))
        .agg(_count())
        .select("weekday", weekday_name("weekday").alias("weekday_name"), "requests")
        .orderBy(F.col("weekday").asc_nulls_first())
    )


def method_distribution(df: DataFrame) -> DataFrame:
    """Requests per HTTP method, compared exactly, largest first."""
    return (
        df.groupBy("method")
        .agg(_count())
        .orderBy(F.col("requests").desc(), F.col("method").asc_nulls_first())
    )


def bytes_by_resource_type(df: DataFrame) -> DataFrame:
    """Total bytes and requests per resource type, most bytes first."""
    return (
        df.groupBy(resource_type("url").alias("resource_type"))
        .agg(_total_bytes(), _count())
        .orderBy(F.col("total_bytes").desc_nulls_last(), "resource_type")
    )


def traffic_summary(df: DataFrame) -> DataFrame:
    """One row: requests, successes and errors with percents, bytes, bytes per request.

    Percents have one decimal.  ``bytes_per_request`` divides the byte total
    by all rows, NULL sizes included, rounded down.  All measures come from
    one aggregate, so the input is scanned once.
    """
    return traffic_summary_from_counts(df.agg(_count(), _successes(), _errors(), _total_bytes()))


def traffic_summary_from_counts(counts: DataFrame) -> DataFrame:
    """The summary's percents and ratio from requests, successes, errors and total_bytes."""
    return counts.select(
        "requests",
        "successes",
        percent("successes", "requests", 1).alias("success_pct"),
        "errors",
        percent("errors", "requests", 1).alias("error_pct"),
        "total_bytes",
        floor_ratio("total_bytes", "requests").alias("bytes_per_request"),
    )


def bytes_by_hour(df: DataFrame) -> DataFrame:
    """Bytes served and requests per hour of day; NULL times form a group."""
    return (
        df.groupBy(hour_of_day("datetime").alias("hour"))
        .agg(_total_bytes(), _count())
        .orderBy(F.col("hour").asc_nulls_first())
    )


def hourly_error_rate(df: DataFrame) -> DataFrame:
    """Requests, errors and error percent (one decimal) per hour of day."""
    return (
        df.groupBy(hour_of_day("datetime").alias("hour"))
        .agg(_count(), _errors())
        .withColumn("error_pct", percent("errors", "requests", 1))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def status_class_by_hour(df: DataFrame) -> DataFrame:
    """Requests per hour of day and status class."""
    return (
        df.groupBy(
            hour_of_day("datetime").alias("hour"),
            status_class("response").alias("status_class"),
        )
        .agg(_count())
        .orderBy(F.col("hour").asc_nulls_first(), "status_class")
    )


def status_class_by_weekday(df: DataFrame) -> DataFrame:
    """Requests per weekday (1 Sunday to 7 Saturday) and status class."""
    return (
        df.groupBy(
            weekday_number("datetime").alias("weekday"),
            status_class("response").alias("status_class"),
        )
        .agg(_count())
        .orderBy(F.col("weekday").asc_nulls_first(), "status_class")
    )


def weekday_hour_traffic(df: DataFrame) -> DataFrame:
    """Requests per weekday and hour: a weekly heat map; rows without a time go."""
    return (
        df.where(F.col("datetime").isNotNull())
        .groupBy(
            weekday_number("datetime").alias("weekday"),
            hour_of_day("datetime").alias("hour"),
        )
        .agg(_count())
        .orderBy("weekday", "hour")
    )


def method_by_status_class(df: DataFrame) -> DataFrame:
    """Requests per HTTP method (exact text) and status class."""
    return (
        df.groupBy("method", status_class("response").alias("status_class"))
        .agg(_count())
        .orderBy(F.col("method").asc_nulls_first(), "status_class")
    )


def host_traffic_summary(df: DataFrame) -> DataFrame:
    """Per client host: requests, successes, errors, bytes and bytes per request."""
    return (
        df.groupBy("host")
        .agg(_count(), _successes(), _errors(), _total_bytes())
        .withColumn("bytes_per_request", floor_ratio("total_bytes", "requests"))
    )


def url_traffic_summary(df: DataFrame) -> DataFrame:
    """Per URL: requests, successes, errors and bytes served."""
    return df.groupBy("url").agg(_count(), _successes(), _errors(), _total_bytes())


def url_status_mix(df: DataFrame) -> DataFrame:
    """Per URL: requests in total and in each status class.

    ``successes`` 2xx, ``redirects`` 3xx, ``client_errors`` 4xx,
    ``server_errors`` 5xx and ``other`` for every other code, NULL included:
    a pivot on the status class written as one aggregate of conditional
    counts, so URLs that always fail or always redirect stand out.
    """
    cls = status_class("response")
    parts = {
        "successes": "Exitoso",
        "redirects": "Redireccion",
        "client_errors": "Error cliente",
        "server_errors": "Error servidor",
        "other": "Otro",
    }
    return df.groupBy("url").agg(
        _count(), *[F.count_if(cls == label).alias(name) for name, label in parts.items()]
    )


def resource_type_summary(df: DataFrame) -> DataFrame:
    """Per resource type: requests, successes, errors and bytes served."""
    return (
        df.groupBy(resource_type("url").alias("resource_type"))
        .agg(_count(), _successes(), _errors(), _total_bytes())
        .orderBy("resource_type")
    )


def bytes_by_status(df: DataFrame) -> DataFrame:
    """Per status code: requests, bytes served and mean size of known sizes."""
    return (
        df.groupBy("response")
        .agg(_count(), _total_bytes(), F.avg("bytes").alias("avg_bytes"))
        .orderBy(F.col("response").asc_nulls_first())
    )


def daily_traffic(df: DataFrame) -> DataFrame:
    """Per calendar day: requests, errors, bytes and distinct client hosts.

    The distinct count is exact: Spark first aggregates per (day, host) and
    then counts hosts per day, so no day's hosts gather in one task.
    """
    return (
        df.groupBy(F.to_date("datetime").alias("log_date"))
        .agg(_count(), _errors(), _total_bytes(), F.count_distinct("host").alias("distinct_hosts"))
        .orderBy(F.col("log_date").asc_nulls_first())
    )


def error_burst_hours(df: DataFrame, factor: int = 2, min_errors: int = 5) -> DataFrame:
    """Calendar hours whose error share is at least ``factor`` times their day's.

    Per day and hour: requests, errors and error percent, next to the day's
    error percent; an hour is kept when it has at least ``min_errors``
    errors and its error share is at least ``factor`` times the day's,
    compared exactly on the counts.  The day totals are a window over the
    at most 24 hourly rows of each day, after the one aggregation shuffle.
    """
    hourly = (
        df.where(F.col("datetime").isNotNull())
        .groupBy(F.to_date("datetime").alias("log_date"), hour_of_day("datetime").alias("hour"))
        .agg(_count(), _errors())
    )
    day = Window.partitionBy("log_date")
    with_day = hourly.withColumns(
        {
            "day_requests": F.sum("requests").over(day),
            "day_errors": F.sum("errors").over(day),
        }
    )
    # Products of two counts can pass the bigint range.
    errors, day_errors = (F.col(c).cast("decimal(19,0)") for c in ("errors", "day_errors"))
    burst = (F.col("errors") >= min_errors) & (
        errors * F.col("day_requests") >= day_errors * F.col("requests") * factor
    )
    return (
        with_day.where(burst)
        .select(
            "log_date",
            "hour",
            "requests",
            "errors",
            percent("errors", "requests", 2).alias("error_pct"),
            percent("day_errors", "day_requests", 2).alias("day_error_pct"),
        )
        .orderBy("log_date", "hour")
    )


def requests_per_hour_series(df: DataFrame) -> DataFrame:
    """Requests per calendar hour ``[window_start, window_end)``; rows without a time go."""
    return (
        df.where(F.col("datetime").isNotNull())
        .groupBy(F.window("datetime", "1 hour").alias("w"))
        .agg(_count())
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "requests",
        )
        .orderBy("window_start")
    )


def distinct_clients_and_urls(df: DataFrame) -> DataFrame:
    """One row: requests and the exact numbers of distinct hosts and URLs."""
    # Spark plans two distinct aggregates in one pass: it tags each row once
    # per distinct column, de-duplicates (tag, value) pairs map-side, and
    # counts them after one shuffle keyed by the value.
    return df.agg(
        _count(),
        F.count_distinct("host").alias("distinct_hosts"),
        F.count_distinct("url").alias("distinct_urls"),
    )


def approx_distinct_clients_and_urls(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row: exact requests and HyperLogLog estimates of distinct hosts and URLs.

    Each task folds its rows into a fixed-size HLL sketch per column
    (``2 ** lg_config_k`` buckets, about 0.8% relative error at the default).
    The sketches merge in groups of tasks first and then once more, so no
    task merges those of the whole cluster and no keys are shuffled.
    """
    # Sketches skip empty text; a constant first character makes it count.
    values = df.select(
        F.pmod(F.spark_partition_id(), F.lit(1024)).alias("tasks"),
        *(F.concat(F.lit("="), c).alias(c) for c in ("host", "url")),
    )
    grouped = values.groupBy("tasks").agg(
        _count(), *(F.hll_sketch_agg(c, lg_config_k).alias(c) for c in ("host", "url"))
    )

    def estimate(c: str):
        merged = F.hll_sketch_estimate(F.hll_union_agg(c))
        return F.coalesce(merged, F.lit(0)).cast("bigint").alias(f"distinct_{c}s")

    return grouped.agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"), estimate("host"), estimate("url")
    )


# Shared SQL fragments for the statements below.
_HOUR = "CAST(hour(datetime) AS INTEGER)"
_WEEKDAY = "CAST(dayofweek(datetime) + 1 AS INTEGER)"
_CLASS = """CASE WHEN response BETWEEN 200 AND 299 THEN 'Exitoso'
            WHEN response BETWEEN 300 AND 399 THEN 'Redireccion'
            WHEN response BETWEEN 400 AND 499 THEN 'Error cliente'
            WHEN response BETWEEN 500 AND 599 THEN 'Error servidor'
            ELSE 'Otro' END"""
_TYPE = """CASE WHEN contains(url, '.gif') THEN 'gif' WHEN contains(url, '.jpg') THEN 'jpg'
            WHEN contains(url, '.jpeg') THEN 'jpeg' WHEN contains(url, '.html') THEN 'html'
            WHEN contains(url, '.htm') THEN 'htm' WHEN contains(url, '.txt') THEN 'txt'
            WHEN contains(url, '.mpg') THEN 'mpg' WHEN contains(url, '.zip') THEN 'zip'
            ELSE 'otro' END"""
_N = "CAST(count(*) AS BIGINT)"
_ERR = "CAST(count(*) FILTER (WHERE response >= 400) AS BIGINT)"
_OK = "CAST(count(*) FILTER (WHERE response BETWEEN 200 AND 299) AS BIGINT)"
_SUM = "CAST(sum(bytes) AS BIGINT)"


def _pct_sql(part: str, whole: str, scale: int) -> str:
    """Half-up rounded percent in exact integer arithmetic."""
    m = 10**scale
    return (
        f"CAST((CAST({part} AS HUGEINT) * {200 * m} + {whole}) // (2 * {whole}) AS DOUBLE) / {m}"
    )


ROW_COUNT_SQL = f"SELECT {_N} AS requests FROM clean_log"

STATUS_DISTRIBUTION_SQL = f"""
SELECT response, {_N} AS requests, {_CLASS} AS status_class
FROM clean_log GROUP BY response ORDER BY response NULLS FIRST
"""

STATUS_SHARE_SQL = f"""
SELECT response, requests,
       {_pct_sql('requests', '(SELECT count(*) FROM request_table)', 2)} AS pct
FROM (SELECT response, {_N} AS requests FROM request_table GROUP BY response)
ORDER BY requests DESC, response NULLS FIRST
"""

TRAFFIC_BY_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, {_N} AS requests FROM clean_log GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TRAFFIC_BY_HOUR_LABEL_SQL = f"""
SELECT strftime(datetime, '%H') AS hour, {_N} AS requests
FROM request_table WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TRAFFIC_BY_WEEKDAY_SQL = f"""
SELECT {_WEEKDAY} AS weekday,
       ['Domingo','Lunes','Martes','Miercoles','Jueves','Viernes','Sabado'][{_WEEKDAY}] AS weekday_name,
       {_N} AS requests
FROM clean_log GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

METHOD_DISTRIBUTION_SQL = f"""
SELECT method, {_N} AS requests FROM clean_log GROUP BY method
ORDER BY requests DESC, method NULLS FIRST
"""

BYTES_BY_RESOURCE_TYPE_SQL = f"""
SELECT {_TYPE} AS resource_type, {_SUM} AS total_bytes, {_N} AS requests
FROM clean_log GROUP BY 1 ORDER BY total_bytes DESC NULLS LAST, resource_type
"""

TRAFFIC_SUMMARY_SQL = f"""
SELECT requests, successes,
       CASE WHEN requests > 0 THEN {_pct_sql('successes', 'requests', 1)} END AS success_pct,
       errors,
       CASE WHEN requests > 0 THEN {_pct_sql('errors', 'requests', 1)} END AS error_pct,
       total_bytes,
       CASE WHEN requests > 0 THEN CAST(floor(total_bytes / requests) AS BIGINT) END
         AS bytes_per_request
FROM (SELECT {_N} AS requests, {_OK} AS successes, {_ERR} AS errors, {_SUM} AS total_bytes
      FROM clean_log)
"""

BYTES_BY_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, {_SUM} AS total_bytes, {_N} AS requests FROM clean_log GROUP BY 1
"""

HOURLY_ERROR_RATE_SQL = f"""
SELECT hour, requests, errors, {_pct_sql('errors', 'requests', 1)} AS error_pct
FROM (SELECT {_HOUR} AS hour, {_N} AS requests, {_ERR} AS errors FROM clean_log GROUP BY 1)
"""

STATUS_CLASS_BY_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, {_CLASS} AS status_class, {_N} AS requests FROM clean_log GROUP BY 1, 2
"""

STATUS_CLASS_BY_WEEKDAY_SQL = f"""
SELECT {_WEEKDAY} AS weekday, {_CLASS} AS status_class, {_N} AS requests
FROM clean_log GROUP BY 1, 2
"""

WEEKDAY_HOUR_TRAFFIC_SQL = f"""
SELECT {_WEEKDAY} AS weekday, {_HOUR} AS hour, {_N} AS requests
FROM clean_log WHERE datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

METHOD_BY_STATUS_CLASS_SQL = f"""
SELECT method, {_CLASS} AS status_class, {_N} AS requests FROM clean_log GROUP BY 1, 2
"""

HOST_TRAFFIC_SUMMARY_SQL = f"""
SELECT host, requests, successes, errors, total_bytes,
       CAST(floor(total_bytes / requests) AS BIGINT) AS bytes_per_request
FROM (SELECT host, {_N} AS requests, {_OK} AS successes, {_ERR} AS errors, {_SUM} AS total_bytes
      FROM clean_log GROUP BY host)
"""

URL_TRAFFIC_SUMMARY_SQL = f"""
SELECT url, {_N} AS requests, {_OK} AS successes, {_ERR} AS errors, {_SUM} AS total_bytes
FROM clean_log GROUP BY url
"""

URL_STATUS_MIX_SQL = f"""
SELECT url, {_N} AS requests,
       CAST(count(*) FILTER (WHERE response BETWEEN 200 AND 299) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE response BETWEEN 300 AND 399) AS BIGINT) AS redirects,
       CAST(count(*) FILTER (WHERE response BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE response BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE response IS NULL OR response < 200 OR response > 599) AS BIGINT)
         AS other
FROM clean_log GROUP BY url
"""

RESOURCE_TYPE_SUMMARY_SQL = f"""
SELECT {_TYPE} AS resource_type, {_N} AS requests, {_OK} AS successes, {_ERR} AS errors,
       {_SUM} AS total_bytes
FROM clean_log GROUP BY 1
"""

BYTES_BY_STATUS_SQL = f"""
SELECT response, {_N} AS requests, {_SUM} AS total_bytes, avg(bytes) AS avg_bytes
FROM clean_log GROUP BY response
"""

DAILY_TRAFFIC_SQL = f"""
SELECT CAST(datetime AS DATE) AS log_date, {_N} AS requests, {_ERR} AS errors,
       {_SUM} AS total_bytes, CAST(count(DISTINCT host) AS BIGINT) AS distinct_hosts
FROM clean_log GROUP BY 1
"""

DISTINCT_CLIENTS_AND_URLS_SQL = f"""
SELECT {_N} AS requests, CAST(count(DISTINCT host) AS BIGINT) AS distinct_hosts,
       CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM clean_log
"""

# Requests per hour in New York wall-clock time, over a view named access_log.
TRAFFIC_BY_LOCAL_HOUR_SQL = r"""
SELECT CAST(hour(timezone('America/New_York', to_timestamp(secs))) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS requests
FROM (SELECT CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN s END AS secs
      FROM (SELECT TRY_CAST(regexp_extract(time, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT) AS s
            FROM access_log
            WHERE host IS NOT NULL AND url IS NOT NULL AND response IS NOT NULL))
GROUP BY 1
"""

REQUESTS_PER_HOUR_SERIES_SQL = """
SELECT date_trunc('hour', datetime) AS window_start,
       date_trunc('hour', datetime) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS requests
FROM clean_log WHERE datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

ERROR_BURST_HOURS_SQL = f"""
SELECT log_date, hour, requests, errors,
       {_pct_sql('errors', 'requests', 2)} AS error_pct,
       {_pct_sql('day_errors', 'day_requests', 2)} AS day_error_pct
FROM (SELECT *, sum(requests) OVER (PARTITION BY log_date) AS day_requests,
             sum(errors) OVER (PARTITION BY log_date) AS day_errors
      FROM (SELECT CAST(datetime AS DATE) AS log_date, {_HOUR} AS hour, {_N} AS requests,
                   {_ERR} AS errors
            FROM clean_log WHERE datetime IS NOT NULL GROUP BY 1, 2))
WHERE errors >= 5 AND CAST(errors AS HUGEINT) * day_requests >= CAST(day_errors AS HUGEINT) * requests * 2
ORDER BY log_date, hour
"""
