"""Row filters and per-row labels over the clean log.

Filters are plain ``where`` clauses: Catalyst merges them with the cleaning
filter and pushes what it can into a Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import (
    hour_of_day,
    is_success,
    resource_type,
    status_class,
    weekday_name,
    weekday_number,
)
from accesslens.functions.scalars import ERROR_STATUS


def error_requests(df: DataFrame, min_status: int = ERROR_STATUS) -> DataFrame:
    """Requests with status ``min_status`` (400) and above, no upper bound."""
    return df.where(F.col("response") >= min_status)


def successful_requests(df: DataFrame) -> DataFrame:
    """Requests with status 200 to 299 inclusive."""
    return df.where(is_success("response"))


def requests_with_body(df: DataFrame) -> DataFrame:
    """Requests whose size is above 0; zero, negative and NULL sizes go."""
    return df.where(F.col("bytes") > 0)


def min_support(df: DataFrame, count_col: str, more_than: int = 5) -> DataFrame:
    """Keep aggregated groups whose ``count_col`` is strictly above ``more_than``."""
    return df.where(F.col(count_col) > more_than)


def enrich_requests(df: DataFrame) -> DataFrame:
    """Label each request with status class, resource type, hour and weekday."""
    day = weekday_number("datetime")
    return df.withColumns(
        {
            "status_class": status_class("response"),
            "resource_type": resource_type("url"),
            "hour": hour_of_day("datetime"),
            "weekday": day,
            "weekday_name": weekday_name(day),
        }
    )


# Standard SQL statements of the filters, over a view named clean_log.
EXTRACT_ERROR_REQUESTS_SQL = "SELECT * FROM clean_log WHERE response >= 400"
EXTRACT_SUCCESSFUL_REQUESTS_SQL = "SELECT * FROM clean_log WHERE response BETWEEN 200 AND 299"
EXTRACT_REQUESTS_WITH_BODY_SQL = "SELECT * FROM clean_log WHERE bytes > 0"

ENRICH_REQUESTS_SQL = """
SELECT *,
       CASE WHEN response BETWEEN 200 AND 299 THEN 'Exitoso'
            WHEN response BETWEEN 300 AND 399 THEN 'Redireccion'
            WHEN response BETWEEN 400 AND 499 THEN 'Error cliente'
            WHEN response BETWEEN 500 AND 599 THEN 'Error servidor'
            ELSE 'Otro' END AS status_class,
       CASE WHEN contains(url, '.gif') THEN 'gif' WHEN contains(url, '.jpg') THEN 'jpg'
            WHEN contains(url, '.jpeg') THEN 'jpeg' WHEN contains(url, '.html') THEN 'html'
            WHEN contains(url, '.htm') THEN 'htm' WHEN contains(url, '.txt') THEN 'txt'
            WHEN contains(url, '.mpg') THEN 'mpg' WHEN contains(url, '.zip') THEN 'zip'
            ELSE 'otro' END AS resource_type,
       CAST(hour(datetime) AS INTEGER) AS hour,
       CAST(dayofweek(datetime) + 1 AS INTEGER) AS weekday,
       ['Domingo','Lunes','Martes','Miercoles','Jueves','Viernes','Sabado'][dayofweek(datetime) + 1]
         AS weekday_name
FROM clean_log
"""
