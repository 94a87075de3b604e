"""Rankings: the k largest groups, overall or per calendar day.

A global ranking aggregates first and then keeps the top k with
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k merged
in one small step (``TakeOrderedAndProject``): only k rows per partition
ever move.  Ties break by the group key, ascending in code-point order, so
results are deterministic.  Per-day rankings use ``row_number`` over a
window partitioned by day with a filter on the rank; Spark pushes a partial
``WindowGroupLimit`` below the shuffle, so each task sends at most k rows
per day and no day's groups gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import is_error, percent
from accesslens.operators.filters import error_requests, min_support, requests_with_body


def _order(by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def sort_report(
    df: DataFrame,
    by: Sequence[str],
    descending: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Order a whole report by ``by`` (descending on request), then ``tie_break``.

    NULLs come first ascending and last descending.
    """
    keys = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in by]
    return df.orderBy(*keys, *[F.col(c).asc_nulls_first() for c in tie_break])


def top_k(df: DataFrame, order: Sequence[Column | str], k: int = 10) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, computed as a distributed top-k."""
    return df.orderBy(*_order(order)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: Sequence[Column | str],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, numbered 1 to k."""
    w = Window.partitionBy(group).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_urls(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs, of any status, compared as exact text."""
    return top_k(_count_by(df, "url", "requests"), [F.desc("requests"), F.asc("url")], k)


def top_hosts(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client hosts with the most requests."""
    return top_k(_count_by(df, "host", "requests"), [F.desc("requests"), F.asc("host")], k)


def top_error_hosts(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client hosts with the most error responses (a count, not a rate)."""
    return top_k(
        _count_by(error_requests(df), "host", "errors"), [F.desc("errors"), F.asc("host")], k
    )


def top_error_urls(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs with the most error responses, status 400 and above."""
    return top_k(
        _count_by(error_requests(df), "url", "errors"), [F.desc("errors"), F.asc("url")], k
    )


def top_urls_by_avg_bytes(df: DataFrame, k: int = 10, more_than: int = 5) -> DataFrame:
    """The ``k`` URLs with the largest mean response size.

    Only responses with a body (size above 0) count, both for the mean,
    rounded half-up to 2 decimals before ranking, and for the support:
    a URL needs more than ``more_than`` of them.
    """
    grouped = min_support(
        requests_with_body(df)
        .groupBy("url")
        .agg(F.round(F.avg("bytes"), 2).alias("avg_bytes"), F.count("url").alias("requests")),
        "requests",
        more_than,
    )
    return top_k(grouped, [F.desc("avg_bytes"), F.asc("url")], k)


def _bytes_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.try_sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("requests")
    )


def top_urls_by_total_bytes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs that served the most bytes; NULL totals rank last."""
    return top_k(_bytes_by(df, "url"), [F.desc_nulls_last("total_bytes"), F.asc("url")], k)


def top_hosts_by_bytes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client hosts that received the most bytes; NULL totals rank last."""
    return top_k(_bytes_by(df, "host"), [F.desc_nulls_last("total_bytes"), F.asc("host")], k)


def top_error_rate_hosts(df: DataFrame, k: int = 10, more_than: int = 5) -> DataFrame:
    """The ``k`` hosts with the highest error percent among hosts with more than ``more_than`` requests.

    Ranked by the percent rounded to 2 decimals, then errors, then host.
    """
    counts = df.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error("response")).alias("errors")
    )
    grouped = min_support(counts, "requests", more_than).withColumn(
        "error_pct", percent("errors", "requests", 2)
    )
    return top_k(grouped, [F.desc("error_pct"), F.desc("errors"), F.asc("host")], k)


def _top_per_day(df: DataFrame, key: str, k: int) -> DataFrame:
    daily = (
        df.where(F.col("datetime").isNotNull())
        .groupBy(F.to_date("datetime").alias("log_date"), key)
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k_per_group(daily, "log_date", [F.desc("requests"), F.asc(key)], k)


def top_urls_per_day(df: DataFrame, k: int = 10) -> DataFrame:
    """For each calendar day, the ``k`` most requested URLs with their rank."""
    return _top_per_day(df, "url", k)


def top_hosts_per_day(df: DataFrame, k: int = 10) -> DataFrame:
    """For each calendar day, the ``k`` client hosts with the most requests."""
    return _top_per_day(df, "host", k)


def approx_top_urls(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs, for callers who would accept an estimate.

    The counts are exact: a map-side partial count and a distributed top-k
    scale further than merging one frequent-items sketch per task.
    """
    return top_urls(df, k)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Take ``n`` rows; which rows is unspecified unless ``order_by`` is given."""
    return df.orderBy(*_order(order_by)).limit(n) if order_by else df.limit(n)


# Standard SQL statements of the rankings, over a view named clean_log; tests
# run them in DuckDB.
TOP_URLS_SQL = """
SELECT url, CAST(count(*) AS BIGINT) AS requests FROM clean_log GROUP BY url
ORDER BY requests DESC, url LIMIT 10
"""

TOP_HOSTS_SQL = """
SELECT host, CAST(count(*) AS BIGINT) AS requests FROM clean_log GROUP BY host
ORDER BY requests DESC, host LIMIT 10
"""

TOP_ERROR_HOSTS_SQL = """
SELECT host, CAST(count(*) AS BIGINT) AS errors FROM clean_log WHERE response >= 400
GROUP BY host ORDER BY errors DESC, host LIMIT 10
"""

TOP_ERROR_URLS_SQL = """
SELECT url, CAST(count(*) AS BIGINT) AS errors FROM clean_log WHERE response >= 400
GROUP BY url ORDER BY errors DESC, url LIMIT 10
"""

TOP_URLS_BY_AVG_BYTES_SQL = """
SELECT url, CAST((200 * s + n) // (2 * n) AS DOUBLE) / 100 AS avg_bytes, n AS requests
FROM (SELECT url, CAST(sum(bytes) AS HUGEINT) AS s, CAST(count(url) AS BIGINT) AS n
      FROM clean_log WHERE bytes > 0 GROUP BY url HAVING count(url) > 5)
ORDER BY avg_bytes DESC, url LIMIT 10
"""

TOP_URLS_BY_TOTAL_BYTES_SQL = """
SELECT url, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(count(*) AS BIGINT) AS requests
FROM clean_log GROUP BY url ORDER BY total_bytes DESC NULLS LAST, url LIMIT 10
"""

TOP_HOSTS_BY_BYTES_SQL = """
SELECT host, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(count(*) AS BIGINT) AS requests
FROM clean_log GROUP BY host ORDER BY total_bytes DESC NULLS LAST, host LIMIT 10
"""

TOP_ERROR_RATE_HOSTS_SQL = """
SELECT host, requests, errors,
       CAST((CAST(errors AS HUGEINT) * 20000 + requests) // (2 * requests) AS DOUBLE) / 100 AS error_pct
FROM (SELECT host, CAST(count(*) AS BIGINT) AS requests,
             CAST(count(*) FILTER (WHERE response >= 400) AS BIGINT) AS errors
      FROM clean_log GROUP BY host HAVING count(*) > 5)
ORDER BY error_pct DESC, errors DESC, host LIMIT 10
"""

TOP_URLS_PER_DAY_SQL = """
SELECT log_date, url, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT log_date, url, requests,
         row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, url) AS rank
  FROM (SELECT CAST(datetime AS DATE) AS log_date, url, CAST(count(*) AS BIGINT) AS requests
        FROM clean_log WHERE datetime IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

TOP_HOSTS_PER_DAY_SQL = """
SELECT log_date, host, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT log_date, host, requests,
         row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, host) AS rank
  FROM (SELECT CAST(datetime AS DATE) AS log_date, host, CAST(count(*) AS BIGINT) AS requests
        FROM clean_log WHERE datetime IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""
