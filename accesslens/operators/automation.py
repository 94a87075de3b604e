"""Telling crawlers, pollers and scanners from people by how they make requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import is_error, resource_type

#: Rates and shares are judged from so many requests on.
ENOUGH = 50


def automated_clients(df: DataFrame) -> DataFrame:
    """One row per host with the signs of automation in its requests.

    ``signs`` lists, in this order, those that a person's browsing does not show:

    * ``robots``: it asked for ``/robots.txt``;
    * ``sleepless``: on the days it was seen, at least three, it was active in 20 hours or more on average;
    * ``steady``: at least 4 requests an active hour in 12 hours or more, with a deviation below a quarter of that;
    * ``bare_pages``: it read at least 50 pages with fewer than one image to ten of them;
    * ``probing``: at least 50 requests, half of them errors;
    * ``heads``: at least 50 requests, half of them ``HEAD``.

    ``automated`` is true if there is any.  A proxy that many people share can
    be sleepless too.  ``requests``, ``active_days`` and ``active_hours`` say how
    much there was to judge by; requests without a time count in none of the
    hours.

    Requests are first counted per host and hour, so a busy host costs a task no
    more than 24 rows a day.
    """
    kind = resource_type("url")
    hours = df.groupBy("host", F.date_trunc("HOUR", F.col("datetime")).cast("timestamp_ntz").alias("hour")).agg(
        F.count("*").alias("n"),
        F.count_if(is_error("response")).alias("errors"),
        F.count_if(F.col("method") == "HEAD").alias("heads"),
        F.count_if(kind.isin("html", "htm")).alias("pages"),
        F.count_if(kind.isin("gif", "jpg", "jpeg")).alias("images"),
        F.count_if(F.substring_index("url", "?", 1) == "/robots.txt").alias("robots"),
    )
    timed = F.when(F.col("hour").isNotNull(), F.col("n"))
    hosts = hours.groupBy("host").agg(
        *(F.sum(c).alias(c) for c in ("n", "errors", "heads", "pages", "images", "robots")),
        F.count_distinct(F.to_date("hour")).alias("active_days"),
        F.count("hour").alias("active_hours"),
        F.avg(timed).alias("rate"),
        F.stddev_pop(timed).alias("deviation"),
    )
    enough = F.col("n") >= ENOUGH
    signs = {
        "robots": F.col("robots") > 0,
        "sleepless": (F.col("active_days") >= 3) & (F.col("active_hours") >= 20 * F.col("active_days")),
        "steady": (F.col("active_hours") >= 12) & (F.col("rate") >= 4) & (4 * F.col("deviation") < F.col("rate")),
        "bare_pages": (F.col("pages") >= ENOUGH) & (10 * F.col("images") < F.col("pages")),
        "probing": enough & (2 * F.col("errors") >= F.col("n")),
        "heads": enough & (2 * F.col("heads") >= F.col("n")),
    }
    found = F.array_compact(F.array(*(F.when(shown, F.lit(name)) for name, shown in signs.items())))
    return hosts.select(
        "host", F.col("n").alias("requests"), "active_days", "active_hours", found.alias("signs"), (F.size(found) > 0).alias("automated")
    )


def without_automated_clients(df: DataFrame) -> DataFrame:
    """The requests of hosts that show no sign of automation, for reports on people."""
    machines = automated_clients(df).where("automated").select("host")
    return df.join(machines, "host", "left_anti").select(*df.columns)


# Standard SQL statement of automated_clients over a view named clean_log (DuckDB).
AUTOMATED_CLIENTS_SQL = """
WITH typed AS (
  SELECT *, contains(url, '.gif') OR contains(url, '.jpg') OR contains(url, '.jpeg') AS image FROM clean_log),
hours AS (
  SELECT host, date_trunc('hour', datetime) AS hour, count(*) AS n,
         count(*) FILTER (WHERE response >= 400) AS errors, count(*) FILTER (WHERE method = 'HEAD') AS heads,
         count(*) FILTER (WHERE contains(url, '.htm') AND NOT image) AS pages,
         count(*) FILTER (WHERE image) AS images,
         count(*) FILTER (WHERE split_part(url, '?', 1) = '/robots.txt') AS robots
  FROM typed GROUP BY 1, 2),
hosts AS (
  SELECT host, sum(n) AS n, sum(errors) AS errors, sum(heads) AS heads, sum(pages) AS pages, sum(images) AS images,
         sum(robots) AS robots, count(DISTINCT CAST(hour AS DATE)) AS days, count(hour) AS hours,
         avg(n) FILTER (WHERE hour IS NOT NULL) AS rate, stddev_pop(n) FILTER (WHERE hour IS NOT NULL) AS deviation
  FROM hours GROUP BY host),
judged AS (
  SELECT *, list_filter([
    CASE WHEN robots > 0 THEN 'robots' END,
    CASE WHEN days >= 3 AND hours >= 20 * days THEN 'sleepless' END,
    CASE WHEN hours >= 12 AND rate >= 4 AND 4 * deviation < rate THEN 'steady' END,
    CASE WHEN pages >= 50 AND 10 * images < pages THEN 'bare_pages' END,
    CASE WHEN n >= 50 AND 2 * errors >= n THEN 'probing' END,
    CASE WHEN n >= 50 AND 2 * heads >= n THEN 'heads' END], lambda x: x IS NOT NULL) AS signs FROM hosts)
SELECT host, CAST(n AS BIGINT) AS requests, CAST(days AS BIGINT) AS active_days, CAST(hours AS BIGINT) AS active_hours,
       signs, len(signs) > 0 AS automated
FROM judged
"""
