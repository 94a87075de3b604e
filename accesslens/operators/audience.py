"""Reports on the audience: who comes back, what changed, which sections are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import is_error


def client_retention(*logs: DataFrame) -> DataFrame:
    """How many clients first seen in a month come back in each later month.

    The logs count as one history.  A host's cohort is the month of its first
    request.  One row per cohort and month with any of its clients:
    ``cohort_month``, ``months_later``, ``clients`` and ``retained_pct`` of the
    cohort.  Requests without a time are left out.

    Each host is reduced to its set of active months in one aggregate, inside
    the scan tasks first, so a busy host costs no more than a quiet one.
    """
    month = (12 * F.year("datetime") + F.month("datetime") - 1).alias("month")
    seen = None
    for log in logs:
        part = log.where(F.col("datetime").isNotNull()).select("host", month)
        seen = part if seen is None else seen.union(part)
    hosts = seen.groupBy("host").agg(F.collect_set("month").alias("months"))
    active = hosts.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count("*").alias("clients"))
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("clients"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        "clients",
        (100.0 * F.col("clients") / everyone).alias("retained_pct"),
    )


# Standard SQL statement of client_retention over the views request_table,
# clean_log and reloaded_export (DuckDB).
CLIENT_RETENTION_SQL = """
WITH seen AS (
  SELECT DISTINCT host, CAST(date_trunc('month', datetime) AS DATE) AS month FROM (
    SELECT host, datetime FROM request_table UNION ALL SELECT host, datetime FROM clean_log
    UNION ALL SELECT host, datetime FROM reloaded_export) WHERE datetime IS NOT NULL),
cohorts AS (SELECT host, month, min(month) OVER (PARTITION BY host) AS cohort FROM seen),
counts AS (SELECT cohort, month, count(*) AS clients FROM cohorts GROUP BY cohort, month)
SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, c.month) AS INTEGER) AS months_later,
       CAST(c.clients AS BIGINT) AS clients, 100.0::DOUBLE * c.clients / a.clients AS retained_pct
FROM counts c JOIN counts a ON a.cohort = c.cohort AND a.month = c.cohort
"""


def compare_url_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each URL's requests and errors in two logs, to find pages that appeared, vanished or broke.

    One row per URL of either log: requests, errors and the percentage of all
    requests of that log, before and after.  A URL that a log lacks has 0
    there; the shares of a log without any rows are NULL.

    The two logs are tagged and counted in one aggregate, so no join is needed
    and a hot URL is counted inside the scan tasks.
    """
    both = before.select("url", is_error("response").alias("error"), F.lit(False).alias("later")).union(
        after.select("url", is_error("response"), F.lit(True))
    )

    def figures(name: str, here: Column, log: DataFrame) -> list[Column]:
        requests = F.count_if(here)
        share = F.try_divide(100.0 * requests, log.agg(F.count("*")).scalar())
        return [
            requests.alias(f"requests_{name}"),
            F.count_if(here & F.col("error")).alias(f"errors_{name}"),
            share.alias(f"share_{name}"),
        ]

    return both.groupBy("url").agg(*figures("before", ~F.col("later"), before), *figures("after", F.col("later"), after))


# Standard SQL statement of compare_url_periods over the views request_table
# and clean_log (DuckDB).
COMPARE_URL_PERIODS_SQL = """
WITH b AS (SELECT url, count(*) AS n, count(*) FILTER (WHERE response >= 400) AS e FROM request_table GROUP BY url),
a AS (SELECT url, count(*) AS n, count(*) FILTER (WHERE response >= 400) AS e FROM clean_log GROUP BY url)
SELECT url, CAST(coalesce(b.n, 0) AS BIGINT) AS requests_before, CAST(coalesce(b.e, 0) AS BIGINT) AS errors_before,
       100.0::DOUBLE * coalesce(b.n, 0) / nullif((SELECT sum(n) FROM b), 0) AS share_before,
       CAST(coalesce(a.n, 0) AS BIGINT) AS requests_after, CAST(coalesce(a.e, 0) AS BIGINT) AS errors_after,
       100.0::DOUBLE * coalesce(a.n, 0) / nullif((SELECT sum(n) FROM a), 0) AS share_after
FROM b FULL JOIN a USING (url)
"""


def section_traffic(df: DataFrame) -> DataFrame:
    """Requests, bytes and distinct hosts of each section of the site, at every depth.

    A section is a beginning of a request's path (the URL up to ``?``) that ends
    in ``/``; a request counts in each of its sections, and a path without ``/``
    in none.

    Requests are first reduced to one row per deepest section and host, and
    only these are counted again in the sections above, so the root never
    gathers all requests in one task.
    """
    folder = F.regexp_extract(F.substring_index("url", "?", 1), r"(?s)^(.*/)", 1)
    visits = (
        df.groupBy(folder.alias("folder"), "host")
        .agg(F.count("*").alias("requests"), F.sum(F.col("bytes").cast("decimal(38,0)")).alias("total"))
        .where("folder != ''")
    )
    depths = F.sequence(F.lit(1), F.length("folder") - F.length(F.replace("folder", F.lit("/"), F.lit(""))))
    sections = F.transform(
        depths,
        lambda n: F.struct(
            F.concat(F.call_function("substring_index", "folder", F.lit("/"), n), F.lit("/")).alias("section"),
            n.alias("depth"),
        ),
    )
    return (
        visits.select("host", "requests", "total", F.inline(sections))
        .groupBy("section", "depth", "host")
        .agg(F.sum("requests").alias("requests"), F.sum("total").alias("total"))
        .groupBy("section", "depth")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("total").try_cast("bigint").alias("total_bytes"),
            F.count("*").alias("distinct_hosts"),
        )
    )


# Standard SQL statement of section_traffic over a view named clean_log (DuckDB).
SECTION_TRAFFIC_SQL = """
WITH paths AS (SELECT host, bytes, string_split(split_part(url, '?', 1), '/') AS parts FROM clean_log),
placed AS (
  SELECT host, bytes, parts, unnest(range(1, len(parts))) AS depth FROM paths)
SELECT array_to_string(parts[1:depth], '/') || '/' AS section, CAST(depth AS INTEGER) AS depth,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(count(DISTINCT host) AS BIGINT) AS distinct_hosts
FROM placed GROUP BY 1, 2
"""
