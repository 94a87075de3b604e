"""How visitors move through the site: page to page, and where visits begin and end.

A page view is a request for an ``html`` or ``htm`` resource, whatever its
status.  A visit ends when its host views no page for longer than the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import resource_type
from accesslens.operators.sessions import DEFAULT_GAP_SECONDS

PAGE_TYPES = ("html", "htm")
_EPOCH = "1970-01-01 00:00:00"


def page_views(df: DataFrame) -> DataFrame:
    """The requests for pages that have a time."""
    return df.where(F.col("datetime").isNotNull() & resource_type("url").isin(*PAGE_TYPES))


def _move(from_url: Column, to_url: Column, moves: Column | int = 1) -> Column:
    moves = moves if isinstance(moves, Column) else F.lit(moves)
    return F.struct(from_url.alias("from_url"), to_url.alias("to_url"), moves.cast("bigint").alias("moves"))


def page_flow(df: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Moves from page to page within visits: ``from_url``, ``to_url``, ``moves``.

    Each host's page views follow each other by time, then by URL.  A visit
    begins with a move from NULL and ends with a move to NULL; a repeated view is
    a move from a page to itself.

    Hosts are cut into time ranges as long as the gap, so no visit ends within
    a range and a busy host is spread over many tasks.  Only the first and last
    view of each range are then ordered per host.
    """
    since = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("datetime"))
    seen = page_views(df).select("host", "url", "datetime", F.floor(since / gap_seconds).alias("range"))

    views = seen.groupBy("host", "range", "datetime", "url").agg(F.count("*").alias("views"))
    following = F.lead("url").over(Window.partitionBy("host", "range").orderBy("datetime", "url"))
    url, null = F.col("url"), F.lit(None).cast("string")
    inside = views.withColumn("next", following).select(
        F.inline(
            F.array_compact(
                F.array(
                    F.when(F.col("views") > 1, _move(url, url, F.col("views") - 1)),
                    F.when(F.col("next").isNotNull(), _move(url, F.col("next"))),
                )
            )
        )
    )

    view = F.struct("datetime", "url")
    ranges = seen.groupBy("host", "range").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    by_host = Window.partitionBy("host").orderBy("range")
    ends = ranges.select(
        "first", "last", F.lag("last").over(by_host).alias("before"), F.lead("range").over(by_host).isNull().alias("ends")
    )
    pause = F.timestamp_diff("SECOND", F.col("before.datetime"), F.col("first.datetime"))
    same_visit = F.coalesce(pause <= gap_seconds, F.lit(False))
    first, last, before = F.col("first.url"), F.col("last.url"), F.col("before.url")
    between = ends.select(
        F.inline(
            F.array_compact(
                F.array(
                    _move(F.when(same_visit, before), first),
                    F.when(F.col("before").isNotNull() & ~same_visit, _move(before, null)),
                    F.when(F.col("ends"), _move(last, null)),
                )
            )
        )
    )
    return inside.union(between).groupBy("from_url", "to_url").agg(F.sum("moves").alias("moves"))


# Standard SQL statement of page_flow over a view named clean_log (DuckDB),
# computed directly on the ordered page views of each host.
PAGE_FLOW_SQL = """
WITH typed AS (
  SELECT host, url, datetime,
         CASE WHEN contains(url, '.gif') OR contains(url, '.jpg') OR contains(url, '.jpeg') THEN 'image'
              WHEN contains(url, '.htm') THEN 'page' END AS kind
  FROM clean_log WHERE datetime IS NOT NULL),
linked AS (
  SELECT url, datetime,
         lag(url) OVER w AS prev_url, lag(datetime) OVER w AS prev_at,
         lead(datetime) OVER w AS next_at
  FROM typed WHERE kind = 'page'
  WINDOW w AS (PARTITION BY host ORDER BY datetime, url)),
moves AS (
  SELECT CASE WHEN date_diff('second', prev_at, datetime) <= 1800 THEN prev_url END AS from_url, url AS to_url
  FROM linked
  UNION ALL
  SELECT url, NULL FROM linked WHERE next_at IS NULL OR date_diff('second', datetime, next_at) > 1800)
SELECT from_url, to_url, CAST(count(*) AS BIGINT) AS moves FROM moves GROUP BY from_url, to_url
"""
