"""Client visits: each host's requests split at gaps of inactivity.

A visit (session) of a host is a run of its requests in which no two
consecutive requests are more than ``gap_seconds`` apart.  Ordering all of a
host's requests in one task would put a very busy client (a proxy, a
crawler) wholly in one task, so the job first aggregates each host's
requests into buckets of ``gap_seconds``: two requests in one bucket are
less than the gap apart, so no split falls inside a bucket, and the split
points are exactly the gaps between consecutive non-empty buckets.  The
per-host ordering then runs on one row per active bucket, a number bounded
by the time span of the log rather than by the host's request count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 30 * 60

_EPOCH = "1970-01-01 00:00:00"


def _seconds_between(start, end):
    return F.timestamp_diff("SECOND", start, end)


def host_sessions(df: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per visit: host, first and last request time, requests, bytes, duration.

    Requests without a time belong to no visit.  ``duration_seconds`` is the
    time from the first to the last request of the visit.  A gap of exactly
    ``gap_seconds`` does not split a visit; a longer one does.
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    timed = df.where(F.col("datetime").isNotNull()).select(
        "host",
        "datetime",
        "bytes",
        F.floor(_seconds_between(epoch, F.col("datetime")) / gap_seconds).alias("bucket"),
    )
    buckets = timed.groupBy("host", "bucket").agg(
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
        F.count(F.lit(1)).alias("requests"),
        F.try_sum("bytes").alias("total_bytes"),
    )
    by_host = Window.partitionBy("host").orderBy("bucket")
    previous_end = F.lag("last_at").over(by_host)
    starts_visit = previous_end.isNull() | (
        _seconds_between(previous_end, F.col("first_at")) > gap_seconds
    )
    numbered = buckets.withColumn(
        "visit",
        F.sum(starts_visit.cast("int")).over(
            by_host.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return (
        numbered.groupBy("host", "visit")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.try_sum("total_bytes").alias("total_bytes"),
        )
        .select(
            "host",
            "session_start",
            "session_end",
            "requests",
            "total_bytes",
            _seconds_between(F.col("session_start"), F.col("session_end")).alias(
                "duration_seconds"
            ),
        )
    )


# Standard SQL statement of host_sessions over a view named clean_log (DuckDB),
# computed directly on the ordered requests of each host.  The running sum
# uses a RANGE frame so requests at the same instant share their visit.
HOST_SESSIONS_SQL = """
SELECT host, min(datetime) AS session_start, max(datetime) AS session_end,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(date_diff('second', min(datetime), max(datetime)) AS BIGINT) AS duration_seconds
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, datetime) > 1800
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY host ORDER BY datetime
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM (SELECT host, datetime, bytes,
               lag(datetime) OVER (PARTITION BY host ORDER BY datetime) AS prev
        FROM clean_log WHERE datetime IS NOT NULL))
GROUP BY host, visit
"""
