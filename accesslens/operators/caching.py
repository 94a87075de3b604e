"""What a shared cache in front of the site would answer itself."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def cache_savings(df: DataFrame, lifetime_seconds: int = 60 * 60) -> DataFrame:
    """Requests, cache hits and bytes saved per URL: ``url``, ``requests``, ``hits``, ``saved_bytes``.

    Successful GET requests with a time count.  The cache starts empty, has room
    for everything and keeps a response for ``lifetime_seconds`` after it was
    fetched; hits don't prolong that.  Of the requests in the second of a fetch
    the largest is the fetch.  A total beyond the 64-bit range is NULL.

    Whether a request is a hit depends on the one before, so each URL is walked
    in order of time.  The walk sees one row per URL and second and holds one
    time, so even the busiest URL costs no more than the seconds of the log.
    """
    at = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("datetime"))
    seconds = (
        df.where((F.col("method") == "GET") & (F.col("response") == 200) & F.col("datetime").isNotNull())
        .groupBy("url", at.alias("at"))
        .agg(
            F.count("*").alias("requests"),
            F.sum(F.col("bytes").cast("decimal(38,0)")).alias("total"),
            F.max("bytes").alias("largest"),
        )
    )

    def mark_fetches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        url, expires = None, 0
        for batch in batches:
            fetched = []
            for this, second in zip(batch["url"].to_pylist(), batch["at"].to_pylist()):
                fetched.append(this != url or second >= expires)
                if fetched[-1]:
                    url, expires = this, second + lifetime_seconds
            yield batch.append_column("fetched", pa.array(fetched, pa.bool_()))

    marked = (
        seconds.repartition("url")
        .sortWithinPartitions("url", "at")
        .mapInArrow(mark_fetches, "url string, at long, requests long, total decimal(38,0), largest long, fetched boolean")
    )
    saved = F.coalesce("total", F.lit(0)) - F.when(F.col("fetched"), F.coalesce("largest", F.lit(0))).otherwise(0)
    return marked.groupBy("url").agg(
        F.sum("requests").alias("requests"),
        (F.sum("requests") - F.count_if("fetched")).alias("hits"),
        F.sum(saved.cast("decimal(38,0)")).try_cast("bigint").alias("saved_bytes"),
    )
