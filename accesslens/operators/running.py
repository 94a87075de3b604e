"""Running values over a whole log, without one task that sees every row.

Rows are cut into ranges of their order.  A window runs within each range, and
what lies before the range comes from the totals of the ranges, which are added
up in the same way.  Ranges hold 65,536 order values, so four levels cover
every 64-bit order and no window sees more distinct values than that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import epoch_to_wallclock, lenient_int

_RANGE_BITS = 16
_FIRST = Window.unboundedPreceding


def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def running_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` of all rows whose ``order`` (bigint) is not above the row's own."""
    return _running(df, order, value, name, F.max, F.greatest, 64, Window.currentRow)


def running_sum(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows whose ``order`` (bigint) is not above the row's own."""
    return _running(df, order, value, name, F.sum, _plus, 64, Window.currentRow)


def _running(
    df: DataFrame, order: str, value: str, name: str, total: Callable, join: Callable, bits: int, last: int
) -> DataFrame:
    top = bits <= _RANGE_BITS
    part, key, sums, before = (f"__{c}{bits}" for c in ("range", "key", "sums", "before"))
    ranged = df.withColumn(part, F.lit(0) if top else F.shiftright(order, _RANGE_BITS))
    so_far = Window.partitionBy(part).orderBy(order).rangeBetween(_FIRST, last)
    found = ranged.withColumn(name, total(value).over(so_far))
    if top:
        return found.drop(part)
    ranges = ranged.groupBy(F.col(part).alias(key)).agg(total(value).alias(sums))
    ranges = _running(ranges, key, sums, before, total, join, bits - _RANGE_BITS, -1).drop(sums)
    joined = found.join(ranges, F.col(part) == F.col(key))
    return joined.withColumn(name, join(F.col(name), F.col(before))).drop(part, key, before)


def arrival_delays(raw: DataFrame) -> DataFrame:
    """How late requests arrive: one row per delay in whole minutes that occurs.

    ``_c0`` gives the order of arrival.  A request is late by the time between
    its own datetime and the latest one logged up to its arrival, so a request
    newer than all before it has no delay.  ``covered_pct`` is the percentage of
    requests that a stream catches if it waits that many minutes.  Rows without
    a readable ``_c0`` or time are left out; incomplete requests count.
    """
    timed = raw.select(
        lenient_int("_c0").alias("arrival"), epoch_to_wallclock(lenient_int("time")).alias("datetime")
    ).dropna()
    # Copies of a request collapse here, inside the scan tasks.
    arrived = timed.groupBy("arrival", "datetime").agg(F.count("*").alias("requests"))
    minutes = F.timestamp_diff("MINUTE", F.col("datetime"), F.col("latest"))
    late = (
        running_max(arrived, "arrival", "datetime", "latest")
        .groupBy(minutes.alias("minutes_late"))
        .agg(F.sum("requests").alias("requests"))
    )
    everyone = timed.agg(F.count("*")).scalar()
    return running_sum(late, "minutes_late", "requests", "covered").select(
        "minutes_late", "requests", (100.0 * F.col("covered") / everyone).alias("covered_pct")
    )


# Standard SQL statement of arrival_delays over a view named access_log (DuckDB).
ARRIVAL_DELAYS_SQL = r"""
WITH timed AS (
  SELECT TRY_CAST(regexp_extract(_c0, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT) AS arrival,
         TRY_CAST(regexp_extract(time, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT) AS secs
  FROM access_log),
late AS (
  SELECT max(secs) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - secs AS delay
  FROM timed WHERE arrival IS NOT NULL AND secs BETWEEN -62135596800 AND 253402300799)
SELECT CAST(delay // 60 AS BIGINT) AS minutes_late, CAST(count(*) AS BIGINT) AS requests,
       100.0::DOUBLE * sum(count(*)) OVER (ORDER BY delay // 60) / sum(count(*)) OVER () AS covered_pct
FROM late GROUP BY delay // 60
"""
