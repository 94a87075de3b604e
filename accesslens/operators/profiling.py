"""Profiling the raw log: statistics, audits, losses, copies and previews.

Each profile is a single aggregate over the raw text, reshaped into one row
per column with ``inline``, so the log is scanned once whatever its width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import lenient_int, percent
from accesslens.operators.cleaning import has_required
from accesslens.schema import INDEX_COLUMN, SIZE_SENTINEL

# Number text for the mean and deviation, after trimming spaces: a sign,
# digits with an optional fraction (or a bare fraction), and an optional
# exponent.  NaN, Infinity and other text are skipped.
_NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Columns audited for unparsable integers, with the integer type each holds.
INTEGER_COLUMNS = {"time": "bigint", "response": "int", "bytes": "bigint"}


def _as_number(c: str):
    t = F.trim(F.col(c))
    # The first character rules out most text (hosts, paths) before the
    # pattern would scan a long value.
    starts_like_number = F.substring(t, 1, 1).isin(*"+-.0123456789")
    number = F.when(starts_like_number & t.rlike(_NUMBER_TEXT), t.try_cast("double"))
    # Numbers beyond the double range would turn the mean into infinity.
    return F.when(F.abs(number) < float("inf"), number)


def describe_log(df: DataFrame) -> DataFrame:
    """Per column of a text log: rows, non-NULL count, mean, deviation, min, max.

    ``mean`` and ``stddev`` (sample) cover the values that read as numbers;
    ``min_value`` and ``max_value`` compare the text in code-point order.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        num = _as_number(c)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(num).alias(f"m{i}"),
            F.stddev_samp(num).alias(f"s{i}"),
            F.min(F.col(c).cast("string")).alias(f"lo{i}"),
            F.max(F.col(c).cast("string")).alias(f"hi{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"n{i}").alias("non_null"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def column_audit(
    df: DataFrame,
    int_cols: dict[str, str] | None = None,
    sentinel: str = SIZE_SENTINEL,
) -> DataFrame:
    """Per column: position, type and counts of NULL, sentinel and unparsable values.

    A value is unparsable when its column is one of ``int_cols``, it is
    neither NULL nor the sentinel, and the lenient integer rule gives NULL.
    """
    int_cols = INTEGER_COLUMNS if int_cols is None else int_cols
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        aggs.append(F.count_if(c.cast("string") == sentinel).alias(f"s{i}"))
        if field.name in int_cols:
            bad = c.isNotNull() & (c.cast("string") != sentinel) & lenient_int(
                c.cast("string"), int_cols[field.name]
            ).isNull()
            aggs.append(F.count_if(bad).alias(f"u{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"u{i}"))
        rows.append(
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"z{i}").alias("null_count"),
                F.col(f"s{i}").alias("sentinel_count"),
                F.col(f"u{i}").alias("unparsable_count"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row: rows before and after cleaning, rows removed and percent removed.

    Both counts come from one aggregate over the raw log.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(has_required()).alias("rows_out")
    )
    return loss_metrics(counts)


def loss_metrics(counts: DataFrame) -> DataFrame:
    """Add ``rows_removed`` and ``removed_pct`` to ``rows_in`` and ``rows_out``."""
    removed = F.col("rows_in") - F.col("rows_out")
    return counts.select(
        "rows_in",
        "rows_out",
        removed.alias("rows_removed"),
        percent(removed, "rows_in", 2).alias("removed_pct"),
    )


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, identical in every column, with ``copies``.

    One scan and one shuffle; the map-side partial count collapses copies, so
    a row delivered very often stays small.  NULL equals NULL.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")


def preview_raw_log(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` raw rows with the smallest index read as an integer.

    Index values that are not integers sort after all integer ones, by
    text.  Computed as a distributed top-k, so only k rows per task move.
    """
    idx = F.col(INDEX_COLUMN)
    # Integers of any length compare by sign, then number of digits, then digits.
    digits = F.when(idx.rlike(r"^[+-]?[0-9]+\z"), F.regexp_replace(idx, "^[+-]?0*", ""))
    negative = idx.startswith("-")
    size = F.when(negative, -F.length(digits)).otherwise(F.length(digits))
    return raw.orderBy(
        size.asc_nulls_last(), F.when(negative, digits).desc_nulls_last(), digits.asc(), idx.asc_nulls_last()
    ).limit(k)


# Standard SQL statements of the profiles over a view named access_log, for
# tests that run them in DuckDB.
CLEANING_REPORT_SQL = """
SELECT rows_in, rows_out, rows_in - rows_out AS rows_removed,
       CASE WHEN rows_in > 0 THEN
         CAST((CAST(rows_in - rows_out AS HUGEINT) * 20000 + rows_in) // (2 * rows_in) AS DOUBLE) / 100
       END AS removed_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS rows_in,
             CAST(count(*) FILTER (WHERE host IS NOT NULL AND url IS NOT NULL AND response IS NOT NULL)
                  AS BIGINT) AS rows_out
      FROM access_log)
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT _c0, host, time, method, url, response, bytes, CAST(count(*) AS BIGINT) AS copies
FROM access_log GROUP BY ALL HAVING count(*) >= 2
"""

PREVIEW_RAW_LOG_SQL = r"""
SELECT _c0, host, time, method, url, response, bytes FROM access_log
ORDER BY CASE WHEN regexp_full_match(_c0, '[+-]?[0-9]+') THEN TRY_CAST(_c0 AS DECIMAL(38,0)) END
         NULLS LAST, _c0
LIMIT 10
"""


def _audit_sql_part(i: int, name: str, int_type: str | None) -> str:
    bad = (
        f"count(*) FILTER (WHERE {name} IS NOT NULL AND {name} <> '-' AND TRY_CAST("
        f"regexp_extract({name}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS {int_type}) IS NULL)"
        if int_type
        else "0"
    )
    return (
        f"SELECT {i} AS ordinal, '{name}' AS column_name, 'string' AS data_type, "
        f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) FILTER (WHERE {name} = '-') AS BIGINT) AS sentinel_count, "
        f"CAST({bad} AS BIGINT) AS unparsable_count FROM access_log"
    )


COLUMN_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit_sql_part(i + 1, name, t)
    for i, (name, t) in enumerate(
        [
            ("_c0", None),
            ("host", None),
            ("time", "BIGINT"),
            ("method", None),
            ("url", None),
            ("response", "INTEGER"),
            ("bytes", "BIGINT"),
        ]
    )
)


def _describe_sql_part(name: str) -> str:
    num = (
        f"CASE WHEN regexp_full_match(trim({name}, ' '), "
        f"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({name}, ' ') AS DOUBLE) END"
    )
    return (
        f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count({name}) AS BIGINT) AS non_null, avg({num}) AS mean, "
        f"stddev_samp({num}) AS stddev, min({name}) AS min_value, max({name}) AS max_value "
        f"FROM access_log"
    )


DESCRIBE_LOG_SQL = "\nUNION ALL\n".join(
    _describe_sql_part(c) for c in ("_c0", "host", "time", "method", "url", "response", "bytes")
)
