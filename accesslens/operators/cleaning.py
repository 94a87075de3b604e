"""Cleaning: from the raw all-text log to the typed clean log.

Cleaning is one narrow stage: it drops the index column, keeps the rows that
have a host, a URL and a status, and types status, size and time.  It never
shuffles, never removes repeated rows, and never raises on malformed text
(whatever the ANSI setting): malformed numbers become NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import epoch_to_wallclock, lenient_int, wallclock_from_text
from accesslens.schema import (
    CLEAN_COLUMNS,
    INDEX_COLUMN,
    RAW_SCHEMA,
    REQUIRED_FIELDS,
    SIZE_SENTINEL,
)


def drop_index(df: DataFrame, name: str = INDEX_COLUMN) -> DataFrame:
    """Remove the index column; a log without one passes unchanged."""
    return df.drop(name)


def has_required(cols: Iterable[str] = REQUIRED_FIELDS) -> Column:
    """Predicate: every listed field is non-NULL.  Blank text is not NULL."""
    cond = None
    for c in cols:
        p = F.col(c).isNotNull()
        cond = p if cond is None else cond & p
    return cond if cond is not None else F.lit(True)


def require_fields(df: DataFrame, cols: Iterable[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows in which every listed field is non-NULL.

    It runs on the raw text, before any cast, so a status such as ``bad``
    survives here and later becomes a NULL status rather than a removal.
    """
    return df.where(has_required(cols))


def parse_status(df: DataFrame) -> DataFrame:
    """Type ``response`` as int with the lenient integer rule."""
    return df.withColumn("response", lenient_int("response", "int"))


def parse_bytes(df: DataFrame, sentinel: str = SIZE_SENTINEL) -> DataFrame:
    """Type ``bytes`` as bigint: the sentinel means 0, other text is lenient."""
    size = F.col("bytes")
    return df.withColumn(
        "bytes", F.when(size == sentinel, F.lit(0).cast("bigint")).otherwise(lenient_int(size))
    )


def add_datetime(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Append ``datetime``: the wall clock in ``tz`` of the epoch in ``time``."""
    return df.withColumn("datetime", epoch_to_wallclock(lenient_int("time"), tz))


def clean_log(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clean a raw log: drop the index, require host, URL and status, type them.

    Returns the columns host, time, method, url (text copied exactly),
    response int, bytes bigint and datetime timestamp_ntz.  Rows are never
    deduplicated.  The plan is one projection and one filter over the scan,
    so Spark pushes the NULL filters into a Parquet reader and fuses the rest
    into one code-generated stage.
    """
    return (
        raw.transform(drop_index)
        .transform(require_fields)
        .transform(parse_status)
        .transform(parse_bytes)
        .transform(add_datetime, tz)
        .select(*CLEAN_COLUMNS)
    )


def typed_with_keep_flag(raw: DataFrame, tz: str = "UTC", flag: str = "keep") -> DataFrame:
    """The clean columns of every raw row plus a boolean ``flag``: would cleaning keep it.

    Filtering on ``flag`` gives exactly :func:`clean_log`.  Jobs use this
    form to count kept and removed rows in the same pass that writes them.
    """
    return (
        raw.transform(drop_index)
        .withColumn(flag, has_required())
        .transform(parse_status)
        .transform(parse_bytes)
        .transform(add_datetime, tz)
        .select(*CLEAN_COLUMNS, flag)
    )


# Clean columns that stay text.
TEXT_COLUMNS = ("host", "time", "method", "url")


def enforce_types(df: DataFrame) -> DataFrame:
    """Give a reloaded clean log its clean types without dropping any row.

    ``response`` and ``bytes`` take the lenient integer rule (so ``-`` gives
    NULL here) and ``datetime`` accepts ``yyyy-MM-dd HH:mm:ss`` text with a
    space or ``T``, an optional fraction and surrounding spaces.  Host,
    time, method and url are text.  Columns that already carry the clean
    type pass unchanged.
    """
    types = dict(df.dtypes)
    changes = {c: F.col(c).cast("string") for c in TEXT_COLUMNS if types.get(c) != "string"}
    if types.get("response") != "int":
        changes["response"] = lenient_int(F.col("response").cast("string"), "int")
    if types.get("bytes") != "bigint":
        changes["bytes"] = lenient_int(F.col("bytes").cast("string"), "bigint")
    if types.get("datetime") != "timestamp_ntz":
        changes["datetime"] = wallclock_from_text(F.col("datetime").cast("string"))
    return df.withColumns(changes).select(*CLEAN_COLUMNS) if changes else df.select(*CLEAN_COLUMNS)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that cleaning removes, each with its missing fields.

    ``missing`` lists, in the order host, url, response, the required fields
    that are NULL.  Together with :func:`clean_log`'s rows these rows make up
    the raw log exactly.
    """
    cols = [c for c in RAW_SCHEMA.fieldNames() if c in raw.columns]
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return raw.where(~has_required()).select(*cols, missing.alias("missing"))


# Standard SQL statement of clean_log over a view named access_log, for tests
# that run it in DuckDB.
CLEAN_LOG_SQL = r"""
SELECT host, time, method, url,
       TRY_CAST(regexp_extract(response, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) AS response,
       CASE WHEN bytes = '-' THEN CAST(0 AS BIGINT)
            ELSE TRY_CAST(regexp_extract(bytes, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT)
       END AS bytes,
       CASE WHEN secs BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(secs * 1000000) END AS datetime
FROM (
  SELECT *, TRY_CAST(regexp_extract(time, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT) AS secs
  FROM access_log
  WHERE host IS NOT NULL AND url IS NOT NULL AND response IS NOT NULL
) t
"""

# Standard SQL statement of reload_clean_log over a view named cleaned_export.
RELOAD_CLEAN_LOG_SQL = r"""
SELECT host, time, method, url,
       TRY_CAST(regexp_extract(response, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) AS response,
       TRY_CAST(regexp_extract(bytes, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT) AS bytes,
       TRY_CAST(regexp_extract(datetime,
                '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?) *$', 1)
                || ' ' ||
                regexp_extract(datetime,
                '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?) *$', 2)
                AS TIMESTAMP) AS datetime
FROM cleaned_export
"""

# Standard SQL statement of rejected_rows over a view named access_log.
REJECTED_ROWS_SQL = r"""
SELECT _c0, host, time, method, url, response, bytes,
       list_filter([CASE WHEN host IS NULL THEN 'host' END,
                    CASE WHEN url IS NULL THEN 'url' END,
                    CASE WHEN response IS NULL THEN 'response' END], lambda x: x IS NOT NULL) AS missing
FROM access_log
WHERE host IS NULL OR url IS NULL OR response IS NULL
"""
