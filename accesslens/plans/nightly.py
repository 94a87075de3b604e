"""The nightly load: a delivered raw log into the request table, its quarantine and its daily summary.

One load appends to several tables and then commits them together, with one
entry in the batch ledger of the request table.  A load that stops anywhere
before leaves nothing that a reader sees, and a batch in the ledger is never
loaded again.

A table ``requests`` has these companions, each partitioned by load attempt:

* ``requests__quarantine``: incomplete raw rows with the names of their missing fields;
* ``requests__host_days``: each load's totals per day and host.  From these the
  summary of a day is refreshed, so old requests are not read again;
* ``requests__daily``: the summary of the whole table, as of each load;
* ``requests__loads``: what each load delivered, dropped, set aside and loaded.

Loads of different batches run one after the other; the same batch started
twice lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import is_error
from accesslens.operators.cleaning import add_datetime, has_required, parse_bytes, parse_status, rejected_rows
from accesslens.operators.copies import different_rows
from accesslens.schema import INDEX_COLUMN, RAW_FIELDS, RAW_SCHEMA
from accesslens.sources.catalog import (
    BATCH_COLUMN,
    append_attempt,
    commit_attempt,
    committed_rows,
    create_request_table,
    create_table,
    new_attempt,
)
from accesslens.sources.storage import new_location

_RAW = ", ".join(f"`{c}` string" for c in RAW_SCHEMA.fieldNames())
COMPANIONS = {
    "quarantine": f"{_RAW}, missing array<string>",
    "host_days": "log_date date, host string, requests bigint, errors bigint, total_bytes decimal(38,0)",
    "daily": "log_date date, requests bigint, errors bigint, total_bytes bigint, distinct_hosts bigint",
    "loads": "number bigint, batch_id string, delivered bigint, repeated bigint, quarantined bigint, loaded bigint",
}


def create_nightly_tables(spark: SparkSession, table: str, path: str) -> None:
    """Create the request table and its companions under ``path`` if missing."""
    create_request_table(spark, table, path)
    for name, columns in COMPANIONS.items():
        create_table(spark, f"{table}__{name}", f"{columns}, {BATCH_COLUMN} string", f"{path}/{name}", (BATCH_COLUMN,))


def load_delivery(raw: DataFrame, table: str, batch_id: str, tz: str = "UTC") -> bool:
    """Take in a delivered raw log once; True if it landed, False if it was there already.

    Rows equal in every column, index included, are one row delivered
    repeatedly and count once; in a log without an index they can't be told from
    repeated requests, and all count.  Rows without host, URL or status go to the
    quarantine, the others are cleaned and appended.
    """
    spark = raw.sparkSession
    attempt = new_attempt(spark, table, batch_id)
    if attempt is None:
        return False
    indexed = INDEX_COLUMN in raw.columns
    fields = [INDEX_COLUMN, *RAW_FIELDS] if indexed else list(RAW_FIELDS)

    def once(rows: DataFrame) -> DataFrame:
        return different_rows(rows) if indexed else rows.withColumn("copies", F.lit(1))

    complete = once(raw.select(*fields).where(has_required()))
    clean = complete.transform(parse_status).transform(parse_bytes).transform(add_datetime, tz)
    broken = rejected_rows(raw.select(*fields))
    if indexed:
        # Finding repeats takes several passes: over the few broken rows, not over the whole log.
        path = new_location(spark, "broken-rows")
        broken.write.parquet(path)
        broken = once(spark.read.schema(broken.schema).parquet(path))
    else:
        broken = once(broken).withColumn(INDEX_COLUMN, F.lit(None).cast("string"))
    _load(table, batch_id, attempt, clean, broken)
    return True


def adopt_requests(clean: DataFrame, table: str, batch_id: str) -> bool:
    """Take in rows that are clean already, all of them, once: the content of an earlier request table."""
    attempt = new_attempt(clean.sparkSession, table, batch_id)
    if attempt is None:
        return False
    _load(table, batch_id, attempt, clean.withColumn("copies", F.lit(1)), None)
    return True


def _load(table: str, batch_id: str, attempt: str, clean: DataFrame, broken: DataFrame | None) -> None:
    spark = clean.sparkSession
    counts = {"rows": F.count(F.lit(1)), "copies": F.sum("copies")}
    loaded = append_attempt(clean, table, attempt, counts)
    aside = append_attempt(broken, f"{table}__quarantine", attempt, counts) if broken else {"rows": 0, "copies": 0}

    # From here on the new rows are read from the table, a few columns of them.
    append_attempt(_host_days(_of(spark, table, attempt)), f"{table}__host_days", attempt)
    last = load_reports(spark, table).orderBy(F.desc("number")).select("number", BATCH_COLUMN).first()
    append_attempt(_refreshed(spark, table, attempt, last and last[BATCH_COLUMN]), f"{table}__daily", attempt)
    delivered = loaded["copies"] + aside["copies"]
    number = last["number"] + 1 if last else 1
    report = (number, batch_id, delivered, delivered - loaded["rows"] - aside["rows"], aside["rows"], loaded["rows"])
    append_attempt(spark.createDataFrame([report], COMPANIONS["loads"]), f"{table}__loads", attempt)
    commit_attempt(spark, table, batch_id, attempt, loaded["rows"])


def _of(spark: SparkSession, name: str, attempt: str) -> DataFrame:
    return spark.table(name).where(F.col(BATCH_COLUMN) == attempt)


def _host_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.to_date("datetime").alias("log_date"), "host").agg(
        F.count("*").alias("requests"),
        F.count_if(is_error("response")).alias("errors"),
        F.sum(F.col("bytes").cast("decimal(38,0)")).alias("total_bytes"),
    )


def _refreshed(spark: SparkSession, table: str, attempt: str, last: str | None) -> DataFrame:
    """The summary after an attempt: its days counted anew, the others as of the last load."""
    name = f"{table}__host_days"
    new = _of(spark, name, attempt)
    if last is None:
        return _per_day(new)
    days = new.select(F.col("log_date").alias("new_date")).distinct()
    same_day = F.col("log_date").eqNullSafe(F.col("new_date"))
    # The attempt is not committed yet; saying so spares a scan of its rows.
    others = committed_rows(spark, table, name).where(F.col(BATCH_COLUMN) != attempt)
    earlier = others.join(days, same_day, "left_semi")
    host_days = earlier.union(new).groupBy("log_date", "host")
    counted = _per_day(host_days.agg(*(F.sum(c).alias(c) for c in ("requests", "errors", "total_bytes"))))
    kept = _of(spark, f"{table}__daily", last).drop(BATCH_COLUMN)
    return counted.union(kept.join(days, same_day, "left_anti"))


def _per_day(host_days: DataFrame) -> DataFrame:
    """The summary of days from one row per day and host."""
    return host_days.groupBy("log_date").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.sum("total_bytes").try_cast("bigint").alias("total_bytes"),
        F.count("*").alias("distinct_hosts"),
    )


def daily_summary(spark: SparkSession, table: str) -> DataFrame:
    """The daily summary of the whole request table as of its last load.

    One row per date, and one with a NULL date for requests without a time:
    requests, errors, bytes and distinct hosts.
    """
    last = load_reports(spark, table).orderBy(F.desc("number")).select(BATCH_COLUMN).first()
    rows = _of(spark, f"{table}__daily", last[BATCH_COLUMN] if last else "")
    return rows.drop(BATCH_COLUMN)


def quarantined_rows(spark: SparkSession, table: str) -> DataFrame:
    """The incomplete rows of all loads, each with its missing fields and its load."""
    return committed_rows(spark, table, f"{table}__quarantine")


def load_reports(spark: SparkSession, table: str) -> DataFrame:
    """One row per load: rows delivered, dropped as repeats, quarantined and loaded."""
    return committed_rows(spark, table, f"{table}__loads")


# Standard SQL statement of the daily summary once the view delivered_log is
# loaded on top of the view request_table (DuckDB).
NIGHTLY_LOG_LOAD_SQL = """
SELECT CAST(datetime AS DATE) AS log_date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE response >= 400) AS BIGINT) AS errors,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(count(DISTINCT host) AS BIGINT) AS distinct_hosts
FROM (SELECT host, datetime, response, bytes FROM request_table
      UNION ALL SELECT host, datetime, response, bytes FROM delivered_log)
GROUP BY 1
"""
