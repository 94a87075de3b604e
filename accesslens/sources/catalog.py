"""Catalog tables: the request table partitioned by status code.

The request table holds clean rows partitioned by ``response``, so queries
that filter on the status read only the matching partitions.  Loads into it
go through :func:`load_batch_once`, which makes each batch visible whole or
not at all and never lands the same batch twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from accesslens.schema import CLEAN_SCHEMA, TABLE_COLUMNS
from accesslens.sources.storage import new_location

# Partition column of the batch-loaded request table: the load attempt a row came in.
BATCH_COLUMN = "load_batch"

# Committed loads that are broadcast at most (a few hundred bytes each).
MAX_BROADCAST_LOADS = 100_000

# Batch ids: letters, digits, dot, dash and underscore.
_BATCH_ID = re.compile(r"[A-Za-z0-9_.-]+")


def read_log_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name (all columns; Spark prunes what a query skips)."""
    return spark.table(name)


def query_log(df: DataFrame, sql: str, view: str = "logs") -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``view`` and run ``sql`` on it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def publish_log_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Save clean rows as a catalog table partitioned by ``response``; return it.

    A rerun replaces the whole content: the rows go to a new folder under
    ``path`` (by default under the shared checkpoint folder), and then the
    table points there.  Earlier folders stay.  NULL statuses form their own
    partition.
    Rows are rebalanced by status before writing: adaptive execution splits
    a hot status (most rows are 200) into chunks of the advisory partition
    size and merges rare ones, so each status gets a few large files rather
    than one small file per scan task.
    """
    rows = df.select(*TABLE_COLUMNS).hint("rebalance", "response")
    folder = f"{path}/{uuid.uuid4().hex}" if path else new_location(df.sparkSession, "published")
    writer = rows.write.mode("overwrite").format("parquet").option("path", folder)
    writer.partitionBy("response").saveAsTable(table)
    return df.sparkSession.table(table)


def _ledger(table: str) -> str:
    return f"{table}__batches"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_table(spark: SparkSession, name: str, columns: str, path: str, partitions: tuple[str, ...] = ()) -> None:
    """Create a Parquet table at ``path`` if missing; what earlier sessions stored there is found again."""
    layout = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet {layout} LOCATION '{path}'")
    if not partitions:
        return
    try:
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    except Exception as err:
        # A brand-new table has no folder yet, hence nothing to recover.
        if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
            raise


def create_request_table(spark: SparkSession, table: str, path: str) -> None:
    """Create the batch-loaded request table and its batch ledger if missing.

    The table is stored at ``path`` and partitioned by the attempt that loaded
    each row and, within each attempt, by ``response``.  The ledger (at ``path/_batches``)
    lists committed batches.
    """
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        for f in CLEAN_SCHEMA.fields
        if f.name != "response"
    )
    columns = f"{cols}, {BATCH_COLUMN} string, response int"
    create_table(spark, table, columns, f"{path}/rows", (BATCH_COLUMN, "response"))
    create_table(spark, _ledger(table), "batch_id string, attempt string, rows bigint", f"{path}/_batches")


def committed_batches(spark: SparkSession, table: str) -> DataFrame:
    """``batch_id`` and ``attempt`` of each batch whose load completed.

    Two loads of one batch at the same time may both complete; one of them counts.
    """
    # One row per load: small enough for one task, which saves a shuffle.
    return spark.table(_ledger(table)).coalesce(1).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def committed_rows(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The rows of table ``name`` that came in with a committed batch of ``table``.

    Rows of an attempt that stopped before its commit stay invisible.  The
    ledger holds one row per load.  It is counted and, up to
    ``MAX_BROADCAST_LOADS``, broadcast, however many small files it has, so the
    rows themselves are not shuffled.
    """
    rows = spark.table(name)
    done = committed_batches(spark, table).select("attempt")
    if done.count() <= MAX_BROADCAST_LOADS:
        done = F.broadcast(done)
    return rows.join(done, rows[BATCH_COLUMN] == done["attempt"], "left_semi")


def request_table(spark: SparkSession, table: str) -> DataFrame:
    """Rows of every committed batch, in the request table's columns."""
    return committed_rows(spark, table, table).select(*TABLE_COLUMNS)


def new_attempt(spark: SparkSession, table: str, batch_id: str) -> str | None:
    """A name for one attempt to load the batch; None if the batch is already in ``table``."""
    if not _BATCH_ID.fullmatch(batch_id):
        raise ValueError(f"batch id must match {_BATCH_ID.pattern}: {batch_id!r}")
    done = committed_batches(spark, table).where(F.col("batch_id") == batch_id)
    return f"{batch_id}.{uuid.uuid4().hex}" if done.isEmpty() else None


def append_attempt(rows: DataFrame, name: str, attempt: str, metrics: dict[str, Column] | None = None) -> dict[str, int]:
    """Append rows to table ``name`` under an attempt; return ``metrics``, aggregates of the rows written.

    ``rows`` may have further columns for the metrics.  Where the table is
    partitioned by status, rows are rebalanced by it first, which gives each
    status a few large files (see publish_log_table).  The metrics are observed
    in the writing stage, whose updates count once per partition.
    """
    spark, metrics = rows.sparkSession, metrics or {}
    cols = [c for c in spark.table(name).columns if c != BATCH_COLUMN]
    by_status = "response" in cols and cols[-1] == "response"
    rows = rows.hint("rebalance", "response") if by_status else rows
    seen = Observation(f"load_{uuid.uuid4().hex}")
    spark.sql(
        f"INSERT INTO {_quote(name)} PARTITION ({BATCH_COLUMN} = '{attempt}'{', response' if by_status else ''}) "
        f"SELECT {', '.join(cols)} FROM {{rows}}",
        rows=rows.observe(seen, *(m.alias(k) for k, m in metrics.items())) if metrics else rows,
    )
    return {k: int(seen.get.get(k) or 0) for k in metrics}


def commit_attempt(spark: SparkSession, table: str, batch_id: str, attempt: str, rows: int) -> None:
    """Make all that an attempt appended, to whatever tables, visible at once."""
    entry = spark.createDataFrame([(batch_id, attempt, rows)], "batch_id string, attempt string, rows bigint")
    entry.coalesce(1).write.mode("append").insertInto(_ledger(table))


def load_batch_once(batch: DataFrame, table: str, batch_id: str) -> bool:
    """Append clean rows to the request table exactly once; True if they landed.

    A batch already in the ledger is skipped.  Otherwise its rows go to a
    partition of this attempt, and only then is the attempt recorded in the
    ledger, which is what makes it visible.  What an interrupted attempt left
    stays unread, and existing rows are never rewritten.
    """
    spark = batch.sparkSession
    attempt = new_attempt(spark, table, batch_id)
    if attempt is None:
        return False
    landed = append_attempt(batch, table, attempt, {"rows": F.count(F.lit(1))})
    commit_attempt(spark, table, batch_id, attempt, landed["rows"])
    return True
