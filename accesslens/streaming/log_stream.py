"""Structured Streaming jobs over raw log files as they arrive.

Raw files land in a folder; each job reads it as a file stream with the
raw schema declared up front, cleans the rows with the same expressions as
the batch cleaning, and keeps its result current.  Progress (which files
were read, and the aggregation state) lives in a checkpoint folder, so a job
stopped at any point resumes where it left off: no row is lost or counted
twice.

Two sinks are used:

* Clean rows are appended to a Parquet folder by Spark's file sink, whose
  own commit log makes every micro-batch land exactly once.
* Aggregates run in update mode and write each micro-batch's changed rows to
  their own folder ``batch_id=<n>`` of a change log.  A batch replayed after a
  failure adds the same rows again, and readers take one per key.  Every ``snapshot_every``
  batches the full current result is also written to
  ``_snapshots/upto=<n>``.  :func:`current_view` reads the latest snapshot
  and only the change folders after it, so reading stays cheap however long
  the stream runs, and nothing is ever deleted.  State holds one row per key
  (an hour, a status code, a host), never raw rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from accesslens.functions import hour_of_day, is_error, status_class
from accesslens.operators.cleaning import clean_log, has_required
from accesslens.operators.profiling import loss_metrics
from accesslens.operators.topk import top_k
from accesslens.schema import CLEAN_SCHEMA, RAW_SCHEMA

BATCH_ID = "batch_id"
SNAPSHOTS = "_snapshots"
UPTO = "upto"

# Micro-batches between two snapshots of an aggregate's current result.
DEFAULT_SNAPSHOT_EVERY = 50


def read_raw_stream(
    spark: SparkSession,
    landing: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw log files that arrive in ``landing``, as all-text rows.

    The schema is declared, never inferred.  CSV files need a header with
    the index column first.  ``max_files_per_trigger`` bounds the size of a
    micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def append_clean_rows(
    raw: DataFrame, output: str, checkpoint: str, tz: str = "UTC", once: bool = True
) -> StreamingQuery:
    """Start appending the clean rows of a raw stream to the Parquet folder ``output``.

    With ``once`` the query processes what has arrived and stops; otherwise
    it keeps running and picks up new files as they land.
    """
    writer = (
        clean_log(raw, tz)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(output)


def write_changes(
    aggregated: DataFrame,
    changelog: str,
    checkpoint: str,
    keys: Sequence[str] = (),
    once: bool = True,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start keeping a streaming aggregate current in the change log ``changelog``.

    Each micro-batch adds the rows it changed to ``changelog/batch_id=<n>``.
    After every ``snapshot_every``-th batch it also writes the whole current
    result (one row per ``keys`` value) to ``changelog/_snapshots/upto=<n>``,
    from earlier snapshots only.  Replaying a batch after a failure repeats
    rows with equal values, which the view reads once.
    """
    schema = aggregated.schema

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{changelog}/{BATCH_ID}={batch_id}")
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            view = current_view(changed.sparkSession, changelog, keys, schema, before=batch_id)
            view.write.mode("append").parquet(f"{changelog}/{SNAPSHOTS}/{UPTO}={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def current_view(
    spark: SparkSession,
    changelog: str,
    keys: Sequence[str],
    schema: StructType | None = None,
    before: int | None = None,
) -> DataFrame:
    """The latest value of every key in a change log (one row per key).

    Reads the latest snapshot, if any, and the change folders after it; per
    key, the row of the highest batch wins.  With no keys the change log
    holds one global row.  Before the first micro-batch there is no change
    log yet; with ``schema`` (the aggregate's columns) the view is then empty
    instead of an error.  With ``before``, only snapshots of earlier batches
    are used.
    """
    parts = []
    snapshots = _read_or_none(spark, f"{changelog}/{SNAPSHOTS}")
    upto = [int(n) for f in (snapshots.inputFiles() if snapshots else ()) for n in re.findall(rf"/{UPTO}=(\d+)/", f)]
    latest = max((n for n in upto if before is None or n < before), default=None)
    changes = _read_or_none(spark, changelog)
    if latest is not None:
        snap = spark.read.parquet(f"{changelog}/{SNAPSHOTS}/{UPTO}={latest}")
        parts.append(snap.withColumn(BATCH_ID, F.lit(latest)))
        if changes is not None:
            changes = changes.where(F.col(BATCH_ID) > latest)
    if changes is not None:
        parts.append(changes)
    if not parts:
        if schema is None:
            raise FileNotFoundError(changelog)
        parts.append(spark.createDataFrame([], schema).withColumn(BATCH_ID, F.lit(0)))
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p.withColumn(BATCH_ID, F.col(BATCH_ID).cast("int")))
    log = log.withColumn(BATCH_ID, F.col(BATCH_ID).cast("int"))
    values = [c for c in log.columns if c not in keys and c != BATCH_ID]
    latest_row = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("v")
    grouped = log.groupBy(*keys).agg(latest_row) if keys else log.agg(latest_row)
    return grouped.select(*keys, "v.*")


def _aggregate_job(
    spark: SparkSession,
    aggregated: DataFrame,
    changelog: str,
    checkpoint: str,
    keys: Sequence[str],
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    _run(write_changes(aggregated, changelog, checkpoint, keys, snapshot_every=snapshot_every))
    return current_view(spark, changelog, keys, aggregated.schema)


def _count(name: str = "requests") -> Column:
    return F.count(F.lit(1)).alias(name)


def stream_clean_log(
    spark: SparkSession, raw: DataFrame, output: str, checkpoint: str, tz: str = "UTC"
) -> DataFrame:
    """Append the clean rows of what has arrived to ``output``; return the output."""
    _run(append_clean_rows(raw, output, checkpoint, tz))
    return spark.read.schema(CLEAN_SCHEMA).parquet(output)


def stream_traffic_by_hour(
    spark: SparkSession,
    raw: DataFrame,
    changelog: str,
    checkpoint: str,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """Requests per hour of day (NULL times as one group), kept current."""
    agg = clean_log(raw).groupBy(hour_of_day("datetime").alias("hour")).agg(_count())
    view = _aggregate_job(spark, agg, changelog, checkpoint, ["hour"], snapshot_every)
    return view.orderBy(F.col("hour").asc_nulls_first())


def stream_status_distribution(
    spark: SparkSession,
    raw: DataFrame,
    changelog: str,
    checkpoint: str,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """Requests per status code with class labels, kept current."""
    agg = clean_log(raw).groupBy("response").agg(_count())
    view = _aggregate_job(spark, agg, changelog, checkpoint, ["response"], snapshot_every)
    return view.withColumn("status_class", status_class("response")).orderBy(
        F.col("response").asc_nulls_first()
    )


def stream_requests_per_hour_window(
    spark: SparkSession,
    raw: DataFrame,
    changelog: str,
    checkpoint: str,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """Requests per one-hour event-time window, late rows included.

    There is no watermark: a row counts in its own hour however late it
    arrives.  State stays small, one row per hour of the log's history.
    """
    clean = clean_log(raw).where(F.col("datetime").isNotNull())
    agg = clean.groupBy(F.window("datetime", "1 hour").alias("w")).agg(_count())
    flat = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests"
    )
    view = _aggregate_job(spark, flat, changelog, checkpoint, ["window_start"], snapshot_every)
    return view.select("window_start", "window_end", "requests").orderBy("window_start")


def stream_top_error_hosts(
    spark: SparkSession,
    raw: DataFrame,
    changelog: str,
    checkpoint: str,
    k: int = 10,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """The ``k`` hosts with the most error responses, kept current.

    The stream keeps one error count per host; the ranking is a top-k over
    the current counts.
    """
    agg = clean_log(raw).where(is_error("response")).groupBy("host").agg(_count("errors"))
    view = _aggregate_job(spark, agg, changelog, checkpoint, ["host"], snapshot_every)
    return top_k(view, [F.desc("errors"), F.asc("host")], k)


def stream_cleaning_report(
    spark: SparkSession,
    raw: DataFrame,
    changelog: str,
    checkpoint: str,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """Rows arrived, rows kept, rows removed and percent removed, kept current."""
    agg = raw.agg(_count("rows_in"), F.count_if(has_required()).alias("rows_out"))
    view = _aggregate_job(spark, agg, changelog, checkpoint, [], snapshot_every)
    # One row even before any file has arrived.
    totals = view.agg(
        F.coalesce(F.sum("rows_in"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum("rows_out"), F.lit(0)).alias("rows_out"),
    )
    return loss_metrics(totals)
