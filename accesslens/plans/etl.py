"""Extract, clean and export: the raw log to a clean CSV export.

One pass over the raw log both writes the clean rows and counts the rows
kept and removed: the counts are observed metrics of the writing stage, so
the log is not scanned again for them.  The metrics sit in the final
(result) stage, whose task updates Spark applies once per partition, so a
retried or re-executed task never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.cleaning import rejected_rows, typed_with_keep_flag
from accesslens.operators.profiling import describe_log, loss_metrics
from accesslens.sources.files import new_export, publish_export, read_raw_log, write_csv

_KEEP = "__keep"


def clean_and_export(
    raw: DataFrame, dst: str, single_file: bool = False, tz: str = "UTC"
) -> DataFrame:
    """Clean ``raw``, write the clean rows as CSV to the new folder ``dst``, return the losses.

    Returns one row: rows_in, rows_out, rows_removed and removed_pct.  The
    export has a header and the clean columns; with ``single_file`` the
    folder holds exactly one part.  Its ``_SUCCESS`` file appears only when
    the write completes; an existing ``dst`` is an error.
    """
    spark = raw.sparkSession
    flagged = typed_with_keep_flag(raw, tz, _KEEP)
    if single_file:
        flagged = flagged.repartition(1)
    obs = Observation("cleaning_losses")
    observed = flagged.observe(
        obs, F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col(_KEEP)).alias("rows_out")
    )
    write_csv(observed.where(F.col(_KEEP)).drop(_KEEP), dst)
    got = obs.get
    counts = spark.createDataFrame(
        [(int(got.get("rows_in") or 0), int(got.get("rows_out") or 0))],
        "rows_in bigint, rows_out bigint",
    )
    return loss_metrics(counts)


def run_etl(
    spark: SparkSession,
    src: str,
    dst: str,
    single_file: bool = False,
    tz: str = "UTC",
    fmt: str = "csv",
) -> DataFrame:
    """Read the raw log at ``src``, clean it, export it to ``dst``, return the losses.

    ``src`` and ``dst`` may be on any file system Spark reaches (HDFS, an
    object store, a local folder).  The raw log is read with every column
    as text; a CSV needs a header and may lack the index column.

    Each run writes a folder of its own under ``dst`` and, once that is
    complete, replaces the earlier export by it: ``current_export`` names the
    folder to read.  A run that stops changes nothing for readers.
    """
    folder = new_export(dst)
    losses = clean_and_export(read_raw_log(spark, src, fmt), folder, single_file, tz)
    publish_export(spark, dst, folder)
    return losses


def export_single_file(spark: SparkSession, src: str, dst: str, fmt: str = "csv") -> DataFrame:
    """Clean the raw log at ``src`` and export it to ``dst`` as one CSV part file."""
    return run_etl(spark, src, dst, single_file=True, fmt=fmt)


def quarantine_rejected(raw: DataFrame, dst: str) -> DataFrame:
    """Write the raw rows that cleaning removes to ``dst`` (Parquet) and return them.

    Each row keeps its seven raw columns and lists its missing required
    fields.  The clean output is untouched: this job only reads the raw log.
    """
    rejected_rows(raw).write.parquet(dst)
    return raw.sparkSession.read.parquet(dst)


def profile_raw_log(spark: SparkSession, src: str, fmt: str = "csv") -> DataFrame:
    """Profile the raw log at ``src`` as read: rows, non-NULL counts, numeric
    mean and deviation, and text minimum and maximum per column."""
    return describe_log(read_raw_log(spark, src, fmt))
