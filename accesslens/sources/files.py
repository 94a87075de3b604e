"""File sources and sinks: raw and clean logs as CSV or Parquet.

Readers always declare their schema, so no job spends a scan on inference
and the types never depend on the data.  Writers keep text exactly (no
whitespace trimming) and write wall-clock times as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from accesslens.operators.cleaning import enforce_types
from accesslens.schema import CLEAN_TEXT_SCHEMA

# CSV dialect shared by our writers and readers.  Quotes inside values are
# doubled, as most CSV tools expect.  Logs are line-oriented, so files are
# read without multi-line parsing and large files split across tasks; pass
# ``multi_line=True`` for files whose quoted values contain line breaks.
CSV_READ_OPTIONS = {"header": "true", "escape": '"'}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_raw_log(
    spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = False
) -> DataFrame:
    """Read a raw log with every column as nullable text.

    ``path`` may be any URI Spark can reach (a local path, ``hdfs://``,
    an object store).  A CSV needs a header; its empty first header cell
    names the index column ``_c0``, which may also be absent.  Parquet
    input is read as stored, with its columns cast to text.
    """
    if fmt == "csv":
        # The header decides whether the index column is present; the schema
        # is then declared, all text, so nothing is inferred.
        header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
        schema = StructType([StructField(c, StringType(), True) for c in header])
        reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
        return reader.schema(schema).csv(path)
    df = spark.read.format(fmt).load(path)
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])


def read_clean_log(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    multi_line: bool = False,
) -> DataFrame:
    """Read a clean export with declared types; no row is dropped.

    Every column is read as text and then typed: ``response`` int and
    ``bytes`` bigint by the lenient integer rule, ``datetime`` as a
    ``timestamp_ntz`` from ``yyyy-MM-dd HH:mm:ss`` text (or with ``T``).
    """
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
        df = reader.schema(CLEAN_TEXT_SCHEMA).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return enforce_types(df)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV parts to the new folder ``path`` in parallel, each with a header.

    An existing ``path`` is an error: nothing a caller has stored is replaced.

    With ``single_file`` the folder holds exactly one part: the rows are
    shuffled into one partition, so scanning and cleaning stay parallel and
    only the final write runs in one task.
    """
    out = df.repartition(1) if single_file else df
    out.write.options(**CSV_WRITE_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a new folder ``path`` holding exactly one CSV part file."""
    write_csv(df, path, single_file=True)


def new_export(dst: str) -> str:
    """A new folder for one run's export under the destination ``dst``."""
    return f"{dst.rstrip('/')}/export-{uuid.uuid4().hex}"


def publish_export(spark: SparkSession, dst: str, folder: str) -> None:
    """Make a completed export in ``folder`` the current one of ``dst``.

    The switch is one small file, so readers see the whole earlier export or
    the whole new one.  Earlier exports stay until the caller removes them.
    """
    entry = spark.createDataFrame([(folder.rsplit("/", 1)[1],)], "folder string")
    entry.select("folder", F.current_timestamp().alias("at")).coalesce(1).write.mode("append").parquet(f"{dst}/_exports")


def current_export(spark: SparkSession, dst: str) -> str:
    """The folder of the export that ``dst`` shows, whichever session wrote it."""
    found = spark.read.schema("folder string, at timestamp").parquet(f"{dst}/_exports")
    return f"{dst.rstrip('/')}/{found.agg(F.max_by('folder', 'at')).first()[0]}"
