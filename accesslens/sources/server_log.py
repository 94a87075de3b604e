r"""Log files as web servers write them, in the common log format.

A line reads ``HOST - - [TIME] "METHOD URL HTTP/VERSION" STATUS BYTES``, with
``-`` for what is unknown.  Backslash, double quote, line feed and carriage
return are written ``\\``, ``\"``, ``\n`` and ``\r``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from accesslens.functions import epoch_to_wallclock
from accesslens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

_BEFORE_TIME = " - - ["
# What follows the host: time, method, URL, status and size.
_FIELDS = (
    r"(?s)^ - - \[(-|[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4})\] "
    r'"([^ ]*) (.*) HTTP/[^ "]+" (-|-?[0-9]+) (-|-?[0-9]+)\z'
)
_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_IMPORTED = StructType(
    [*CLEAN_SCHEMA.fields, StructField("line", StringType()), StructField("complete", BooleanType())]
)


def _unescaped(text: Column) -> Column:
    """Undo the escapes.  Pairs of backslashes are cut out first, as they escape nothing that follows."""

    def others(part: Column) -> Column:
        for written, meant in ((r"\"", '"'), (r"\n", "\n"), (r"\r", "\r")):
            part = F.replace(part, F.lit(written), F.lit(meant))
        return part

    plain = F.array_join(F.transform(F.split(text, r"\\\\"), others), "\\")
    return F.when(F.contains(text, F.lit("\\")), plain).otherwise(text)


def parse_server_lines(lines: DataFrame) -> DataFrame:
    """The clean columns of each log line in ``value``, with ``line`` and ``complete``.

    ``complete`` tells whether the line has the format.  If not, ``line`` holds it
    unchanged and the other columns are NULL.  ``datetime`` is in UTC and ``time``
    holds its epoch seconds; an unknown size counts as 0 bytes, as in any raw log.
    """
    line = F.col("value")
    host = F.substring_index(line, _BEFORE_TIME, 1)
    rest = F.substr(line, F.char_length(host) + 1)
    # A line has no line feed inside, so that can separate its fields.
    fields = F.split(F.regexp_replace(rest, _FIELDS, "$1\n$2\n$3\n$4\n$5"), "\n")
    cut = lines.select(line, host.alias("host"), fields.alias("fields"))
    stamp, method, url, status, size = (F.get("fields", F.lit(i)) for i in range(5))
    typed = cut.select(
        line,
        "host",
        F.size("fields").alias("n"),
        stamp.alias("stamp"),
        F.unix_timestamp(F.try_to_timestamp(stamp, F.lit(_TIME_FORMAT))).alias("seconds"),
        method.alias("method"),
        url.alias("url"),
        status.alias("status"),
        status.try_cast("int").alias("response"),
        size.alias("size"),
        F.when(size == "-", 0).otherwise(size.try_cast("bigint")).alias("bytes"),
    )
    complete = (
        (F.col("n") == 5)
        & ((F.col("stamp") == "-") | F.col("seconds").isNotNull())
        & ((F.col("status") == "-") | F.col("response").isNotNull())
        & F.col("bytes").isNotNull()
    )
    values = {
        "host": _unescaped(F.col("host")),
        "time": F.col("seconds").cast("string"),
        "method": _unescaped(F.col("method")),
        "url": _unescaped(F.col("url")),
        "response": F.col("response"),
        "bytes": F.col("bytes"),
        "datetime": epoch_to_wallclock("seconds"),
    }
    return typed.withColumn("complete", F.coalesce(complete, F.lit(False))).select(
        *(F.when(F.col("complete"), values[c]).alias(c) for c in CLEAN_COLUMNS),
        F.when(~F.col("complete"), line).alias("line"),
        "complete",
    )


def import_server_log(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Import the log files at ``src`` into the new folder ``dst``; return how many lines went where.

    The files are read once.  ``imported_requests`` and ``lines_set_aside`` read
    the result, and its one-row report has ``lines_read``, ``imported`` and
    ``set_aside``.  An existing ``dst`` is an error.
    """
    seen = Observation(f"server_log_{uuid.uuid4().hex}")
    parsed = parse_server_lines(spark.read.text(src)).observe(
        seen, F.count(F.lit(1)).alias("lines_read"), F.count_if("complete").alias("imported")
    )
    parsed.write.partitionBy("complete").parquet(dst)
    read, imported = (int(seen.get.get(k) or 0) for k in ("lines_read", "imported"))
    return spark.createDataFrame([(read, imported, read - imported)], "lines_read bigint, imported bigint, set_aside bigint")


def imported_requests(spark: SparkSession, path: str) -> DataFrame:
    """The clean requests of an import."""
    return spark.read.schema(_IMPORTED).parquet(path).where("complete").select(*CLEAN_COLUMNS)


def lines_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an import that don't have the format, unchanged, in the column ``line``."""
    return spark.read.schema(_IMPORTED).parquet(path).where("NOT complete").select("line")
