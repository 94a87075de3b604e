"""Rows that occur more than once, equal in every column.

Few rows of a log are copies, so whole rows are compared only where their hashes
repeat.  Finding those takes eight bytes a row, in memory and in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.sources.storage import new_location

#: Repeated hashes that are broadcast at most (some 60 bytes each in memory).
MAX_BROADCAST_HASHES = 4_000_000


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash no other row has, and the others, counted by ``copies``."""
    spark, columns = rows.sparkSession, rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    path = new_location(spark, "repeated-hashes")
    hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n >= 2").select("_hash").write.parquet(path)
    repeated = spark.read.schema("_hash long").parquet(path)
    if repeated.count() <= MAX_BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    single = hashed.join(repeated, "_hash", "left_anti").select(*columns)
    return single, hashed.join(repeated, "_hash", "left_semi").groupBy(*columns).agg(F.count("*").alias("copies"))


def different_rows(rows: DataFrame) -> DataFrame:
    """Every different row once, with ``copies``.  NULL equals NULL."""
    single, counted = _split(rows)
    return single.withColumn("copies", F.lit(1).cast("long")).union(counted)
