"""Exact duplicates, found without gathering a large group of copies anywhere."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import stored

#: Groups that the copies of one text are first combined in.
SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def normalised(text: Column) -> Column:
    """What is compared: A-Z as a-z, null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical but for the case of A-Z; null is
    the empty text.  Of equal texts the row with the largest id stays.  A null
    id is smaller than any other, and of rows that repeat an id and a text one
    stays.  Other columns of ``docs`` are ignored.

    Copies are combined where they are read (Spark's map-side aggregate), then
    in salted groups of a digest, then across salts.  Each of these stages
    compares full texts, so texts that share a digest stay apart.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    salted = rows.groupBy("digest", "content", F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = stored(
        salted.groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("content"),
        "exact-groups",
    )
    # Rows find their group by digest.  Where different texts share a digest,
    # which SHA-256 has never been seen to do, they find it by their text.
    slot = F.pmod(F.xxhash64("digest"), F.lit(4096))
    shared = groups.groupBy("digest").count().where("count > 1").select(slot.alias("slot")).distinct().collect()
    ambiguous = slot.isin([r.slot for r in shared])
    by_text = rows.where(ambiguous)
    sizes = by_text.groupBy("digest", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = _with_group(rows.where(~ambiguous).drop("content"), groups, ["digest"]).unionByName(
        _with_group(by_text, sizes, ["digest", "content"]).drop("content")
    )
    return found.select(
        F.col("doc_id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    repeats = Window.partitionBy("doc_id", *keys).orderBy("digest")
    return rows.withColumn("repeat", F.row_number().over(repeats)).join(groups, keys)


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one whole row of each group of equal texts, by the rules above."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("id"), "text_sha256")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("own_id"), sha256(normalised(F.col(text_col))).alias("digest")
    )
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_sha256"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_id", "digest"]).select("row.*")
