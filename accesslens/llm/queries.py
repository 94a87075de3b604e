"""The corpus operators applied to whole tables of a corpus folder.

Each query takes ``(spark, folder)`` and returns a row per document, page or
conversation.  Texts and files come from the operators themselves; here their
results are reduced to ids, sizes and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    bpe,
    chat,
    exact_dedup,
    fingerprints,
    importance,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    quality,
    secrets,
    warc,
)
from accesslens.sources.storage import new_location

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and the shards they go to."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", F.col("pieces.shard").alias("shards"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to."""
    tokens = bpe.encoded(table(spark, folder, "documents"), tokenizer_path())
    return tokens.select(
        "row.doc_id",
        bpe.n_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files and list the records read back from them."""
    path = new_location(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, by a classifier trained on part of the labels."""
    docs = table(spark, folder, "documents")
    weights = quality.train(quality.labelled_sample(docs, table(spark, folder, "labels")))
    return quality.quality_scores(docs, weights).select(
        "row.doc_id",
        quality.held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by the share of 4-word shingles they have in common."""
    return jaccard_join.jaccard_groups(table(spark, folder, "documents"), words=4, percent=85)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of each conversation that is not the start of a longer one."""
    return chat.chat_texts(table(spark, folder, "conversations"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document repeat, nearly or exactly, a line that stays elsewhere."""
    found = line_dedup.line_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("dropped").alias("n_dropped"), "dropped")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, and how alike they are."""
    found = fingerprints.fingerprints(table(spark, folder, "documents"))
    edited = F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256")
    return found.select(
        "doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other random strings."""
    docs = table(spark, folder, "documents")
    found = secrets.secret_spans(docs, secrets.train(secrets.labelled_strings(docs)))
    kinds = F.transform("known", lambda s: s["kind"])
    of_kind = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in range(3)]
    return found.select(
        "row.doc_id",
        *(n.cast("long").alias(f"n_{kind}") for n, kind in zip(of_kind, secrets.KINDS)),
        F.sha2(secrets.written(F.col("known")), 256).alias("base_sha256"),
        secrets.written(F.sort_array(F.concat("known", "random"))).alias("spans"),
    )


def target_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and which quarter of them is drawn."""
    ranks = importance.importance_ranks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return ranks.drop("version")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_path())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(pieces)
