"""From raw documents to training tokens, one stored table per stage.

Low-quality documents go, then exact copies, then near copies; what is left is
mixed by source and encoded.  ``run`` writes each stage's result as Parquet
under the shared checkpoint folder and reads it back for the next one, so a
lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import bpe, exact_dedup, jaccard_join, mixing, quality
from accesslens.llm.queries import table, tokenizer_path
from accesslens.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the corpus's labels does not reject."""
    labelled = quality.labelled_sample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    scored = quality.quality_scores(docs, quality.train(labelled))
    return scored.where(F.col("score") >= quality.GOOD).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group joined by shared 5-word shingles."""
    return jaccard_join.without_similar(docs, words=5, percent=80)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights, in shuffled shards."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document, with what it takes to trace them back."""
    return bpe.encoded(docs, tokenizer_path()).select(
        "row.doc_id", "row.source", bpe.n_tokens(F.col("ids")).alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality", good_documents),
    ("exact dedup", distinct_documents),
    ("similar documents", dissimilar_documents),
    ("source mix", mixed_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table of documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
