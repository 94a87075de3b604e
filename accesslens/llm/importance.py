"""Drawing documents that resemble a target text: importance resampling on hashed n-grams.

A document's words and short word runs fall into a fixed number of buckets.  A
bucket that is more frequent in the target than in the corpus speaks for a
document, and the mean of these gains, plus seeded Gumbel noise, ranks the
documents: taking the first of them draws without replacement, in proportion to
their importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import stored

#: A-Z as a-z; digits, letters and all bytes beyond ASCII as they are; the rest separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: Ids from monotonically_increasing_id: the partition, then the row within it.
_ROW_BITS = 33


def _runs(n: int) -> regex.Pattern:
    """Runs of ``n`` words with single spaces between; matches may overlap."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def feature_buckets(text: str | None, most_words: int = 2, buckets: int = 10_000) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of every run of 1 to ``most_words`` consecutive ones."""
    words = b" ".join((text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split())
    found = [
        np.fromiter(map(crc32, map(itemgetter(0), _runs(n).finditer(words, overlapped=True))), np.int64)
        for n in range(1, most_words + 1)
    ]
    return len(found[0]), np.concatenate(found) % buckets


def _packed_as(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def _features(texts: DataFrame, columns: dict[str, Column], text_col: str, most_words: int, buckets: int) -> DataFrame:
    """``columns``, ``features`` (packed buckets), ``n_features`` and ``n_words`` of each row, stored."""

    @F.pandas_udf("features binary, n_words long")
    def scan(column: pd.Series) -> pd.DataFrame:
        found = [feature_buckets(text, most_words, buckets) for text in column]
        return pd.DataFrame({"features": [f.astype(_packed_as(buckets)).tobytes() for _, f in found], "n_words": [n for n, _ in found]})

    rows = texts.select(*(c.alias(name) for name, c in columns.items()), scan(text_col).alias("scan")).select(*columns, "scan.*")
    size = np.dtype(_packed_as(buckets)).itemsize
    return stored(rows.withColumn("n_features", (F.octet_length("features") / size).cast("long")), "features")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; a task sends one row per bucket, the driver gets no more."""
    kind = _packed_as(buckets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed, kind), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    found = features.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((float(b) + 1) * (s + buckets) / ((float(a) + 1) * (t + buckets)) for a, b in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 25,
    least_words: int = 20,
    most_words: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """One row per row of ``docs``: id, ``version``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` has a column ``text``.  ``weight`` is the mean gain of the
    document's features, ``score`` adds noise that depends on seed and id
    alone, and ``rank`` counts from 1 over the ``percent`` % best of the documents
    with at least ``least_words`` words; the others have none.  Ties go to the
    smaller id, null first.

    Null and empty texts have no features and weigh 0.  Repeated rows are drawn
    one by one.  ``version`` is a hash of the text, which tells rows with one id
    apart.  Empty tables give an empty result or, as a target, no preference.
    Other columns are ignored.
    """
    columns = {"id": F.col(id_col), "version": F.xxhash64(text_col), "row": F.monotonically_increasing_id()}
    features = _features(docs, columns, text_col, most_words, buckets)
    wanted = _features(target, {}, "text", most_words, buckets)
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets))
    kind = _packed_as(buckets)

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        return packed.map(lambda p: int(gains[np.frombuffer(p, kind)].sum()) // (len(p) // kind().itemsize) if p else 0)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")
    scored = features.select("id", "version", "row", "n_features", "n_words", weight("features").alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + noise).withColumn("long", F.col("n_words") >= least_words)

    # The order of all rows without a task that sees them all: each writes its range, numbered from 0.
    ordered = scored.orderBy(F.desc("long"), F.desc("score"), "id", "row").drop("row")
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "importance")
    part = F.shiftright("at", _ROW_BITS)
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    drawn = ordered.where("long").count() * percent // 100
    rank = F.col("offset") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return ordered.join(parts, part == F.col("part")).select(
        F.col("id").alias(id_col), "version", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def resampled_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` draws; rows equal in id and text are drawn together."""
    ranks = importance_ranks(docs, target, id_col, text_col, **options).where("rank IS NOT NULL")
    drawn = ranks.select(F.col(id_col).alias("own_id"), F.col("version").alias("own_version"))
    same = docs[id_col].eqNullSafe(F.col("own_id")) & (F.xxhash64(docs[text_col]) == F.col("own_version"))
    return docs.join(drawn, same, "left_semi")
