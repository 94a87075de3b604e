"""A quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.hashing import WORDS_AND_MARKS, mix, ngram_hashes, slices, slices_of, word_hashes
from accesslens.llm.tables import give_back_memory

#: Features: hashes of single words and of pairs fall into so many slots.
SLOT_BITS = 20
#: At most so many labelled documents are learnt from, those whose id has the smallest hash.
TRAINING_ROWS = 12_000
EPOCHS = 4
#: Scores from here on count as good.
GOOD = 0.7
_REPEATED = np.uint64(0x5BD1E995)


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The feature slots of each text, one per word and per pair of neighbours.

    Case counts, a run of punctuation is a word, and a word that also stands
    one or two places before is replaced by one mark for repetition.
    """
    words, begins = word_hashes(texts, WORDS_AND_MARKS, lower=False)
    again = np.zeros(len(words), dtype=bool)
    for gap in (1, 2):
        again[gap:] |= words[gap:] == words[:-gap]
    again[begins[:-1][begins[:-1] < len(words)]] = False
    words = np.where(again, _REPEATED, words)
    shift = np.uint64(64 - SLOT_BITS)
    single, pairs = (mix(words) >> shift).astype(np.int32), (ngram_hashes(words, 2) >> shift).astype(np.int32)
    for lo, hi in zip(begins[:-1].tolist(), begins[1:].tolist()):
        yield np.concatenate((single[lo:hi], pairs[lo : max(lo, hi - 1)]))


class FollowTheLeader:
    """Logistic regression by follow-the-regularised-leader updates (FTRL-proximal)."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        step = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / step, 0.0)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = n + gradient**2


def _counted(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots and how often each occurs, in the fewest bytes: all examples are kept in memory."""
    found, counts = np.unique(slots, return_counts=True)
    return found, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _scaled(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots with their scaled frequencies; the last slot is the constant."""
    total = max(1, int(counts.sum(dtype=np.int64)))
    return np.append(found, 1 << SLOT_BITS), np.append(10 * counts.astype(np.int64) / total, 1.0)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, epochs: int = EPOCHS) -> np.ndarray:
    """Weights learnt from columns ``id``, ``text`` and ``label`` (0 or 1).

    ``rows`` bounds the sample, so one task learns from all of it, in one
    order, and a rerun gives the same weights.  Without labels all are 0.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = []
        for batch in batches:
            texts, labels = batch.pop("text").tolist(), batch["label"].tolist()
            for part in slices(texts):
                examples += [(*_counted(slots), label) for slots, label in zip(features(texts[part]), labels[part])]
        model = FollowTheLeader()
        for epoch in range(epochs):
            for k in np.random.default_rng(epoch).permutation(len(examples)):
                found, counts, label = examples[k]
                model.learn(*_scaled(found, counts), label)
        yield pd.DataFrame({"weights": [model.weights(slice(None)).astype(np.float32).tobytes()]})
        examples.clear()
        give_back_memory()

    sample = labelled.orderBy(F.xxhash64("id"), "id", F.xxhash64("text")).limit(rows)
    fitted = sample.coalesce(1).mapInPandas(fit, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros((1 << SLOT_BITS) + 1, np.float32)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The score of each whole text; only those of one slice exist as Python objects at a time."""
    found = []
    for part in slices_of(pc.utf8_length(texts).fill_null(0).to_pylist()):
        for slots in features(texts[part].to_pylist()):
            mean = 10 * float(weights[slots].sum(dtype=np.float64)) / len(slots) if len(slots) else 0.0
            found.append(weights[-1] + mean)
    return 1 / (1 + np.exp(-np.clip(np.array(found, dtype=np.float64), -30, 30)))


def quality_scores(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``, 0 to 1: higher is better.

    Whole texts are scored; null and empty ones get the score of the constant.
    """
    known = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = pa.array(scores(texts, known.value))
        give_back_memory()
        return found

    return docs.select(F.struct("*").alias("row"), score(text_col).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of the labelled documents that may be learnt from, ``rows`` of them at most.

    Documents whose checksum is 2 modulo 4 are held out.  The ids are bounded
    before they are sent to the scan of the texts.
    """
    usable = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    usable = usable.where(F.col("label").isin(0, 1) & ~held_out(F.col("id"))).dropDuplicates(["id"])
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")


def held_out(id_: Column) -> Column:
    return F.coalesce(F.crc32(id_.cast("string")) % 4 == 2, F.lit(False))
