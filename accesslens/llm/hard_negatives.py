"""Hard negatives for training embeddings: near misses of another label.

Vectors are rotated at random and kept as one bit per component, with their
alignment: how much of the vector points along its own code.  The inner product
of a code and an anchor, from popcounts, then gives an estimate of a score, and
by the Cauchy-Schwarz inequality the rest of the vector can't move it further
than a known distance.  Rows whose interval misses what is asked for are left
out; all others are scored exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import stored

#: Vectors are read as whole numbers of 1/256.
SCALE = 256
#: Bits of an anchor's rotated components in the popcounts.
PLANES = 6
#: Anchors that a task searches for at a time, and tasks that share the rows for them.
ANCHORS, STRIPES = 2048, 16
#: Anchors that are compared with a batch of rows at a time.
CHUNK = 64
#: Bounds of an open range of scores.
LOW, HIGH = -(1 << 62), 1 << 62


def rotation(size: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix, the same for each seed."""
    return np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class Codes:
    """One-bit codes of integer vectors: ``bits``, ``along`` (alignment) and ``rest`` (length of what is left)."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.bits = _words(turned > 0)
        self.along = np.where(turned > 0, turned, -turned).sum(1) / np.sqrt(len(turn))
        self.rest = np.sqrt(np.maximum(0, (turned**2).sum(1) - self.along**2))


def score_bounds(anchors: np.ndarray, turn: np.ndarray, bits: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product that each anchor can have with each coded vector."""
    turned, root = anchors @ turn, np.sqrt(len(turn))
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-12)
    levels = np.rint((turned - low) / step).astype(np.int64)
    error = np.abs(turned - low - step * levels).sum(1, keepdims=True) / root
    ones = np.bitwise_count(bits).sum(1, dtype=np.int64)
    weighed = np.zeros((len(anchors), len(bits)))
    for plane in range(PLANES):
        chosen = _words((levels >> plane) & 1 == 1)
        for word in range(bits.shape[1]):
            weighed += np.bitwise_count(chosen[:, word, None] & bits[None, :, word]) * float(1 << plane)
    # The sum of the anchor's components, each with the sign of its bit in the code.
    signed = low * (2 * ones - len(turn)) + step * (2 * weighed - levels.sum(1, keepdims=True))
    shared = signed / root
    least = np.maximum(0, np.abs(shared) - error)
    across = np.sqrt(np.maximum(0, (turned**2).sum(1, keepdims=True) - least**2))
    reach = along * error + rest * across
    # Rounding errors are far below a millionth of the lengths involved.
    reach += 1e-6 * np.sqrt(along**2 + rest**2) * np.sqrt((turned**2).sum(1, keepdims=True)) + 1e-6
    return along * shared - reach, along * shared + reach


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (doubles) of the rows that have a label and only finite components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    return rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & vectors[vector_col].isNotNull() & finite)


def _index(rows: DataFrame, size: int) -> DataFrame:
    """Rows with their whole-number vector and its code, stored."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(size)
        for batch in batches:
            if not len(batch):
                continue
            whole = np.zeros((len(batch), size))
            for i, vector in enumerate(batch["vector"]):
                whole[i, : len(vector)] = np.floor(SCALE * np.asarray(vector))
            codes = Codes(whole, turn)
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "label": batch["label"],
                    "whole": [v.tobytes() for v in whole.astype(np.int64)],
                    "bits": [b.tobytes() for b in codes.bits],
                    "along": codes.along,
                    "rest": codes.rest,
                }
            )

    label = rows.schema["label"].dataType.simpleString()
    schema = f"id long, label {label}, whole binary, bits binary, along double, rest double"
    return stored(rows.mapInPandas(code, schema).withColumn("row", F.monotonically_increasing_id()), "vector-codes")


def _matrix(packed: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1)


class Search:
    """The best rows found so far for a block of anchors, each with one or more ranges of scores."""

    def __init__(self, anchors: pd.DataFrame, turn: np.ndarray, most: int, same_label: bool):
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.whole = _matrix(anchors["whole"], np.int64)
        self.ranges = _matrix(anchors["ranges"], np.int64).reshape(len(anchors), -1, 2)
        self.turn, self.most, self.same_label = turn, most, same_label
        #: Best scores and ids per anchor and range, best first; an id of -1 is a free place.
        self.scores = np.full((*self.ranges.shape[:2], most), LOW, np.int64)
        self.found = np.full(self.scores.shape, -1, np.int64)
        self.taken = np.zeros(self.scores.shape, bool)

    def visit(self, rows: pd.DataFrame) -> None:
        ids, labels, whole = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["whole"], np.int64).astype(float)
        coded = _matrix(rows["bits"], np.uint64), rows["along"].to_numpy(), rows["rest"].to_numpy()
        for start in range(0, len(self.ids), CHUNK):
            part = slice(start, start + CHUNK)
            anchors = self.whole[part].astype(float)
            low, high = score_bounds(anchors, self.turn, *coded)
            wanted = ((self.labels[part, None] == labels) == self.same_label) & (self.ids[part, None] != ids)
            near = [wanted & self._near(part, slot, wanted, low, high) for slot in range(self.ranges.shape[1])]
            rest = np.flatnonzero(np.logical_or.reduce(near).any(0))
            # Whole numbers below 2^53, which doubles multiply and add without rounding.
            scores = (anchors @ whole[rest].T).astype(np.int64)
            for slot, found in enumerate(near):
                self._keep(part, slot, found[:, rest], scores, ids[rest])

    def _near(self, part: slice, slot: int, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The rows whose interval says that they may be among the best in the range."""
        least, most = self.ranges[part, slot, 0, None], self.ranges[part, slot, 1, None]
        floor = np.maximum(least, self.scores[part, slot, -1:]).astype(float)
        if low.shape[1] >= self.most:
            # So many rows surely in the range beat every row that can't reach the last of them.
            sure = np.where(wanted & (low >= least) & (high <= most), low, -np.inf)
            floor = np.maximum(floor, np.partition(sure, -self.most, axis=1)[:, -self.most, None])
        return (high >= floor) & (low <= most)

    def _keep(self, part: slice, slot: int, near: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge the rows in the range into the best so far."""
        least, most = self.ranges[part, slot, 0, None], self.ranges[part, slot, 1, None]
        scores = np.where(near & (scores >= least) & (scores <= most), scores, LOW)
        floor = self.scores[part, slot, -1:]
        if scores.shape[1] > self.most:
            floor = np.maximum(floor, np.partition(scores, -self.most, axis=1)[:, -self.most, None])
        anchor, row = np.nonzero((scores >= floor) & (scores > LOW))
        old_anchor, old_place = np.nonzero(self.taken[part, slot])
        score = np.concatenate((self.scores[part, slot][old_anchor, old_place], scores[anchor, row]))
        number = np.concatenate((self.found[part, slot][old_anchor, old_place], ids[row]))
        anchor = np.concatenate((old_anchor, anchor))
        order = np.lexsort((number, -score, anchor))
        anchor, score, number = anchor[order], score[order], number[order]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept = place < self.most
        at = (anchor[kept] + part.start, slot, place[kept])
        self.scores[at], self.found[at], self.taken[at] = score[kept], number[kept], True

    def result(self) -> pd.DataFrame:
        anchor, slot, place = np.nonzero(self.taken)
        at = anchor, slot, place
        return pd.DataFrame({"anchor_id": self.ids[anchor], "slot": slot + 1, "id": self.found[at], "score": self.scores[at]})


def _each(n: int) -> Column:
    """A row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _best(index: DataFrame, anchors: DataFrame, n_anchors: int, size: int, most: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``slot``, ``place``, ``id`` and ``score`` of the ``most`` best rows of each range of each anchor.

    ``anchors`` are rows of the index with ``ranges``, packed pairs of a least
    and a largest score.  They are dealt to blocks and the rows to stripes.  A
    task streams a stripe past a block and keeps only the best, so neither a
    task nor the merge of the stripes grows with the number of rows.
    """
    blocks = max(1, -(-n_anchors // ANCHORS))
    fields = ["id", "label", "whole", "bits", "along", "rest"]
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    asked = anchors.select(own, _each(STRIPES).alias("stripe"), F.lit(0).alias("kind"), *fields, "ranges")
    stripe = F.pmod(F.col("row"), F.lit(STRIPES)).cast("long").alias("stripe")
    rows = index.select(_each(blocks).alias("block"), stripe, F.lit(1).alias("kind"), *fields, F.lit(None).cast("binary").alias("ranges"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn, cell, asked, found = rotation(size), None, [], None
        for batch in batches:
            for key, part in batch.groupby(["block", "stripe"], sort=True):
                if key != cell:
                    if found:
                        yield found.result()
                    cell, asked, found = key, [], None
                asked.append(part[part["kind"] == 0])
                part = part[part["kind"] == 1]
                if len(part) and (found or sum(map(len, asked))):
                    found = found or Search(pd.concat(asked), turn, most, same_label)
                    found.visit(part)
        if found:
            yield found.result()

    cells = asked.union(rows).repartition("block", "stripe").sortWithinPartitions("block", "stripe", "kind")
    tops = cells.mapInPandas(search, "anchor_id long, slot int, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return tops.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that are clearly less near.

    A score is the inner product of two vectors in units of 1/256.  An anchor's
    positives are the other rows of its label with the highest scores; a
    positive's negatives are the best rows of other labels whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's.  Ties go to
    the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on ``vectors``.  Rows without id or label, and
    vectors that are null or have a null or non-finite component, take no part.
    A shorter vector counts as if zeros followed.  Rows with the id of an
    anchor are never its partners; other repeated rows count one by one.  An
    empty table gives an empty result.  Scores are exact while they stay below
    2^53.  Other columns are ignored.
    """
    rows = usable_vectors(vectors, id_col, vector_col, label_col)
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    index = _index(rows, size)
    chosen = vectors.where(is_anchor).select(F.col(id_col).alias("id")).distinct()
    anchors = stored(index.join(chosen, "id", "left_semi").dropDuplicates(["id"]), "anchors")
    n_anchors = anchors.count()
    whole = F.lit(np.array([LOW, HIGH], np.int64).tobytes())
    near = _best(index, anchors.withColumn("ranges", whole), n_anchors, size, positives, same_label=True)
    near = stored(near.select("anchor_id", F.col("place").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    @F.pandas_udf("binary")
    def ranges(scores: pd.Series) -> pd.Series:
        def packed(best: np.ndarray) -> bytes:
            found = np.full((positives, 2), [HIGH, LOW], np.int64)
            for i, score in enumerate(best):
                found[i] = -(-least_percent * int(score) // 100), most_percent * int(score) // 100
            return found.tobytes()

        return scores.map(packed)

    in_order = F.transform(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))), lambda p: p["positive_score"])
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(in_order.alias("scores"))
    wanted = anchors.join(wanted.select("id", ranges("scores").alias("ranges")), "id")
    far = _best(index, wanted, n_anchors, size, negatives, same_label=False)
    return near.join(far.withColumnRenamed("id", "negative_id"), ["anchor_id", "slot"]).select(
        "anchor_id",
        "positive_id",
        F.col("place").alias("rank"),
        "negative_id",
        "positive_score",
        F.col("score").alias("negative_score"),
    )
