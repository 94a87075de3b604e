"""Mixing the sources of a corpus to target weights.

Each source's documents are put in a random order, end to end, as a line of
words.  Its share of the mix is the line up to its target, read over again
where the target exceeds the source.  The share is cut into blocks, and a
splitting tree deals the blocks to output shards: every node divides the exact
block counts of all sources between its halves by a multivariate
hypergeometric draw, as a full shuffle of all blocks would.  The draws depend
on the seed and the node alone, so any task can find the shard of any block.

Sources may be as many as documents: their targets and blocks are a table joined
to the documents.  Beyond a few hundred, neighbouring sources have their blocks
dealt as one group, in which a keyed permutation mixes them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BEFORE_GAP = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: The splitting tree deals the blocks of this many groups of neighbouring sources at most.
GROUPS = 256
#: ``monotonically_increasing_id`` counts the rows of a partition in its lower 33 bits.
_ROW_BITS = 33


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``number``: the place of each source by name, from 0, null last."""
    ordered = sources.orderBy(F.asc_nulls_last("source")).withColumn("id", F.monotonically_increasing_id())
    ordered = stored(ordered, "mix/sources").withColumn("part", F.shiftright("id", _ROW_BITS))
    # One row per partition of the sort: few enough to add up in one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    row = F.col("id").bitwiseAND((1 << _ROW_BITS) - 1)
    return ordered.join(F.broadcast(parts), "part").withColumn("number", F.col("before") + row).drop("id", "part", "before")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``number`` and ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in order of their names, null last, weigh ``weights``, repeating.  They
    split ``share`` times all sizes by weight, none above ``most_repeats`` times
    its own; what a source cannot take is shared again among those below
    their limit.
    """
    numbered = _numbered(sources)
    turn = F.col("number") % len(weights)
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)
    limit = F.col("source_size") * float(most_repeats)
    level, full = 0.0, -1
    while True:  # the level, words per unit of weight, rises until no further source is full
        is_full = limit <= weight * level
        taken = numbered.groupBy(turn.alias("turn")).agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_full, F.col("source_size")).otherwise(0)).alias("full_size"),
            F.count_if(is_full).alias("full"),
            F.count_if(~is_full).alias("open"),
        )
        rows = taken.collect()  # one row per weight
        open_weight = math.fsum(weights[r.turn] * r.open for r in rows)
        if full == (full := sum(r.full for r in rows)) or not open_weight:
            return numbered.withColumn("target", F.least(limit, weight * level) if open_weight else limit)
        level = (share * sum(r.size for r in rows) - most_repeats * sum(r.full_size for r in rows)) / open_weight


def _permuted(place: int, size: int, key: int) -> int:
    """Where a random permutation of ``range(size)``, chosen by ``key``, puts ``place``.

    A Feistel network permutes the next larger square; places outside the range
    are followed until they lead back into it.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    while True:
        left, right = place >> half, place & low
        for turn in range(4):
            left, right = right, left ^ xxhash.xxh64_intdigest(f"{turn}/{right}", key) & low
        place = left << half | right
        if place < size:
            return place


class SplittingTree:
    """Deals ``quotas[i]`` blocks of each source ``i`` to ``shards`` shards of equal size."""

    def __init__(self, quotas: Sequence[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, dtype=np.int64), shards, seed
        self._left = lru_cache(1 << 12)(self._draw_left)
        self.shard = lru_cache(1 << 12)(self._find_shard)

    def _draw_left(self, low: int, high: int, quotas: bytes) -> np.ndarray:
        counts = np.frombuffer(quotas, dtype=np.int64)
        middle = (low + high) // 2
        total = int(self.quotas.sum())
        here = total * middle // self.shards - total * low // self.shards
        return np.random.default_rng([self.seed, low, high]).multivariate_hypergeometric(counts, here)

    def _find_shard(self, source: int, block: int) -> int:
        """The shard of a block: down the tree, by the block's rank in its source's permutation."""
        rank = _permuted(block, int(self.quotas[source]), self.seed + source)
        low, high, quotas = 0, self.shards, self.quotas
        while high - low > 1:
            left = self._left(low, high, quotas.tobytes())
            middle = (low + high) // 2
            if rank < left[source]:
                high, quotas = middle, left
            else:
                rank, low, quotas = rank - int(left[source]), middle, quotas - left
        return low


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 65_536,
    shard_blocks: int = 16,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of each document.

    Sources in order of their names, null last, weigh ``weights``, repeating.
    Together they give ``share`` times the corpus, each at most
    ``most_repeats`` times its own words.  Returns one row per row of ``docs``:
    ``row`` (all its columns), ``size`` (words; 0 for null), ``source_size``,
    ``target``, ``taken`` and ``pieces``, an array of (words, shard), one for
    each time that the document is read.  All pieces are whole documents but
    for one at the end of a source's share, which makes its total exact.  An
    empty table gives an empty result, and so do sources without words.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("place"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weights, share, most_repeats)
    many = max(1, sources.count())
    groups = min(many, GROUPS)
    before = Window.partitionBy("group").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        sources.withColumn("quota", F.rint("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / block_words))
        .withColumn("group", F.floor(F.col("number") * groups / many).cast("int"))
        .withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
        .withColumnRenamed("source", "name")
    )
    quotas = [0] * groups
    for group in plan.groupBy("group").agg(F.sum("blocks").alias("blocks")).collect():
        quotas[group["group"]] = group.blocks
    shards = max(1, -(-sum(quotas) // shard_blocks))
    placed = _line(rows.join(plan, F.col("source").eqNullSafe(F.col("name"))))

    trees: list[SplittingTree] = []

    @F.pandas_udf("int")
    def shard(group: pd.Series, block: pd.Series) -> pd.Series:
        if not trees:
            trees.append(SplittingTree(quotas, shards, seed))
        return pd.Series([trees[0].shard(s, b) if b >= 0 else -1 for s, b in zip(group, block)], dtype="int32")

    columns = []
    for turn in range(most_repeats):
        at = F.col("start") + turn * F.col("source_size")
        left = F.greatest(F.lit(0), F.least("size", F.col("quota") - at))
        placed = placed.withColumn(f"words{turn}", left).withColumn(
            f"shard{turn}", shard("group", F.when(left > 0, F.col("first_block") + F.floor(at / block_words)).otherwise(-1))
        )
        columns.append(F.struct(F.col(f"words{turn}").alias("words"), F.col(f"shard{turn}").alias("shard")))
    return placed.select(
        "row",
        "size",
        "source_size",
        "target",
        sum(F.col(f"words{turn}") for turn in range(most_repeats)).alias("taken"),
        F.filter(F.array(*columns), lambda piece: piece["words"] > 0).alias("pieces"),
    )


def _line(rows: DataFrame) -> DataFrame:
    """Add ``start``: the words of the source that come before, in order of ``place``.

    A source is first cut into ranges of that order, so that no task has to
    sort all of a large one.
    """
    rows = rows.withColumn("range", F.shiftright("place", 52))
    before = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy("number", "range")
        .agg(F.sum("size").alias("words"))
        .select("number", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("number", "range").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return rows.join(ranges, ["number", "range"]).withColumn("start", F.col("start") + F.col("offset"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time that a document is read.

    Rows are laid out by shard, shuffled within each.  The text of a piece that
    ends a source's share is cut after its last word.
    """
    pieces = mix_sources(docs, text_col=text_col, **options).select("row", "size", F.posexplode("pieces"))
    text = F.col("row")[text_col]
    cut = F.array_join(F.slice(F.split(text, BEFORE_GAP), F.lit(1), F.col("col.words").cast("int")), "")
    pieces = pieces.withColumn("text", F.when(F.col("col.words") < F.col("size"), cut).otherwise(text))
    columns = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return (
        pieces.withColumn("shard", F.col("col.shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64("pos", "text"))
        .select(*columns)
    )
