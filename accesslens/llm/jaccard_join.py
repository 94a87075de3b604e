"""Groups of documents whose sets of word n-grams largely overlap.

The similarity join is a sparse matrix product.  Rows are documents, columns
are n-grams, and the product of the matrix with its transpose counts what each
pair of documents shares.  Only blocks of that product that can hold a linked
pair are computed:

1.  Documents with the same set of n-grams are one row.
2.  Two sets that overlap by the wanted share must have some of their rarest
    n-grams in common, so a row is listed under those alone (its size and the
    threshold tell how many).  Frequent n-grams come last in that order.
3.  Overlaps are first counted within the lists.  Pairs that share fewer of
    their rarest n-grams than their sizes ask for are discarded.  A long list,
    which only copies of one text or passage make, is taken as a whole: its
    rows are tied to one of them, never to each other.
4.  Rows tied together form the blocks that are multiplied, a slab of columns
    at a time.  Pairs below the bound that their sizes set are discarded, and
    a spanning forest of the others is handed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.hashing import mix, shingle_sets, slices
from accesslens.llm.tables import give_back_memory, stored

#: Rows of a block of the product; a task multiplies two blocks at most.
BLOCK_ROWS = 1024
#: Columns of the slabs in which a block's overlaps are counted.
SLAB_COLUMNS = 2048
#: Pairs are counted in lists up to this length; the rows of longer ones are all tied together.
LONG_LIST = 128
#: Most frequent n-grams that are known to every task.  They only shape the order.
COMMON_NGRAMS = 500_000
#: N-grams that a task counts at once.
COUNTED_NGRAMS = 4_000_000


def jaccard_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 4,
    percent: int = 85,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` per cent of their union in common.  A shorter text is one
    shingle; a null or empty one has none and is linked with nothing.
    ``component_id`` is the smallest id that links reach.  Rows with a null id
    take part and give no id to their component.  Repeated rows are all
    returned.  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, id_col, text_col, words, percent).select(
        F.col("doc_id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _row_hash(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), text_col)


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document, with ``row_hash``, ``component`` (null without words) and its smallest id."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("row_key"),
        _row_hash(id_col, text_col).alias("row_hash"),
        F.col(text_col).alias("text"),
    )
    common = docs.sparkSession.sparkContext.broadcast(_common_ngrams(rows, words))
    profile = stored(
        rows.mapInPandas(
            lambda batches: _profiles(batches, words, percent, common.value),
            "doc_id long, row_key long, row_hash long, set_key long, n_shingles long, rare array<long>",
        ),
        "jaccard-profiles",
    )
    cells = stored(_cells(connected_components(_ties(profile, percent))), "jaccard-cells")
    links = (
        _with_texts(cells, profile, rows)
        .repartition("centre", "i", "j")
        .sortWithinPartitions("centre", "i", "j")
        .mapInPandas(lambda batches: _links(batches, words, percent), "a long, b long")
    )
    reached = connected_components(links)
    sets = profile.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    sets = sets.join(reached.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    lowest = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = sets.where("set_key is not null").join(lowest, "component").select("set_key", "component", "component_id")
    return profile.join(named, "set_key", "left").select("doc_id", "row_hash", "n_shingles", "component", "component_id")


def without_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id, and all rows without words.

    Null ids come last.  Of different rows that share the smallest id, and of
    rows that repeat id and text, one stays.
    """
    grouped = _grouped(docs, id_col, text_col, **options).where("n_shingles > 0")
    versions = grouped.groupBy("component", "doc_id", "row_hash").agg(F.count("*").alias("copies"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_hash")
    first = versions.groupBy("component").agg(F.min(place)["row_hash"].alias("first"))
    stays = F.col("row_hash") == F.col("first")
    marked = versions.join(first, "component").where(~stays | (F.col("copies") > 1))
    marked = stored(marked.select("row_hash", stays.alias("stays")), "jaccard-marked")
    rows = docs.select(F.struct("*").alias("row"), _row_hash(id_col, text_col).alias("row_hash"))
    once = rows.join(marked.where("stays"), "row_hash").groupBy("row_hash").agg(F.first("row").alias("row"))
    return rows.join(marked, "row_hash", "left_anti").select("row.*").union(once.select("row.*"))


def _common_ngrams(rows: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted by hash, with their counts.

    Counts are sums over all documents of what repeats among the n-grams that a
    task counts at once.  They need not be exact: any order that all documents
    share is a valid one.
    """

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, size = [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                seen += shingle_sets(texts[part], words)
                size += sum(map(len, seen[-len(texts[part]) :]))
                if size > COUNTED_NGRAMS:
                    found, seen, size = _repeats(seen), [], 0
                    yield found
        found, seen = _repeats(seen), []
        yield found
        batch = texts = found = None
        give_back_memory()

    top = (
        rows.select("text")
        .mapInPandas(repeated, "ngram long, n long")
        .groupBy("ngram")
        .agg(F.sum("n").alias("n"))
        .where("n >= 8")
        .orderBy(F.desc("n"), "ngram")
        .limit(COMMON_NGRAMS)
        .toPandas()
    )
    ngrams, counts = top["ngram"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(ngrams)
    return ngrams[order], counts[order]


def _repeats(sets: list[np.ndarray]) -> pd.DataFrame:
    found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
    return pd.DataFrame({"ngram": found[counts > 1].view(np.int64), "n": counts[counts > 1]})


def _set_key(ngrams: np.ndarray) -> int:
    """A hash of a whole set of n-grams."""
    total = np.add.reduce(mix(ngrams ^ np.uint64(len(ngrams))))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _rarest(ngrams: np.ndarray, percent: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The n-grams of which every linked set must have one: the rarest few."""
    listed = len(ngrams) - -(-percent * len(ngrams) // 100) + 1
    known, counts = common
    if len(known):
        at = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
        often = np.where(known[at] == ngrams, counts[at], 0)
        ngrams = ngrams[np.argsort(often, kind="stable")]
    return ngrams[:listed]


def _profiles(
    batches: Iterator[pd.DataFrame], words: int, percent: int, common: tuple[np.ndarray, np.ndarray]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts):
            keys, sizes, rare, seen = [], [], [], set()
            for ngrams in shingle_sets(texts[part], words):
                key = _set_key(ngrams) if len(ngrams) else None
                keys.append(key)
                sizes.append(len(ngrams))
                new = key is not None and key not in seen
                rare.append(_rarest(ngrams, percent, common).view(np.int64) if new else None)
                seen.add(key)
            yield batch.iloc[part][["doc_id", "row_key", "row_hash"]].assign(
                set_key=pd.array(keys, dtype="Int64"), n_shingles=sizes, rare=rare
            )
        batch = texts = rare = None
        give_back_memory()


def _ties(profile: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows that tie together all rows that may be linked."""
    under = Window.partitionBy("ngram")
    lists = stored(
        profile.where("rare is not null")
        .select("set_key", "n_shingles", F.explode("rare").alias("ngram"))
        .select("*", F.count("*").over(under).alias("length"), F.min("set_key").over(under).alias("low"))
        .withColumn("high", F.max("set_key").over(under))
        .where("low < high")
        .drop("high")
        .distinct(),
        "jaccard-lists",
    )
    short = lists.where(F.col("length") <= LONG_LIST)
    left = short.select("ngram", F.col("set_key").alias("a"), F.col("n_shingles").alias("m"))
    right = short.select("ngram", F.col("set_key").alias("b"), F.col("n_shingles").alias("n"))
    near = f"a < b AND 100 * least(m, n) >= {percent} * greatest(m, n)"
    # Beyond the lists, a pair shares no more than what one of its rows has left.
    wanted = f"ceil({percent} * (m + n) / {100 + percent}) - ceil({percent} * greatest(m, n) / 100) + 1"
    pairs = (
        left.join(right, "ngram")
        .where(near)
        .groupBy("a", "b", "m", "n")
        .count()
        .where(F.col("count") >= F.expr(wanted))
        .select("a", "b")
    )
    return pairs.union(lists.where(F.col("length") > LONG_LIST).select("low", "set_key"))


def _cells(tied: DataFrame) -> DataFrame:
    """Rows tied together (a centre), and in which blocks (i, j) of their product each is."""
    sizes = tied.groupBy(F.col("component").alias("centre")).agg(
        F.ceil((F.count("*") + 1) / BLOCK_ROWS).cast("int").alias("blocks")
    )
    members = tied.select(F.col("component").alias("centre"), F.col("node").alias("set_key")).join(sizes, "centre")
    members = members.union(sizes.select("centre", F.col("centre").alias("set_key"), "blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")),
    )
    return members.withColumn("own", own).select("centre", "set_key", "own", F.inline(pairs))


def _with_texts(cells: DataFrame, profile: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row of a cell with one text that has its set of n-grams."""
    sources = profile.where("set_key is not null").groupBy("set_key").agg(F.min("row_key").alias("row_key"))
    return rows.select("row_key", "text").join(cells.join(sources, "set_key"), "row_key")


def _links(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Multiply the cells of a partition, which come one after another."""
    cell, blocks = None, ({}, {})
    for batch in batches:
        texts = batch["text"].tolist()
        found = (s for part in slices(texts) for s in shingle_sets(texts[part], words))
        where = batch[["centre", "i", "j"]].itertuples(index=False, name=None)
        for here, own, key, ngrams in zip(where, batch["own"], batch["set_key"], found):
            if here != cell:
                yield _forest(*blocks, percent)
                cell, blocks = here, ({}, {})
            if _set_key(ngrams) == key:  # another row may share the id of the wanted one
                blocks[own != here[1]][key] = ngrams
    yield _forest(*blocks, percent)
    blocks = None
    give_back_memory()


def _forest(left: dict[int, np.ndarray], right: dict[int, np.ndarray], percent: int) -> pd.DataFrame:
    """Links that connect what the pairs above the threshold connect.

    Pairs are those of a row of each block, or all of ``left`` where it is alone.
    """
    keys, edges = [*left, *right], []
    if len(keys) > 1:
        sets = [*left.values(), *right.values()]
        sizes = np.array([len(s) for s in sets], dtype=np.float32)
        rows, columns = slice(0, len(left)), slice(len(left) if right else 0, len(keys))
        shared = _overlaps(sets, rows, columns)
        near = 100 * shared >= percent * (sizes[rows, None] + sizes[None, columns] - shared)
        linked = np.zeros((len(keys), len(keys)), dtype=bool)
        linked[rows, columns] = near
        linked[columns, rows] |= near.T
        open_ = np.ones(len(keys), dtype=bool)
        for root in range(len(keys)):
            front = [root] if open_[root] else []
            open_[root] = False
            while front:
                found = np.flatnonzero(linked[front.pop()] & open_)
                open_[found] = False
                edges += [(keys[root], keys[k]) for k in found]
                front += found.tolist()
    return pd.DataFrame(edges, columns=["a", "b"], dtype=np.int64)


def _overlaps(sets: list[np.ndarray], rows: slice, columns: slice) -> np.ndarray:
    """How many n-grams the sets in ``rows`` share with those in ``columns``.

    That is the incidence matrix times its transpose.  Sums are exact up to
    2^24 shared n-grams; n-grams of one set only are left out, and the
    overlap of a set with itself does not matter.
    """
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, ngram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    row, ngram = row[shared[ngram]], (np.cumsum(shared) - 1)[ngram[shared[ngram]]]
    order = np.argsort(ngram, kind="stable")
    row, ngram = row[order], ngram[order]
    total = np.zeros((len(sets[rows]), len(sets[columns])), dtype=np.float32)
    starts = np.arange(0, shared.sum(), SLAB_COLUMNS)
    for start, lo, hi in zip(starts, np.searchsorted(ngram, starts), np.searchsorted(ngram, starts + SLAB_COLUMNS)):
        slab = np.zeros((len(sets), min(SLAB_COLUMNS, ngram[hi - 1] - start + 1)), dtype=np.float32)
        slab[row[lo:hi], ngram[lo:hi] - start] = 1
        total += slab[rows] @ slab[columns].T
    return total
