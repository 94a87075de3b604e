"""Document fingerprints: one-permutation MinHash, as column expressions.

Every word shingle is hashed once and falls into a bin by its highest bits;
the smallest hash of each bin is kept.  An empty bin takes the value of the
first full one in a random order of its own (optimal densification), so likeness
stays unbiased for short texts.  Only the low-order bits are stored, and the
matches that those bits give by chance are taken off the estimate.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 7
#: Stored bits of each bin.
LOW_BITS = 8
WORDS = 5
_GAPS = r"[\x20\x09-\x0D]+"


def one_permutation(df: DataFrame, hashes: str, out: str, bin_bits: int = BIN_BITS) -> DataFrame:
    """Add ``out``: the smallest of ``hashes`` (longs) in each of ``2 ** bin_bits`` bins.

    Empty bins are filled; ``out`` is an empty array where there are no hashes.
    """
    bins, shift = 1 << bin_bits, 64 - bin_bits
    orders = [[i, *random.Random(i).sample([j for j in range(bins) if j != i], bins - 1)] for i in range(bins)]
    probes = F.from_json(F.lit(json.dumps(orders)), "array<array<int>>")  # folded into one constant

    def bin_of(h: Column) -> Column:
        return F.shiftright(h, shift).cast("int") + bins // 2

    def first_of_bin(h: Column, i: Column) -> Column:
        return (i == 0) | (bin_of(h) != bin_of(F.get("_sorted", i - 1)))

    def own(i: Column) -> Column:
        return F.get("_least", F.array_position("_full", i).cast("int") - 1)

    def filled(order: Column) -> Column:
        # The first full bin ends the search, mostly after a few probes.
        return F.coalesce(*(F.get("_own", F.get(order, F.lit(k))) for k in range(bins)))

    df = df.withColumn("_sorted", F.sort_array(hashes))
    df = df.withColumn("_least", F.filter("_sorted", first_of_bin))
    df = df.withColumn("_full", F.transform("_least", bin_of))
    # The size test spares full rows the search, and keeps Spark from moving "_full" into the loop.
    size = F.size("_full")
    places = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), own)
    df = df.withColumn("_own", F.when((size > 0) & (size < bins), places).otherwise(F.col("_least")))
    size = F.size("_own")
    every = F.when((size > 0) & F.exists("_own", F.isnull), F.transform(probes, filled)).otherwise(F.col("_own"))
    return df.withColumn(out, every).drop("_sorted", "_least", "_full", "_own")


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the low-order bits of each bin, for the whole of column ``text``.

    A text of fewer than five words is one shingle; one without words has an
    empty fingerprint.
    """
    df = df.withColumn("_words", F.array_remove(F.split(F.lower(text), _GAPS), ""))
    size = F.size("_words")
    shingles = F.transform(
        F.slice("_words", F.lit(1), F.greatest(size - WORDS + 1, F.lit(1))),
        lambda word, i: F.xxhash64(word, *(F.get("_words", i + k) for k in range(1, WORDS))),
    )
    df = df.withColumn("_hashes", F.when(size > 0, shingles).otherwise(F.array().cast("array<long>")))
    df = one_permutation(df, "_hashes", "_bins")
    low = F.transform("_bins", lambda h: h.bitwiseAND((1 << LOW_BITS) - 1).cast("short"))
    return df.withColumn(out, low).drop("_words", "_hashes", "_bins")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles of two texts, 0 to 1."""
    chance = 1 / (1 << LOW_BITS)
    matches = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    share = (matches / F.size(a) - chance) / (1 - chance)
    both_empty = (F.size(a) == 0) & (F.size(b) == 0)
    return F.when(both_empty, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(F.greatest(share, F.lit(0.0)))


def packed(bins: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits, two for each bin."""
    return F.array_join(F.transform(bins, lambda b: F.lpad(F.lower(F.hex(b.cast("long"))), 2, "0")), "")


def with_next(df: DataFrame, id_col: str, text_col: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``derive(df)``, which adds columns made from the text, and ``next_`` columns.

    Those hold the text and the derived columns of the row with the next
    smaller id; the last row gets the first's.  Ids are cut into ranges, ordered
    in parallel, and only the first row of each range looks across.  Rows with
    one id follow each other by hash.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.lit([k / ranges for k in range(1, ranges)] or [0.5])
    bounds = df.agg(F.percentile_approx(id_col, steps, 10 * ranges)).first()[0] or []
    place = F.size(F.filter(F.lit(sorted({*bounds})) if bounds else F.array(), lambda b: b < F.col(id_col)))
    df = df.withColumn("_range", F.when(F.col(id_col).isNull(), -1).otherwise(place))
    df = df.withColumn("_order", F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))), F.xxhash64(text_col)))
    heads = derive(df.groupBy("_range").agg(F.max_by(text_col, "_order").alias(text_col)))
    columns = [c for c in heads.columns if c != "_range"]
    across = Window.orderBy(F.desc("_range"))  # one row for each range
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select(
        "_range", *(F.coalesce(F.lead(c).over(across), F.first(c).over(whole)).alias(f"_head_{c}") for c in columns)
    )
    within = Window.partitionBy("_range").orderBy(F.desc("_order"))
    rows = derive(df).withColumns({f"_next_{c}": F.lead(c).over(within) for c in columns}).join(heads, "_range")
    rows = rows.withColumns({f"next_{c}": F.coalesce(f"_next_{c}", f"_head_{c}") for c in columns})
    return rows.drop("_range", "_order", *(f"{part}_{c}" for part in ("_next", "_head") for c in columns))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, and those of an edited text and of the next document.

    The edited text has its second half replaced by the start of the next
    document in descending order of ids.  Returns the id, ``n_chars``,
    ``edited`` (the text), ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  Null texts are empty, null ids come
    last, repeated rows are returned as they are, other columns are ignored.
    """
    df = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    df = with_next(df, "id", "text", lambda rows: with_fingerprint(rows, "text", "print"))
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    start = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half)
    df = df.withColumn("edited", F.concat(start, F.substring(F.col("next_text"), F.lit(1), half)))
    df = with_fingerprint(df, "edited", "edited_print")
    return df.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited",
        packed(F.col("print")).alias("fingerprint"),
        packed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
