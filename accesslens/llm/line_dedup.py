"""Fuzzy duplicates among the lines of all documents.

A line's shingles are the runs of eight characters that start at each of its
characters.  MinHash signatures of the distinct lines are cut into bands, and
lines that agree in a band are compared by their whole sets of shingles: first
each with one line of the band, then all that this has not joined with each
other, in blocks of bounded size.  Similar lines are joined to components, and one
line of each component stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.fingerprints import one_permutation
from accesslens.llm.tables import stored

SHINGLE_CHARS = 8
#: A line that has a shingle beyond its indentation.
LONG_ENOUGH = rf"(?s)\S.{{{SHINGLE_CHARS - 1}}}"
#: 7 bands of 3 values find 99.3 % of the pairs with a similarity of 0.8.
BANDS, BAND_VALUES, BIN_BITS = 7, 3, 5
#: Least share of their shingles that similar lines have in common, in per cent.
SIMILAR = 80
#: Shingles of a block of lines; a task compares two blocks at a time.
BLOCK_SHINGLES = 1 << 16


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("version"),
        F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("line_no", "line"),
    )
    # Never null for Spark either, so that it adds no filter that hashes each line once more.
    return rows.withColumn("line_id", F.coalesce(F.unhex(F.md5(F.lower("line"))), F.lit(b"")))


def _distinct(lines: DataFrame) -> DataFrame:
    """``line_id`` and lower-case ``line`` of the distinct lines that have shingles.

    Rows stay dealt by ``line_id``, so one shuffle of the texts serves to sign them and to fetch them again.
    """
    long = lines.select("line_id", F.lower("line").alias("line")).where(F.regexp_like("line", F.lit(LONG_ENOUGH)))
    return long.groupBy("line_id").agg(F.min("line").alias("line"))


def _banded(texts: DataFrame) -> DataFrame:
    """``line_id`` and ``band``, for each of the bands of each of the distinct lines."""
    size = F.length("line") - SHINGLE_CHARS + 1
    # With four bytes for every character, each shingle is found without a walk from the start of the line.
    # The outer loop over one element keeps Spark from encoding the line anew for each shingle.
    hashes = F.transform(
        F.array(F.encode("line", "UTF-32")),
        lambda wide: F.transform(
            F.sequence(F.lit(1), 4 * size, F.lit(4)), lambda at: F.xxhash64(F.substring(wide, at, F.lit(4 * SHINGLE_CHARS)))
        ),
    )
    signed = texts.select("line_id", F.get(hashes, F.lit(0)).alias("hashes"))
    bands = (F.xxhash64(F.lit(k), F.slice("bins", BAND_VALUES * k + 1, BAND_VALUES)) for k in range(BANDS))
    signed = one_permutation(signed, "hashes", "bins", BIN_BITS)
    return signed.select("line_id", F.explode(F.array(*bands)).alias("band"))


def _shingles(line: str) -> Column:
    found = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{SHINGLE_CHARS}}}))"), 1)
    return F.array_distinct(F.transform(found, lambda s: F.xxhash64(s)))


def _similar(a: Column, b: Column) -> Column:
    # The sizes alone rule out many pairs.
    near = 100 * F.least(F.size(a), F.size(b)) >= SIMILAR * F.greatest(F.size(a), F.size(b))
    return near & ((100 + SIMILAR) * F.size(F.array_intersect(a, b)) >= SIMILAR * (F.size(a) + F.size(b)))


def similar_lines(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``line_id`` that connect what the similar pairs of all bands connect."""
    texts, band = _distinct(lines), Window.partitionBy("band")
    met = _banded(texts).withColumns({"low": F.min("line_id").over(band), "high": F.max("line_id").over(band)})
    met = met.where("low < high").groupBy("line_id").agg(F.collect_list(F.struct("band", "low")).alias("meetings"))
    # Only lines that agree with another in a band are kept with their text.
    met = stored(texts.join(met, "line_id"), "line-meetings")
    lows = F.array_distinct(F.col("meetings.low"))
    pairs = met.select(F.col("line_id").alias("a"), F.col("line").alias("text_a"), F.explode(lows).alias("b")).where("a != b")
    lowest = met.where(F.array_contains("meetings.low", F.col("line_id"))).select("line_id", "line").toDF("b", "text_b")
    pairs = pairs.join(lowest, "b").select("a", "b", _shingles("text_a").alias("sa"), _shingles("text_b").alias("sb"))
    joined = connected_components(pairs.where(_similar(F.col("sa"), F.col("sb"))).select("a", "b"))
    return joined.toDF("a", "b").union(_links_between(met, joined))


def _links_between(met: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of components in ``joined`` of which two lines that agree in a band are similar.

    The lowest line of a band has been compared with all others.  These are
    dealt to blocks, and every two blocks are compared.
    """
    size = F.length("line") - SHINGLE_CHARS + 1
    others = met.select("line_id", size.alias("size"), F.inline("meetings")).where("line_id != low")
    named = others.join(joined.toDF("line_id", "component"), "line_id", "left")
    named = named.select("band", "line_id", "size", F.coalesce("component", "line_id").alias("component"))
    open_ = named.groupBy("band").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"),
    )
    members = named.join(open_.where("low < high").select("band", "blocks"), "band")
    members = members.withColumn("own", F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")),
    )
    cells = members.select("band", "line_id", "component", "own", F.inline(cells)).join(met.select("line_id", "line"), "line_id")
    line = F.struct("component", _shingles("line").alias("shingles"))
    cells = (
        cells.repartition("band", "i", "j")
        .select("band", "i", "j", "own", line.alias("line"))
        .groupBy("band", "i", "j")
        .agg(
            F.collect_list(F.when(F.col("own") == F.col("i"), F.col("line"))).alias("left"),
            F.collect_list(F.when(F.col("own") == F.col("j"), F.col("line"))).alias("right"),
        )
    )

    def links(x: Column) -> Column:
        def linked(y: Column) -> Column:
            # Within one block, each pair comes in both orders.
            new = (x["component"] < y["component"]) | ((x["component"] > y["component"]) & (F.col("i") < F.col("j")))
            return new & _similar(x["shingles"], y["shingles"])

        ends = F.transform(F.filter("right", linked), lambda y: y["component"])
        return F.transform(F.array_distinct(ends), lambda end: F.struct(x["component"].alias("a"), end.alias("b")))

    return cells.select(F.inline(F.array_distinct(F.flatten(F.transform("left", links))))).distinct()


def line_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the id, ``version`` (a hash of its text), ``n_lines`` and ``dropped``.

    ``dropped`` lists the numbers, from 0, of the lines that repeat another
    line of the corpus: they share 80 % of their shingles with it, directly or
    by way of others.  The occurrence in the document with the smallest id
    stays, the first one there.  Lines too short for a shingle, blank ones
    included, are never dropped.  Null texts have one empty line; null ids come
    first; rows that repeat id and text are treated alike.  Other columns are
    ignored.
    """
    lines = _lines(docs, id_col, text_col)
    linked = connected_components(similar_lines(lines)).toDF("line_id", "component")
    places = lines.where(F.regexp_like("line", F.lit(LONG_ENOUGH))).select("doc_id", "version", "line_no", "line_id")
    places = places.join(linked, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    place = F.struct("doc_id", "version", "line_no")
    first = places.groupBy("component").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    dropped = (
        places.join(first, "component")
        .where(place > F.col("first"))
        .groupBy(F.col("doc_id").alias("own_id"), F.col("version").alias("own_version"))
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    )
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("version"),
        F.size(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("n_lines"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version"))
    return rows.join(dropped, same, "left").select(
        F.col("doc_id").alias(id_col),
        "version",
        "n_lines",
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``line_duplicates`` drops; null texts stay null."""
    found = line_duplicates(docs, id_col, text_col).where(F.size("dropped") > 0).distinct()
    found = found.select(F.col(id_col).alias("own_id"), F.col("version").alias("own_version"), "dropped")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version"))
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("dropped", i))
    cleaned = F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(kept, "\n"))
    rows = rows.join(found, same, "left").withColumn("cleaned", cleaned)
    return rows.select(*(F.col("cleaned").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
