"""Secrets in text: known forms, and strings that look random.

Known forms are found by pattern.  Other long identifiers are judged by two
Markov models of characters, one of random strings and one of ordinary
identifiers: what the first explains better is reported too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Identifiers that the models judge: long, with a letter.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
KINDS = ["assign", "access", "hex", "random"]

#: Characters of the models, after case folding; anything else is one more.
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: About so many documents with known secrets are learnt from, chosen by the hash of their text.
TRAINING_DOCUMENTS = 5000
#: A string counts as random when that is so many times likelier.
ODDS = 1000


def _spans(text: Column, pattern: str, kind: int, fits: Column | None = None) -> Column:
    """Places of the matches, from the lengths of what lies between and of the matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    fits = F.transform(found, lambda _: F.lit(True)) if fits is None else fits
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda s: F.length(s))
    parts = F.zip_with(gaps, found, lambda gap, s: F.struct(gap.alias("gap"), F.length(s).alias("length")))
    parts = F.zip_with(parts, fits, lambda p, fit: F.struct(p["gap"].alias("gap"), p["length"].alias("length"), fit.alias("fits")))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + part["length"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(part["fits"], F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    places = F.aggregate(parts, start, add, lambda seen: seen["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), places).otherwise(empty)


def known_spans(text: Column) -> Column:
    """Spans (start, kind, end) of the known forms, in order."""
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), 2), lambda s: F.length(s) >= 6)
    return F.sort_array(
        F.concat(_spans(text, ASSIGN, 0, long_enough), _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    )


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``string`` and ``label``: known secrets (1) and the long words around them (0)."""
    text = F.col(text_col)
    secret = rf"{ASSIGN}|{ACCESS}|{HEX}"
    telling = docs.select(text.alias("text")).where(F.regexp_like("text", F.lit(secret)))
    share = TRAINING_DOCUMENTS / max(telling.count(), TRAINING_DOCUMENTS)
    picked = F.shiftrightunsigned(F.xxhash64("text"), 11) < share * 2**53
    chosen = docs.select(text.alias("text")).where(picked).where(F.regexp_like("text", F.lit(secret))).distinct()
    text = F.col("text")
    secrets = F.concat(
        F.regexp_extract_all(text, F.lit(ASSIGN), 2), *(F.regexp_extract_all(text, F.lit(p), 0) for p in (ACCESS, HEX))
    )
    words = F.regexp_extract_all(F.regexp_replace(text, secret, " "), F.lit(r"[A-Za-z0-9_-]{6,}"), 0)
    return chosen.select(F.explode(secrets).alias("string"), F.lit(1).alias("label")).union(
        chosen.select(F.explode(words), F.lit(0))
    )


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary."""
    size = len(LETTERS) + 1
    string = F.lower("string")
    counts = labelled.select("label", F.explode(_pairs(string)).alias("pair"))
    counts = counts.groupBy("label", _number("pair").alias("number")).count()  # size * size * 2 rows at most
    seen = [[[1.0] * size for _ in range(size)] for _ in range(2)]
    for r in counts.collect():
        seen[r.label][r.number // size][r.number % size] += r["count"]
    return [
        math.log(seen[1][a][b] / sum(seen[1][a])) - math.log(seen[0][a][b] / sum(seen[0][a]))
        for a in range(size)
        for b in range(size)
    ]


def _pairs(string: Column) -> Column:
    """All neighbouring characters, in one pass: a substring would walk from the start for each."""
    return F.regexp_extract_all(string, F.lit("(?s)(?=(..))"), 1)


def _number(pair: Column | str) -> Column:
    first, second = (F.instr(F.lit(LETTERS), F.substring(pair, i, 1)) for i in (1, 2))
    return first * (len(LETTERS) + 1) + second


def secret_spans(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``known`` and ``random`` spans of whole texts.

    A span is (start, kind, end) in code points, with its end exclusive and a
    number from ``KINDS``.  Random ones do not overlap known ones.  A null text
    has none.
    """
    text = F.col("text")
    df = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    df = df.withColumn("known", known_spans(text)).withColumn("others", _spans(text, IDENTIFIER, 3))
    table = F.lit(ratios)

    def ratio(span: Column) -> Column:
        string = F.lower(F.substring(text, span["start"] + 1, span["end"] - span["start"]))
        return F.aggregate(_pairs(string), F.lit(0.0), lambda s, pair: s + F.get(table, _number(pair)))

    def new(span: Column) -> Column:
        overlap = F.exists("known", lambda k: (k["start"] < span["end"]) & (k["end"] > span["start"]))
        return ~overlap & (ratio(span) > math.log(ODDS))

    return df.select("row", "known", F.filter("others", new).alias("random"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
