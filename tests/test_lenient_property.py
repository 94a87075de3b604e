"""The lenient number rules against a direct Python statement of them."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from accesslens.functions import lenient_int
from accesslens.operators.profiling import _as_number

ALPHABET = list("0123456789") * 4 + list(" +-.eE") * 2 + ["\t", "\n", "x", "O", ",", "NaN"]

_INT_RULE = re.compile(r" *([+-]?[0-9]+)(?:\.[0-9]*)? *")
_NUMBER_RULE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _expected_int(text, bits):
    m = _INT_RULE.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _expected_number(text):
    t = text.strip(" ")
    # Numbers beyond the range of a double do not count as numbers.
    return float(t) if _NUMBER_RULE.fullmatch(t) and math.isfinite(float(t)) else None


def _samples(n=3000, seed=11):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        size = rng.choice([0, 1, 2, 3, 5, 8, 12, 20, 25])
        out.append("".join(rng.choice(ALPHABET) for _ in range(size)))
    out += ["9" * 19, "9" * 10, "2147483647", "2147483648", "-2147483648", "-2147483649"]
    return out


def test_lenient_integers_match_the_rule(spark):
    texts = _samples()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(lenient_int("t", "int").alias("i"), lenient_int("t", "bigint").alias("l"))
    for text, row in zip(texts, got.collect()):
        assert row.i == _expected_int(text, 32), repr(text)
        assert row.l == _expected_int(text, 64), repr(text)


def test_number_text_for_profiles_matches_the_rule(spark):
    texts = _samples(seed=5)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(_as_number("t").alias("x")).collect()
    for text, row in zip(texts, got):
        expected = _expected_number(text)
        assert (row.x is None) == (expected is None), repr(text)
        if expected is not None:
            assert row.x == expected, repr(text)
    assert df.where(F.col("t").isNull()).count() == 0
