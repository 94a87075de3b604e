"""Rows that occur more than once."""

from __future__ import annotations

from collections import Counter

import pytest

from accesslens.operators import copies
from accesslens.operators.profiling import duplicate_rows_report

ROWS = [("1", "a", None), ("1", None, "a"), ("1", "a", None), ("2", "b", "c"), (None, None, None), (None, None, None), ("3", "b", "c")]


@pytest.mark.parametrize("limit", [copies.MAX_BROADCAST_HASHES, 0])
def test_copies_are_counted_and_other_rows_kept(spark, monkeypatch, limit):
    monkeypatch.setattr(copies, "MAX_BROADCAST_HASHES", limit)
    rows = spark.createDataFrame(ROWS, "_c0 string, host string, url string")
    counted = Counter(ROWS)
    assert Counter(map(tuple, copies.different_rows(rows).collect())) == Counter((*r, n) for r, n in counted.items())
    assert set(map(tuple, duplicate_rows_report(rows).collect())) == {(*r, n) for r, n in counted.items() if n > 1}


def test_only_rows_with_a_repeated_hash_are_grouped_whole(spark):
    found = copies.different_rows(spark.createDataFrame(ROWS, "_c0 string, host string, url string"))
    text = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in text[text.index("partial_count") :]


def test_rows_without_copies_are_not_shuffled(spark):
    found = copies.different_rows(spark.createDataFrame(ROWS, "_c0 string, host string, url string"))
    text = found._jdf.queryExecution().executedPlan().toString()
    single = text[text.index("Union") : text.index("HashAggregate")]
    assert "LeftAnti" in single and "Exchange hashpartitioning" not in single
