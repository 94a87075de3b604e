"""The nightly load: repeats, quarantine, summary, and loads that stop and are run again."""

from __future__ import annotations

import uuid

import pytest

from accesslens.plans import nightly
from accesslens.schema import RAW_SCHEMA
from accesslens.sources.catalog import request_table
from accesslens.sources.storage import new_location

DAY = 86_400


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _first(spark):
    return _raw(
        spark,
        [
            ("0", "a", "0", "GET", "/x", "200", "5"),
            ("0", "a", "0", "GET", "/x", "200", "5"),  # delivered twice
            ("1", "a", "0", "GET", "/x", "200", "5"),  # the same request made again
            ("2", "b", str(DAY), None, "/y", "404", "-"),
            ("3", None, "0", "GET", None, "200", "5"),
            ("3", None, "0", "GET", None, "200", "5"),
            ("4", "c", "n/a", "GET", "/", "bad", None),
        ],
    )


def _second(spark):
    return _raw(spark, [("0", "a", "5", "GET", "/x", "500", "7"), ("1", "z", str(3 * DAY), "GET", "/x", "200", "1")])


@pytest.fixture
def tables(spark):
    name = f"nightly_{uuid.uuid4().hex}"
    path = new_location(spark, "nightly_test")
    nightly.create_nightly_tables(spark, name, path)
    return name, path


def _state(spark, name):
    """Everything that readers see."""
    return (
        sorted(map(repr, request_table(spark, name).collect())),
        sorted(map(repr, nightly.quarantined_rows(spark, name).drop("load_batch").collect())),
        sorted((str(r.log_date), *r[1:]) for r in nightly.daily_summary(spark, name).collect()),
        sorted(tuple(r)[:-1] for r in nightly.load_reports(spark, name).collect()),
    )


def test_two_nights(spark, tables):
    name, path = tables
    assert _state(spark, name) == ([], [], [], [])
    assert nightly.load_delivery(_first(spark), name, "night-1")
    rows, aside, daily, reports = _state(spark, name)
    assert len(rows) == 4 and len(aside) == 1 and "['host', 'url']" in aside[0]
    assert daily == [("1970-01-01", 2, 0, 10, 1), ("1970-01-02", 1, 1, 0, 1), ("None", 1, 0, None, 1)]
    assert reports == [(1, "night-1", 7, 2, 1, 4)]

    assert nightly.load_delivery(_second(spark), name, "night-2")
    daily = _state(spark, name)[2]
    assert daily == [
        ("1970-01-01", 3, 1, 17, 1),
        ("1970-01-02", 1, 1, 0, 1),
        ("1970-01-04", 1, 0, 1, 1),
        ("None", 1, 0, None, 1),
    ]
    before = _state(spark, name)
    assert not nightly.load_delivery(_first(spark), name, "night-1") and _state(spark, name) == before


def test_a_stop_at_any_step_leaves_nothing_and_a_rerun_completes(spark, tables, monkeypatch):
    name, path = tables
    nightly.load_delivery(_first(spark), name, "night-1")
    before = _state(spark, name)
    real = nightly.append_attempt
    steps = 5
    for stop in range(steps + 1):
        done = []

        def append(*args, **kwargs):
            if len(done) == stop:
                raise RuntimeError("stopped for the test")
            done.append(args)
            return real(*args, **kwargs)

        monkeypatch.setattr(nightly, "append_attempt", append)
        if stop == steps:  # all written, not yet committed
            monkeypatch.setattr(nightly, "commit_attempt", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            nightly.load_delivery(_second(spark), name, "night-2")
        assert _state(spark, name) == before
    monkeypatch.undo()
    assert nightly.load_delivery(_second(spark), name, "night-2")

    other = f"nightly_{uuid.uuid4().hex}"
    nightly.create_nightly_tables(spark, other, new_location(spark, "nightly_test"))
    nightly.load_delivery(_first(spark), other, "night-1")
    nightly.load_delivery(_second(spark), other, "night-2")
    assert _state(spark, name) == _state(spark, other)


def test_tables_are_found_again_by_another_session(spark, tables):
    name, path = tables
    nightly.load_delivery(_first(spark), name, "night-1")
    again = f"nightly_{uuid.uuid4().hex}"
    nightly.create_nightly_tables(spark, again, path)
    assert _state(spark, again) == _state(spark, name)
    assert not nightly.load_delivery(_first(spark), again, "night-1")


def test_a_log_without_index_keeps_repeats_and_an_empty_one_loads(spark, tables):
    name, path = tables
    nightly.adopt_requests(request_table(spark, name), name, "nothing")
    assert _state(spark, name)[:3] == ([], [], [])
    assert nightly.load_delivery(_first(spark).drop("_c0"), name, "night-1")
    assert _state(spark, name)[3][-1] == (2, "night-1", 7, 0, 2, 5)


def test_broken_rows_are_compared_without_reading_the_log_again(spark, tables, monkeypatch):
    name, path = tables
    delivered = new_location(spark, "nightly_test")
    _first(spark).write.parquet(delivered)
    raw, real, read = spark.read.schema(RAW_SCHEMA).parquet(delivered), nightly.append_attempt, {}

    def append(rows, to, *args):
        read[to] = set(rows.inputFiles())
        return real(rows, to, *args)

    monkeypatch.setattr(nightly, "append_attempt", append)
    assert nightly.load_delivery(raw, name, "night-1")
    assert read[name] & set(raw.inputFiles())
    assert read[f"{name}__quarantine"] and not read[f"{name}__quarantine"] & set(raw.inputFiles())


def test_a_batch_that_is_there_already_is_not_read_again(spark, tables, monkeypatch):
    name, path = tables
    assert nightly.load_delivery(_first(spark), name, "night-1")
    monkeypatch.setattr(nightly, "different_rows", lambda rows: pytest.fail("it compares the rows again"))
    assert not nightly.load_delivery(_first(spark), name, "night-1")


def test_broken_rows_keep_nulls_and_count_repeats(spark, tables):
    name, path = tables
    rows = [(None, None, None, None, None, None, None)] * 3 + [("1", "", "", "", None, "200", "")] * 2 + [("2", "", "", "", None, "200", "")]
    assert nightly.load_delivery(_raw(spark, rows), name, "night-1")
    aside = [tuple(r)[:-1] for r in nightly.quarantined_rows(spark, name).collect()]
    assert sorted(aside, key=str) == sorted([(*rows[0], ["host", "url", "response"]), (*rows[3], ["url"]), (*rows[5], ["url"])], key=str)
    assert _state(spark, name)[3] == [(1, "night-1", 6, 3, 3, 0)]


def test_the_summary_reads_the_new_totals_once_on_each_side(spark, tables, monkeypatch):
    name, path = tables
    real, plans = nightly.append_attempt, []

    def append(rows, to, *args):
        if to == f"{name}__daily":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return real(rows, to, *args)

    monkeypatch.setattr(nightly, "append_attempt", append)
    nightly.load_delivery(_first(spark), name, "night-1")
    nightly.load_delivery(_second(spark), name, "night-2")
    first, second = plans
    assert first.count("FileScan") == 1 and "Join" not in first
    assert any("PartitionFilters" in line and "NOT (load_batch" in line for line in second.splitlines())
