"""Reports on visitors, sections and arrivals against plain Python on small made-up logs."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter

import pytest

from accesslens.operators.audience import client_retention, compare_url_periods, section_traffic
from accesslens.operators.automation import automated_clients, without_automated_clients
from accesslens.operators.navigation import page_flow
from accesslens.operators.pseudonyms import pseudonymize_clients
from accesslens.operators.running import arrival_delays, running_max, running_sum
from accesslens.schema import CLEAN_SCHEMA, RAW_SCHEMA
from log_tables import assert_rows_equal

T0 = dt.datetime(2025, 10, 1)


def clean_rows(spark, rows):
    """A clean log of (host, url, datetime), with status 200 and 10 bytes unless given."""
    full = [(h, None, "GET", u, *(rest or (200, 10)), at) for h, u, at, *rest in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_page_flow_follows_each_host_view_by_view(spark, seed):
    rng = random.Random(seed)
    urls = ["/a.html", "/b.htm", "/c.html?q=1", "/é.html", "/pic.gif", "/x.html?i=a.gif"]
    step = [0, 0, 1, 600, 1799, 1800, 1801, 5000]
    rows = []
    for host in ("one", "two", "three"):
        at = T0
        for _ in range(rng.choice([1, 60, 200])):
            at += dt.timedelta(seconds=rng.choice(step))
            rows.append((host, rng.choice(urls), rng.choice([at, at, at, None])))
    rows += rng.sample(rows, 20)
    expected = Counter()
    pages = [r for r in rows if r[2] and r[1] not in ("/pic.gif", "/x.html?i=a.gif")]
    for host in {r[0] for r in pages}:
        before = None
        for at, url in sorted((r[2], r[1]) for r in pages if r[0] == host):
            if before and (at - before[0]).total_seconds() <= 1800:
                expected[before[1], url] += 1
            else:
                expected[None, url] += 1
                if before:
                    expected[before[1], None] += 1
            before = at, url
        expected[before[1], None] += 1
    got = page_flow(clean_rows(spark, rows)).collect()
    assert {(r.from_url, r.to_url): r.moves for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("spread", [1, 40_000, 2**44])
def test_running_values_equal_a_plain_loop(spark, spread):
    rng = random.Random(spread)
    rows = [(rng.randrange(-50, 50) * spread, rng.randrange(1000)) for _ in range(300)]
    df = spark.createDataFrame(rows, "at bigint, x bigint")
    got = running_sum(running_max(df, "at", "x", "top"), "at", "x", "total").collect()
    expected = [(a, x, max(y for b, y in rows if b <= a), sum(y for b, y in rows if b <= a)) for a, x in rows]
    assert_rows_equal(got, expected)


def test_arrival_delays_count_copies_and_skip_unreadable_rows(spark):
    raw = [("3", "600"), ("1", "1000"), ("2", "1059"), ("2", "1059"), ("4", " 999.5 "), ("x", "5"), ("5", "n/a"), ("-7", "0")]
    df = spark.createDataFrame([(i, None, t, None, None, None, None) for i, t in raw], RAW_SCHEMA)
    assert_rows_equal(arrival_delays(df).collect(), [(0, 4, 400 / 6), (1, 1, 500 / 6), (7, 1, 100.0)])
    assert arrival_delays(df.limit(0)).collect() == []


def test_retention_counts_each_client_once_a_month(spark):
    def month(m):
        return dt.datetime(2025 + (m - 1) // 12, (m - 1) % 12 + 1, 15)

    old = clean_rows(spark, [("a", "/", month(11)), ("b", "/", month(11)), ("a", "/", month(11)), ("c", "/", None)])
    new = clean_rows(spark, [("a", "/", month(13)), ("c", "/", month(13)), ("A", "/", month(14))])
    got = client_retention(old, new).collect()
    nov, jan, feb = dt.date(2025, 11, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert_rows_equal(got, [(nov, 0, 2, 100.0), (nov, 2, 1, 50.0), (jan, 0, 1, 100.0), (feb, 0, 1, 100.0)])
    assert_rows_equal(client_retention(old, new, new).collect(), [tuple(r) for r in got])


def test_url_periods_of_an_empty_log_have_no_shares(spark):
    log = clean_rows(spark, [("a", "/x", T0, 404, 1), ("a", "/x", T0, None, 1), ("a", "/y", T0, 600, 1), ("a", "/y", T0)])
    got = compare_url_periods(log.limit(0), log).collect()
    assert_rows_equal(got, [("/x", 0, 0, None, 2, 1, 50.0), ("/y", 0, 0, None, 2, 1, 50.0)])


def test_sections_nest(spark):
    log = clean_rows(
        spark, [("a", "/d/e/x?p=/q/", None, 200, 5), ("b", "/d//", None, 200, None), ("a", "*", None), ("a", "rel/x", None, 200, 2**62)]
    )
    expected = [("/", 1, 2, 5, 2), ("/d/", 2, 2, 5, 2), ("/d/e/", 3, 1, 5, 1), ("/d//", 3, 1, None, 1), ("rel/", 1, 1, 2**62, 1)]
    assert_rows_equal(section_traffic(log).collect(), expected)


def test_pseudonyms_are_keyed_hashes_and_hide_key_and_hosts(spark, capsys):
    log = clean_rows(spark, [("a.example", "/", T0), ("A.example", "/", T0), ("", "/", None), (" ", "/", T0), ("a.example", "/", T0)])
    key = "made up for this test"
    shared = pseudonymize_clients(log, key)
    assert shared.columns == ["client", "time", "method", "url", "response", "bytes", "datetime"]
    expected = [hmac.new(key.encode(), h.encode(), hashlib.sha256).hexdigest() for h in ("a.example", "A.example", "", " ", "a.example")]
    assert [r.client for r in shared.collect()] == expected
    shared.explain("extended")
    assert "made up" not in capsys.readouterr().out
    assert not {r.client for r in pseudonymize_clients(log, "other").collect()} & set(expected)
    with pytest.raises(ValueError):
        pseudonymize_clients(log, "")


def test_automated_clients_show_signs_that_people_do_not(spark):
    # All these clients are made up for the test.
    rows = [("person", f"/p{i}.html" if i % 4 == 0 else f"/i{i}.gif", T0 + dt.timedelta(hours=26 * (i // 40), minutes=i % 40)) for i in range(400)]
    rows += [("poller", "/status", T0 + dt.timedelta(minutes=10 * i)) for i in range(432)]
    rows += [("spider", f"/p{i}.html", T0 + dt.timedelta(seconds=i * i)) for i in range(60)]
    rows += [("polite", "/robots.txt", T0)]
    rows += [("scanner", f"/admin{i}", T0 + dt.timedelta(seconds=i * i), 404, 0) for i in range(60)]
    rows += [("quiet", "/missing", T0, 404, 0), ("untimed", "/", None)]
    log = clean_rows(spark, rows)
    got = {r.host: r.signs for r in automated_clients(log).collect()}
    assert got == {
        "person": [],
        "poller": ["sleepless", "steady"],
        "spider": ["bare_pages"],
        "polite": ["robots"],
        "scanner": ["probing"],
        "quiet": [],
        "untimed": [],
    }
    assert {r.host for r in without_automated_clients(log).collect()} == {"person", "quiet", "untimed"}
