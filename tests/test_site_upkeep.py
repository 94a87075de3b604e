"""Broken links, redirects, caching and imported server logs, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from accesslens.operators.broken_links import broken_link_sources, redirect_suggestions
from accesslens.operators.caching import cache_savings
from accesslens.schema import CLEAN_SCHEMA
from accesslens.sources.server_log import import_server_log, imported_requests, lines_set_aside
from log_tables import assert_rows_equal

T0 = dt.datetime(2025, 10, 1)


def log(spark, rows):
    """A clean log of (host, url, response, datetime, bytes, method)."""
    return spark.createDataFrame([(h, None, m, u, r, b, at) for h, u, r, at, b, m in rows], CLEAN_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_cache_savings_equal_a_walk_through_the_log(spark, seed):
    rng = random.Random(seed)
    rows, at = [], T0
    for _ in range(600):
        at += dt.timedelta(seconds=rng.choice([0, 0, 1, 900, 1799, 1800, 3600]))
        url, method = rng.choice(["/a", "/A", "/a?x=1", "/é"]), rng.choice(["GET"] * 5 + ["get", None])
        rows.append(("h", url, rng.choice([200, 200, 200, 304, None]), rng.choice([at] * 5 + [None]), rng.choice([None, 0, 5, 2**40]), method))
    rng.shuffle(rows)
    by_url, expected = defaultdict(list), []
    for _, url, response, when, size, method in rows:
        if method == "GET" and response == 200 and when:
            by_url[url].append((when, -1 if size is None else size))
    for url, requests in by_url.items():
        fetched, hits, saved = None, 0, 0
        for when, size in sorted(requests, key=lambda r: (r[0], -r[1])):
            if fetched is None or when - fetched >= dt.timedelta(hours=1):
                fetched = when
            else:
                hits, saved = hits + 1, saved + max(size, 0)
        expected.append((url, len(requests), hits, saved))
    assert_rows_equal(cache_savings(log(spark, rows)).collect(), expected)
    assert cache_savings(log(spark, rows).limit(0)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_misses_come_from_the_page_seen_last(spark, seed):
    rng = random.Random(seed)
    rows, at = [], T0
    for _ in range(500):
        at += dt.timedelta(seconds=rng.choice([0, 1, 600, 1799, 1800, 1801]))
        url, response = rng.choice(["/b.html", "/a.htm", "/c.html", "/x.gif"]), rng.choice([200, 304, 404, 404, 500])
        rows.append((rng.choice("pqr"), url, response, rng.choice([at] * 9 + [None]), 1, "GET"))
    rows += rng.sample(rows, 50)
    found = defaultdict(list)
    for host, url, response, when, *_ in rows:
        if response == 404 and when:
            seen = [(-p[3].timestamp(), p[1]) for p in rows if p[0] == host and p[2] in (200, 304) and p[1] != "/x.gif"
                    and p[3] and 0 <= (when - p[3]).total_seconds() <= 1800]
            found[url, min(seen)[1] if seen else None].append(host)
    expected = [(*urls, len(hosts), len(set(hosts))) for urls, hosts in found.items()]
    assert_rows_equal(broken_link_sources(log(spark, rows)).collect(), expected)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize("letters, longest", [("ab", 12), ("abcñÉ/", 7), ("aB", 4)])
def test_redirects_are_the_nearest_working_paths(spark, letters, longest):
    rng = random.Random(longest)
    paths = ["".join(rng.choices(letters, k=rng.randint(0, longest))) for _ in range(90)]
    rows = [("h", p + rng.choice(["", "?q", "?q?r"]), rng.choice([200, 204, 302, 404, 404, 404, 500, None]), None, 1, "GET") for p in paths]
    statuses = defaultdict(list)
    for _, url, response, *_ in rows:
        statuses[url.split("?")[0]].append(response or 0)
    works = {p: n for p, s in statuses.items() if (n := sum(200 <= r <= 299 for r in s))}
    expected = []
    for path, s in statuses.items():
        if 404 in s and not any(200 <= r <= 399 for r in s):
            near = min(((edits(path.lower(), w.lower()), -n, w) for w, n in works.items()), default=(9, 0, None))
            expected.append((path, s.count(404), *((near[2], near[0]) if near[0] <= 3 else (None, None))))
    assert expected
    assert_rows_equal(redirect_suggestions(log(spark, rows)).collect(), expected)


def test_server_log_lines_are_imported_or_set_aside(spark, tmp_path):
    good = [
        'a.example - - [01/Oct/2025:20:00:05 -0400] "GET /x HTTP/1.0" 200 17',
        r'b - - c - - [-] " /a b HTTP/1.0 \"q\" \\n\n\\ HTTP/1.1" - -',
        '  - - [31/Dec/2025:23:59:59 +0100] "get  HTTP/1.0" -1 -5',
    ]
    broken = [
        "",
        "a - - [-]",
        'a - - [31/Feb/2025:00:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'a - - [-] "GET /" 200 1',
        'a - - [-] "GET / HTTP/1.0" 99999999999 1',
        'a - - [-] "GET / HTTP/1.0" 200 1 more',
    ]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "one.log").write_text("\n".join(good + broken) + "\n")
    (tmp_path / "logs" / "two.log").write_text("\r\n".join(good[:1] + broken[1:2]))
    target = str(tmp_path / "imported")
    report = import_server_log(spark, str(tmp_path / "logs"), target)
    assert_rows_equal(report.collect(), [(11, 4, 7)])
    first = ("a.example", "1759363205", "GET", "/x", 200, 17, dt.datetime(2025, 10, 2, 0, 0, 5))
    odd = ("b", None, "", '/a b HTTP/1.0 "q" \\n\n\\', None, 0, None)
    spaces = (" ", "1767221999", "get", "", -1, -5, dt.datetime(2025, 12, 31, 22, 59, 59))
    got = imported_requests(spark, target)
    assert got.schema == CLEAN_SCHEMA
    assert_rows_equal(got.collect(), [first, first, ("b - - c", *odd[1:]), spaces])
    assert sorted(r.line for r in lines_set_aside(spark, target).collect()) == sorted(broken + broken[1:2])
