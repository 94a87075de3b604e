"""Client visits against a brute-force split of each host's sorted requests."""

from __future__ import annotations

import datetime as dt
import random

from accesslens.operators.sessions import host_sessions
from accesslens.schema import CLEAN_SCHEMA
from log_tables import assert_rows_equal

T0 = dt.datetime(2025, 10, 1, 0, 0, 0)


def _log(spark, rows):
    """A clean log from (host, seconds after T0 or None, bytes) tuples."""
    full = [
        (h, "0", "GET", "/", 200, b, None if s is None else T0 + dt.timedelta(seconds=s))
        for h, s, b in rows
    ]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def _brute_force(rows, gap=1800):
    visits = []
    by_host = {}
    for h, s, b in rows:
        if s is not None:
            by_host.setdefault(h, []).append((s, b))
    for h, reqs in by_host.items():
        reqs.sort(key=lambda r: r[0])
        current = [reqs[0]]
        for prev, cur in zip(reqs, reqs[1:]):
            if cur[0] - prev[0] > gap:
                visits.append((h, current))
                current = []
            current.append(cur)
        visits.append((h, current))
    out = []
    for h, reqs in visits:
        sizes = [b for _, b in reqs if b is not None]
        start, end = reqs[0][0], reqs[-1][0]
        out.append(
            (
                h,
                T0 + dt.timedelta(seconds=start),
                T0 + dt.timedelta(seconds=end),
                len(reqs),
                sum(sizes) if sizes else None,
                end - start,
            )
        )
    return out


def test_gap_of_exactly_the_limit_does_not_split(spark):
    rows = [("h", 0, 1), ("h", 1800, 2), ("h", 3601, 3), ("h", None, 4), ("g", 5, None)]
    got = host_sessions(_log(spark, rows)).collect()
    assert_rows_equal(got, _brute_force(rows))
    assert sorted((r.host, r.requests) for r in got) == [("g", 1), ("h", 1), ("h", 2)]


def test_random_logs_match_brute_force(spark):
    # Made-up traffic: one busy host, several quiet ones, repeated instants
    # and bursts separated by long pauses.
    rng = random.Random(7)
    rows = []
    for host, n in [("busy", 3000), ("a", 40), ("b", 25), ("c", 3)]:
        t = 0
        for _ in range(n):
            t += rng.choice([0, 1, 5, 60, 600, 1799, 1800, 1801, 4000, 90000])
            rows.append((host, t, rng.choice([None, 0, 10, 5000])))
    rows += [("a", None, 1)] * 3
    got = host_sessions(_log(spark, rows)).collect()
    assert_rows_equal(got, _brute_force(rows))


def test_visits_cover_every_timed_request(spark):
    rows = [("h", s, 1) for s in range(0, 100000, 700)] + [("h", None, 1)]
    got = host_sessions(_log(spark, rows)).collect()
    assert sum(r.requests for r in got) == len(rows) - 1
