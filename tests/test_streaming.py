"""Stream jobs: arriving files, stops and restarts give the batch results."""

from __future__ import annotations

import shutil

import pytest

from accesslens.operators import aggregates as agg
from accesslens.operators import topk
from accesslens.operators.cleaning import clean_log
from accesslens.operators.profiling import cleaning_report
from accesslens.schema import RAW_SCHEMA
from accesslens.streaming import log_stream
from log_tables import assert_rows_equal

# Made-up raw files arriving in three groups; the last group holds rows that
# are ten days late and a re-delivered copy.
ARRIVALS = [
    [
        ("0", "a.example", "1759277120", "GET", "/a.gif", "200", "10"),
        ("1", "b.example", "1759280720", "GET", "/b.html", "404", "-"),
        ("2", None, "1759280720", "GET", "/c", "200", "1"),
    ],
    [
        ("3", "a.example", "1759284320", "POST", "/a.gif", "500", "7"),
        ("4", "c.example", "n/a", "GET", "/d", "bad", "oops"),
    ],
    [
        ("5", "b.example", "1758416720", "GET", "/old.gif", "404", "3"),
        ("3", "a.example", "1759284320", "POST", "/a.gif", "500", "7"),
        ("6", "d.example", "1759277999", "GET", None, "200", "1"),
    ],
]


def _land(spark, landing, group, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _all_raw(spark, upto):
    rows = [r for group in ARRIVALS[:upto] for r in group]
    return spark.createDataFrame(rows, RAW_SCHEMA)


JOBS = {
    "traffic_by_hour": (log_stream.stream_traffic_by_hour, lambda raw: agg.traffic_by_hour(clean_log(raw))),
    "status_distribution": (
        log_stream.stream_status_distribution,
        lambda raw: agg.status_distribution(clean_log(raw)),
    ),
    "top_error_hosts": (log_stream.stream_top_error_hosts, lambda raw: topk.top_error_hosts(clean_log(raw))),
    "cleaning_report": (log_stream.stream_cleaning_report, cleaning_report),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_aggregate_stream_survives_restarts(spark, tmp_path, name):
    job, batch = JOBS[name]
    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate(ARRIVALS, start=1):
        _land(spark, landing, i, rows)
        # Each run stops after the files that have arrived, then restarts.
        raw = log_stream.read_raw_stream(spark, landing, "parquet", max_files_per_trigger=1)
        got = job(spark, raw, out, ck).collect()
        assert_rows_equal(got, batch(_all_raw(spark, i)).collect(), ordered=True)
    raw = log_stream.read_raw_stream(spark, landing, "parquet")
    again = job(spark, raw, out, ck).collect()
    assert_rows_equal(again, batch(_all_raw(spark, len(ARRIVALS))).collect(), ordered=True)


def test_clean_stream_appends_each_row_once(spark, tmp_path):
    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate(ARRIVALS, start=1):
        _land(spark, landing, i, rows)
        raw = log_stream.read_raw_stream(spark, landing, "parquet")
        got = log_stream.stream_clean_log(spark, raw, out, ck).collect()
        assert_rows_equal(got, clean_log(_all_raw(spark, i)).collect())


def test_hour_windows_count_late_rows(spark, tmp_path):
    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate(ARRIVALS, start=1):
        _land(spark, landing, i, rows)
        raw = log_stream.read_raw_stream(spark, landing, "parquet")
        got = log_stream.stream_requests_per_hour_window(spark, raw, out, ck).collect()
    counts = {r.window_start.isoformat(): (r.requests, (r.window_end - r.window_start).seconds) for r in got}
    assert counts == {
        "2025-09-21T01:00:00": (1, 3600),
        "2025-10-01T00:00:00": (1, 3600),
        "2025-10-01T01:00:00": (1, 3600),
        "2025-10-01T02:00:00": (2, 3600),
    }


def test_stream_reads_csv_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(
        ",host,time,method,url,response,bytes\n0,h,804571201,GET,\"/a,b\",200,5\n1,,1,GET,/x,200,1\n"
    )
    raw = log_stream.read_raw_stream(spark, str(landing), "csv")
    got = log_stream.stream_cleaning_report(spark, raw, str(tmp_path / "o"), str(tmp_path / "c"))
    assert got.collect() == [(2, 1, 1, 50.0)]


def test_streams_before_any_file_arrives(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    raw = log_stream.read_raw_stream(spark, str(landing), "parquet")
    report = log_stream.stream_cleaning_report(spark, raw, str(tmp_path / "a"), str(tmp_path / "b"))
    assert report.collect() == [(0, 0, 0, None)]
    raw = log_stream.read_raw_stream(spark, str(landing), "parquet")
    hours = log_stream.stream_traffic_by_hour(spark, raw, str(tmp_path / "c"), str(tmp_path / "d"))
    assert hours.collect() == [] and hours.columns == ["hour", "requests"]
    raw = log_stream.read_raw_stream(spark, str(landing), "parquet")
    rows = log_stream.stream_clean_log(spark, raw, str(tmp_path / "e"), str(tmp_path / "f"))
    assert rows.collect() == []


@pytest.mark.parametrize("every", [1, 2])
def test_snapshots_give_the_same_views(spark, tmp_path, every):
    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate(ARRIVALS, start=1):
        _land(spark, landing, i, rows)
        raw = log_stream.read_raw_stream(spark, landing, "parquet", max_files_per_trigger=1)
        got = log_stream.stream_top_error_hosts(spark, raw, out, ck, snapshot_every=every).collect()
        expected = topk.top_error_hosts(clean_log(_all_raw(spark, i))).collect()
        assert_rows_equal(got, expected, ordered=True)
        raw = log_stream.read_raw_stream(spark, landing, "parquet", max_files_per_trigger=1)
        hours = log_stream.stream_cleaning_report(
            spark, raw, out + "-loss", ck + "-loss", snapshot_every=every
        ).collect()
        assert_rows_equal(hours, cleaning_report(_all_raw(spark, i)).collect())
    snapshots = sorted(p.name for p in (tmp_path / "out" / "_snapshots").iterdir())
    assert snapshots and all(name.startswith("upto=") for name in snapshots)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_first_restart_after_a_lost_commit(spark, tmp_path, name):
    job, batch = JOBS[name]
    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate(ARRIVALS):
        _land(spark, landing, i, rows)

    def run(checkpoint):
        raw = log_stream.read_raw_stream(spark, landing, "parquet", max_files_per_trigger=1)
        return job(spark, raw, out, checkpoint, snapshot_every=1).collect()

    expected = batch(_all_raw(spark, len(ARRIVALS))).collect()
    assert_rows_equal(run(ck), expected, ordered=True)
    # The progress record as it is when the job stops just before its last commit.
    last = max(int(p.name) for p in (tmp_path / "ck" / "commits").iterdir() if p.name.isdigit())
    shutil.copytree(ck, ck + "-stopped", ignore=shutil.ignore_patterns("*.crc"))
    (tmp_path / "ck-stopped" / "commits" / str(last)).unlink()
    assert_rows_equal(run(ck + "-stopped"), expected, ordered=True)
