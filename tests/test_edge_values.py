"""Reports on values at the edge of their types, on made-up rows."""

from __future__ import annotations

import datetime as dt

from accesslens.operators import aggregates as agg
from accesslens.operators import profiling, topk
from accesslens.schema import CLEAN_SCHEMA


def _clean(spark, rows):
    made = [(host, "0", "GET", url, 200, size, dt.datetime(2025, 9, 7, 0, 30)) for host, url, size in rows]
    return spark.createDataFrame(made, "host string, time string, method string, url string, response int, "
                                 "bytes bigint, datetime timestamp_ntz").select(*CLEAN_SCHEMA.fieldNames())


def test_totals_beyond_bigint_are_null(spark):
    df = _clean(spark, [("a", "/a", 2**63 - 1), ("a", "/a", 2**63 - 1)])
    assert agg.traffic_summary(df).first().total_bytes is None
    assert topk.top_urls_by_total_bytes(df).collect() == [("/a", None, 2)]
    assert agg.host_traffic_summary(df).count() == 1


def test_hour_label_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        rows = agg.traffic_by_hour_label(_clean(spark, [("a", "/a", 1)])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in rows] == ["00"]


def test_sketches_count_empty_text(spark):
    df = _clean(spark, [("", "/a", 1), ("a", "/a", 1)])
    assert agg.approx_distinct_clients_and_urls(df).collect() == [(2, 2, 1)]


def test_profile_skips_numbers_beyond_double(spark):
    row = profiling.describe_log(spark.createDataFrame([("1e400",), ("2",), ("4",)], "v string")).first()
    assert (row.mean, row.non_null) == (3.0, 3)


def test_preview_orders_integers_of_any_length(spark):
    values = ["x", "10", "9", "-2", "-10", "1" + "0" * 40, "9" * 40, "007", None]
    got = profiling.preview_raw_log(spark.createDataFrame([(v,) for v in values], "_c0 string")).collect()
    assert [r[0] for r in got] == ["-10", "-2", "007", "9", "10", "9" * 40, "1" + "0" * 40, "x", None]


def test_duplicates_need_one_scan_and_one_shuffle(spark, tmp_path):
    spark.createDataFrame([("1", None), ("1", None), ("2", "b")], "a string, b string").write.parquet(str(tmp_path / "t"))
    found = profiling.duplicate_rows_report(spark.read.parquet(str(tmp_path / "t")))
    assert found.collect() == [("1", None, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_each_traffic_report_reads_its_own_partition(spark):
    from accesslens.plans.reports import traffic_reports

    hours = traffic_reports(_clean(spark, [("a", "/a", 1)]))["traffic_by_hour"]
    assert hours.collect() == [(0, 1)]
    scan = [line for line in hours._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scan and "ReadSchema: struct<hour:int,requests:bigint>" in scan[0] and "(gid" in scan[0].split("PartitionFilters")[1]
