"""Reports and rankings on small hand-made clean logs: boundaries, ties, empty input."""

from __future__ import annotations

import datetime as dt

import pytest

from accesslens.operators import aggregates as agg
from accesslens.operators import topk
from accesslens.plans.reports import history_daily_traffic, traffic_reports
from accesslens.schema import CLEAN_SCHEMA

T = dt.datetime


def clean_rows(spark, rows):
    """A clean log from (host, url, response, bytes, datetime) tuples."""
    full = [(h, "0", "GET", u, r, b, d) for h, u, r, b, d in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_avg_bytes_support_is_strictly_more_than_five_positive_sizes(spark):
    rows = [("h", "/five", 200, 100, None)] * 5 + [("h", "/five", 304, 0, None)] * 3
    rows += [("h", "/six", 200, 50, None)] * 6
    got = topk.top_urls_by_avg_bytes(clean_rows(spark, rows)).collect()
    assert [(r.url, r.avg_bytes, r.requests) for r in got] == [("/six", 50.0, 6)]


def test_avg_bytes_rounds_half_up(spark):
    rows = [("h", "/u", 200, 2, None)] + [("h", "/u", 200, 1, None)] * 199
    got = topk.top_urls_by_avg_bytes(clean_rows(spark, rows)).collect()
    assert [(r.avg_bytes, r.requests) for r in got] == [(1.01, 200)]


def test_ties_break_by_key_ascending(spark):
    hosts = [f"host-{c}" for c in "lkjihgfedcba"]
    rows = [(h, "/", 404, 1, None) for h in hosts for _ in range(3)]
    df = clean_rows(spark, rows)
    expected = sorted(hosts)[:10]
    assert [r.host for r in topk.top_hosts(df).collect()] == expected
    assert [r.host for r in topk.top_error_hosts(df).collect()] == expected
    assert [r.requests for r in topk.top_hosts(df).collect()] == [3] * 10


def test_rankings_compare_text_exactly(spark):
    rows = [("A.example", "/a", 500, 1, None)] * 2 + [("a.example", "/A", 404, 1, None)] * 3
    df = clean_rows(spark, rows)
    assert [tuple(r) for r in topk.top_hosts(df).collect()] == [("a.example", 3), ("A.example", 2)]
    assert [tuple(r) for r in topk.top_error_urls(df).collect()] == [("/A", 3), ("/a", 2)]


def test_hourly_reports_keep_or_drop_missing_times(spark):
    rows = [("h", "/", 200, 1, T(2025, 10, 1, hour, 5)) for hour in range(24)]
    rows.append(("h", "/", 200, 1, None))
    df = clean_rows(spark, rows)
    by_hour = agg.traffic_by_hour(df).collect()
    assert len(by_hour) == 25 and by_hour[0].hour is None
    assert [r.hour for r in by_hour[1:]] == list(range(24))
    labels = agg.traffic_by_hour_label(df).collect()
    assert [r.hour for r in labels] == [f"{h:02d}" for h in range(24)]


def test_weekday_names_sunday_first(spark):
    days = [T(2025, 10, d, 12) for d in range(5, 12)]  # 5 October 2025 is a Sunday
    df = clean_rows(spark, [("h", "/", 200, 1, d) for d in days] + [("h", "/", 200, 1, None)])
    got = [tuple(r) for r in agg.traffic_by_weekday(df).collect()]
    assert got == [
        (None, None, 1),
        (1, "Domingo", 1),
        (2, "Lunes", 1),
        (3, "Martes", 1),
        (4, "Miercoles", 1),
        (5, "Jueves", 1),
        (6, "Viernes", 1),
        (7, "Sabado", 1),
    ]


def test_empty_log_gives_zero_counts_and_null_ratios(spark):
    df = clean_rows(spark, [])
    assert agg.traffic_summary(df).collect() == [(0, 0, None, 0, None, None, None)]
    assert agg.distinct_clients_and_urls(df).collect() == [(0, 0, 0)]
    assert agg.approx_distinct_clients_and_urls(df).collect() == [(0, 0, 0)]
    assert agg.row_count(df).collect() == [(0,)]
    for name, report in traffic_reports(df).items():
        if name != "traffic_summary":
            assert report.count() == 0, name
    assert traffic_reports(df)["traffic_summary"].collect() == [(0, 0, None, 0, None, None, None)]
    assert topk.approx_top_urls(df).count() == 0


def test_all_sizes_null_gives_null_totals(spark):
    df = clean_rows(spark, [("h", "/", 200, None, None)] * 3)
    assert agg.traffic_summary(df).first().total_bytes is None
    assert agg.traffic_summary(df).first().bytes_per_request is None
    assert agg.host_traffic_summary(df).first().bytes_per_request is None
    assert topk.top_hosts_by_bytes(df).first().total_bytes is None


def test_bytes_per_request_rounds_down_even_when_negative(spark):
    df = clean_rows(spark, [("h", "/", 200, -7, None), ("h", "/", 200, None, None)])
    assert agg.traffic_summary(df).first().bytes_per_request == -4


def test_status_share_percent_and_order(spark):
    rows = [("h", "/", 200, 1, None)] * 3 + [("h", "/", 404, 1, None)] * 3
    rows += [("h", "/", None, 1, None)] * 2
    got = [tuple(r) for r in agg.status_share(clean_rows(spark, rows)).collect()]
    assert got == [(200, 3, 37.5), (404, 3, 37.5), (None, 2, 25.0)]


def test_error_rate_hosts_need_more_than_five_requests(spark):
    rows = [("five", "/", 500, 1, None)] * 5
    rows += [("six", "/", 500, 1, None)] * 2 + [("six", "/", 200, 1, None)] * 4
    rows += [("seven", "/", 404, 1, None)] * 7
    got = [tuple(r) for r in topk.top_error_rate_hosts(clean_rows(spark, rows)).collect()]
    assert got == [("seven", 7, 7, 100.0), ("six", 6, 2, 33.33)]


def test_top_urls_per_day_ranks_within_each_day(spark):
    day1, day2 = T(2025, 10, 1, 1), T(2025, 10, 2, 1)
    rows = [("h", f"/u{i}", 200, 1, day1) for i in range(12) for _ in range(i + 1)]
    rows += [("h", "/only", 200, 1, day2)] * 2 + [("h", "/none", 200, 1, None)]
    got = topk.top_urls_per_day(clean_rows(spark, rows)).orderBy("log_date", "rank").collect()
    first = [(r.url, r.requests, r.rank) for r in got if r.log_date == day1.date()]
    assert first == [(f"/u{i}", i + 1, 12 - i) for i in range(11, 1, -1)]
    assert [(r.url, r.rank) for r in got if r.log_date == day2.date()] == [("/only", 1)]
    assert all(r.url != "/none" for r in got)


def test_approx_top_urls_matches_exact_on_clear_leaders(spark):
    rows = [("h", f"/u{i}", 200, 1, None) for i in range(30) for _ in range(100 - 3 * i)]
    df = clean_rows(spark, rows)
    exact = [tuple(r) for r in topk.top_urls(df).collect()]
    approx = [tuple(r) for r in topk.approx_top_urls(df).collect()]
    assert approx == exact


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(20000).selectExpr(
        "concat('h', id % 7000) AS host", "'0' AS time", "'GET' AS method",
        "concat('/u', id % 3000) AS url", "200 AS response", "1L AS bytes",
        "CAST(NULL AS timestamp_ntz) AS datetime",
    )
    row = agg.approx_distinct_clients_and_urls(df).first()
    assert row.requests == 20000
    assert row.distinct_hosts == pytest.approx(7000, rel=0.05)
    assert row.distinct_urls == pytest.approx(3000, rel=0.05)


def test_history_stacks_sources_without_deduplication(spark):
    a = clean_rows(spark, [("h", "/", 500, 5, T(2025, 8, 1, 1))])
    b = clean_rows(spark, [("h", "/", 500, 5, T(2025, 8, 1, 1)), ("h", "/", 200, None, None)])
    got = [tuple(r) for r in history_daily_traffic(a, b).collect()]
    assert got == [(None, 1, 0, None), (dt.date(2025, 8, 1), 2, 2, 10)]


def test_report_counts_add_up_to_row_count(spark):
    rows = [("h1", "/a.gif", 200, 10, T(2025, 10, 1, 3)), ("h2", "/b.html", 404, 0, None)]
    rows += [("h3", "/c", None, None, T(2025, 10, 2, 4)), ("h1", "/d.zip", 301, 7, T(2025, 10, 3, 5))]
    df = clean_rows(spark, rows)
    for report in (
        agg.status_distribution(df),
        agg.traffic_by_hour(df),
        agg.traffic_by_weekday(df),
        agg.method_distribution(df),
        agg.bytes_by_resource_type(df),
        agg.status_class_by_hour(df),
        agg.host_traffic_summary(df),
        agg.url_traffic_summary(df),
    ):
        assert sum(r.requests for r in report.collect()) == 4


def test_report_bundle_equals_dedicated_reports(spark):
    from accesslens.plans import jobs
    from log_tables import assert_rows_equal, warehouse

    for data in ("sf0.01", "odd"):
        df = jobs.reloaded_export(spark, warehouse(data))
        bundle = traffic_reports(df)
        dedicated = {
            "top_urls": topk.top_urls(df),
            "top_hosts": topk.top_hosts(df),
            "status_distribution": agg.status_distribution(df),
            "traffic_by_hour": agg.traffic_by_hour(df),
            "traffic_by_weekday": agg.traffic_by_weekday(df),
            "method_distribution": agg.method_distribution(df),
            "top_urls_by_avg_bytes": topk.top_urls_by_avg_bytes(df),
            "bytes_by_resource_type": agg.bytes_by_resource_type(df),
            "top_error_hosts": topk.top_error_hosts(df),
            "traffic_summary": agg.traffic_summary(df),
        }
        assert list(bundle) == list(dedicated)
        for name, report in bundle.items():
            assert report.columns == dedicated[name].columns, name
            assert_rows_equal(report.collect(), dedicated[name].collect(), ordered=True)


def test_report_bundle_summary_scans_once(spark):
    from accesslens.plans import jobs
    from accesslens.plans.reports import traffic_reports_summary
    from log_tables import warehouse

    df = traffic_reports_summary(jobs.reloaded_export(spark, warehouse("sf0.01")))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # All reports read the stored aggregate; none scans the log again.
    assert "report_aggregate" in text and "cleaned_export" not in text


def test_sort_report_and_preview(spark):
    rows = [("b", "/", 200, 3, None), ("a", "/", 200, None, None), ("c", "/", 200, 3, None)]
    df = clean_rows(spark, rows).select("host", "bytes")
    asc = [tuple(r) for r in topk.sort_report(df, ["bytes"], tie_break=["host"]).collect()]
    assert asc == [("a", None), ("b", 3), ("c", 3)]
    desc = [tuple(r) for r in topk.sort_report(df, ["bytes"], True, ["host"]).collect()]
    assert desc == [("b", 3), ("c", 3), ("a", None)]
    assert [r.host for r in topk.preview(df, 2, ["host"]).collect()] == ["a", "b"]
    assert topk.preview(df, 2).count() == 2


def test_min_support_is_strict(spark):
    from accesslens.operators.filters import min_support

    df = spark.createDataFrame([(4,), (5,), (6,)], "n long")
    assert [r.n for r in min_support(df, "n").collect()] == [6]
    assert [r.n for r in min_support(df, "n", 4).collect()] == [5, 6]


def test_approx_top_urls_always_gives_k_rows(spark):
    from pyspark.sql import functions as F

    n = 400_000
    # Made-up traffic: one hot URL, a few warm ones and a flat tail of
    # 50,000 URLs that a frequent-items sketch cannot rank.
    urls = (
        F.when(F.col("id") % 10 == 0, F.lit("/hot"))
        .when(F.col("id") % 37 == 1, F.concat(F.lit("/warm"), (F.col("id") % 3).cast("string")))
        .otherwise(F.concat(F.lit("/u"), F.pmod(F.xxhash64("id"), F.lit(50000)).cast("string")))
    )
    df = spark.range(n).select(
        F.lit("h").alias("host"), F.lit("0").alias("time"), F.lit("GET").alias("method"),
        urls.alias("url"), F.lit(200).alias("response"), F.lit(1).cast("bigint").alias("bytes"),
        F.lit(None).cast("timestamp_ntz").alias("datetime"),
    )
    approx = [tuple(r) for r in topk.approx_top_urls(df).collect()]
    exact = [tuple(r) for r in topk.top_urls(df).collect()]
    assert len(approx) == 10
    true = dict(exact)
    kth = exact[-1][1]
    for url, est in approx:
        count = true.get(url) or df.where(F.col("url") == url).count()
        assert abs(est - count) <= 0.001 * n
        assert count >= kth - 0.002 * n
    assert approx[0] == ("/hot", 40000)


def test_sql_reports_equal_their_dataframe_twins(spark):
    from accesslens.plans import jobs
    from accesslens.plans.reports import sql_reports
    from log_tables import assert_rows_equal, warehouse

    for data in ("sf0.01", "odd"):
        table = jobs.archive(spark, warehouse(data))
        table.createOrReplaceTempView("request_log_under_test")
        got = sql_reports(spark, "request_log_under_test")
        twins = {
            "row_count": agg.row_count(table),
            "status_share": agg.status_share(table),
            "top_urls": topk.top_urls(table),
            "traffic_by_hour_label": agg.traffic_by_hour_label(table),
            "top_error_hosts": topk.top_error_hosts(table),
        }
        for name, twin in twins.items():
            assert got[name].columns == twin.columns, name
            assert_rows_equal(got[name].collect(), twin.collect(), ordered=True)


def test_hour_labels_are_integer_hours_without_missing_times(spark):
    from accesslens.plans import jobs
    from log_tables import warehouse

    df = jobs.clean(spark, warehouse("sf0.01"))
    by_hour = [(f"{r.hour:02d}", r.requests) for r in agg.traffic_by_hour(df).collect() if r.hour is not None]
    assert [tuple(r) for r in agg.traffic_by_hour_label(df).collect()] == by_hour


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approximate_jobs_stay_within_bounds_on_real_tables(spark, data):
    from pyspark.sql import functions as F

    from accesslens.plans import jobs
    from log_tables import warehouse

    folder = warehouse(data)
    exact = jobs.distinct_clients_and_urls(spark, folder).first()
    approx = jobs.approx_distinct_clients_and_urls(spark, folder).first()
    assert approx.requests == exact.requests
    assert approx.distinct_hosts == pytest.approx(exact.distinct_hosts, rel=0.05)
    assert approx.distinct_urls == pytest.approx(exact.distinct_urls, rel=0.05)

    counts = {
        r.url: r.n
        for r in jobs.clean(spark, folder).groupBy("url").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[min(10, len(ranked)) - 1]
    got = jobs.approx_top_urls(spark, folder).collect()
    assert len(got) == min(10, len(counts))
    for row in got:
        assert abs(row.requests - counts[row.url]) <= 0.001 * n
        assert counts[row.url] >= kth - 0.002 * n
    returned = {r.url for r in got}
    assert all(u in returned for u, c in counts.items() if c > kth + 0.002 * n)


def test_query_log_job_runs_sql_on_the_request_table(spark):
    from pyspark.sql import functions as F

    from accesslens.plans import jobs
    from log_tables import assert_rows_equal, warehouse

    folder = warehouse("sf0.01")
    expected = (
        jobs.archive(spark, folder)
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response") >= 400).alias("errors"))
    )
    assert_rows_equal(jobs.query_log(spark, folder).collect(), expected.collect())


def test_error_burst_hours_boundaries(spark):
    day = [T(2025, 10, 1, h, 0) for h in range(3)]
    rows = []
    # Hour 0: 5 errors out of 10 (50%); hour 1: 0 of 10; hour 2: 4 errors of 4.
    rows += [("h", "/", 500, 1, day[0])] * 5 + [("h", "/", 200, 1, day[0])] * 5
    rows += [("h", "/", 200, 1, day[1])] * 10
    rows += [("h", "/", 404, 1, day[2])] * 4
    got = [tuple(r) for r in agg.error_burst_hours(clean_rows(spark, rows)).collect()]
    # The day: 9 errors of 24 (37.5%); hour 0 is under twice that, hour 2 has
    # too few errors.
    assert got == []
    got = [tuple(r) for r in agg.error_burst_hours(clean_rows(spark, rows), factor=1, min_errors=4).collect()]
    assert got == [(day[0].date(), 0, 10, 5, 50.0, 37.5), (day[2].date(), 2, 4, 4, 100.0, 37.5)]


def test_error_burst_hours_found_in_real_traffic(spark):
    from accesslens.plans import jobs
    from log_tables import warehouse

    assert jobs.error_burst_hours(spark, warehouse("sf0.01")).count() > 0


def test_doubling_the_log_doubles_counts_and_keeps_shares(spark):
    from pyspark.sql import functions as F

    from accesslens.operators.cleaning import clean_log
    from accesslens.operators.profiling import duplicate_rows_report
    from accesslens.plans import jobs
    from log_tables import warehouse

    raw = jobs.raw_log(spark, warehouse("sf0.01"))
    shifted = raw.withColumn(
        "_c0", (F.col("_c0").try_cast("bigint") + F.lit(10**9)).cast("string")
    )
    both = raw.unionByName(shifted)
    one, two = clean_log(raw), clean_log(both)
    s1, s2 = agg.traffic_summary(one).first(), agg.traffic_summary(two).first()
    assert (s2.requests, s2.errors, s2.total_bytes) == (2 * s1.requests, 2 * s1.errors, 2 * s1.total_bytes)
    assert (s2.success_pct, s2.error_pct) == (s1.success_pct, s1.error_pct)
    t1 = [(r.url, 2 * r.requests) for r in topk.top_urls(one).collect()]
    assert [tuple(r) for r in topk.top_urls(two).collect()] == t1
    share1 = [(r.response, r.pct) for r in agg.status_share(one).collect()]
    assert [(r.response, r.pct) for r in agg.status_share(two).collect()] == share1
    assert duplicate_rows_report(both).count() == 2 * duplicate_rows_report(raw).count()
