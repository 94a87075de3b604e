"""Cleaning and the scalar rules on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from accesslens.functions import lenient_int, status_class
from accesslens.operators import aggregates as agg
from accesslens.operators.cleaning import clean_log, enforce_types, rejected_rows
from accesslens.operators.filters import enrich_requests
from accesslens.operators.profiling import cleaning_report, column_audit, describe_log
from accesslens.schema import CLEAN_SCHEMA, RAW_SCHEMA
from accesslens.sources.files import read_raw_log
from log_tables import assert_rows_equal

# A made-up raw CSV with the usual defects: repeated rows, a missing host,
# URL and status, malformed numbers, an out-of-range status, a quoted comma
# and a short row.
DIRTY_CSV = """\
,host,time,method,url,response,bytes
0,a.example.net,804571201,GET,/index.html,200,1000
1,a.example.net,804571201,GET,/index.html,200,1000
2,192.0.2.7,804643200,GET,/logo.gif,304,-
3,b.example.net,804643199,POST,/a.html?img=a.gif,404,
4,,804571201,GET,/no-host,200,1
5,b.example.net,804571201,GET,,200,1
6,b.example.net,804571201,GET,/no-status,,1
7,b.example.net,n/a,,/A.GIF,bad,oops
8,c.example.net,,get,/big.zip,600,3000000000
9,c.example.net,804571201,HEAD,"/x,y.htm",101,12.7
10,c.example.net,804571201,GET
"""

T = dt.datetime


@pytest.fixture()
def dirty(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(DIRTY_CSV)
    return read_raw_log(spark, str(path))


def test_dirty_csv_cleans_to_expected_rows(dirty):
    got = clean_log(dirty).collect()
    expected = [
        ("a.example.net", "804571201", "GET", "/index.html", 200, 1000, T(1995, 7, 1, 4, 0, 1)),
        ("a.example.net", "804571201", "GET", "/index.html", 200, 1000, T(1995, 7, 1, 4, 0, 1)),
        ("192.0.2.7", "804643200", "GET", "/logo.gif", 304, 0, T(1995, 7, 2, 0, 0, 0)),
        ("b.example.net", "804643199", "POST", "/a.html?img=a.gif", 404, None, T(1995, 7, 1, 23, 59, 59)),
        ("b.example.net", "n/a", None, "/A.GIF", None, None, None),
        ("c.example.net", None, "get", "/big.zip", 600, 3000000000, None),
        ("c.example.net", "804571201", "HEAD", "/x,y.htm", 101, 12, T(1995, 7, 1, 4, 0, 1)),
    ]
    assert_rows_equal(got, expected)


def test_dirty_csv_labels(dirty):
    rows = enrich_requests(clean_log(dirty)).select(
        "url", "status_class", "resource_type", "weekday_name"
    )
    expected = [
        ("/index.html", "Exitoso", "html", "Sabado"),
        ("/index.html", "Exitoso", "html", "Sabado"),
        ("/logo.gif", "Redireccion", "gif", "Domingo"),
        ("/a.html?img=a.gif", "Error cliente", "gif", "Sabado"),
        ("/A.GIF", "Otro", "otro", None),
        ("/big.zip", "Otro", "zip", None),
        ("/x,y.htm", "Otro", "htm", "Sabado"),
    ]
    assert_rows_equal(rows.collect(), expected)


def test_dirty_csv_losses_and_summary(dirty):
    assert cleaning_report(dirty).collect() == [(11, 7, 4, 36.36)]
    summary = agg.traffic_summary(clean_log(dirty)).collect()
    assert summary == [(7, 2, 28.6, 2, 28.6, 3000002012, 428571716)]


def test_rejected_rows_complement_clean_rows(dirty):
    rejected = rejected_rows(dirty).orderBy("_c0").collect()
    assert [(r["_c0"], r["missing"]) for r in rejected] == [
        ("10", ["url", "response"]),
        ("4", ["host"]),
        ("5", ["url"]),
        ("6", ["response"]),
    ]
    assert len(rejected) + clean_log(dirty).count() == dirty.count()


def test_missing_index_column_gives_same_clean_rows(spark, tmp_path, dirty):
    lines = DIRTY_CSV.splitlines()
    no_index = "\n".join(line.split(",", 1)[1] for line in lines) + "\n"
    path = tmp_path / "no_index.csv"
    path.write_text(no_index)
    raw = read_raw_log(spark, str(path))
    assert "_c0" not in raw.columns
    assert_rows_equal(clean_log(raw).collect(), clean_log(dirty).collect())


@pytest.mark.parametrize(
    "text, as_int, as_long",
    [
        (" 200 ", 200, 200),
        ("+304", 304, 304),
        ("404.0", 404, 404),
        ("12.7", 12, 12),
        ("-0", 0, 0),
        ("-1", -1, -1),
        ("-", None, None),
        ("2OO", None, None),
        (".5", None, None),
        ("1e3", None, None),
        ("0x10", None, None),
        ("1,024", None, None),
        ("NaN", None, None),
        ("", None, None),
        ("\t200", None, None),
        ("200\n", None, None),
        ("3000000000", None, 3000000000),
        ("99999999999999999999", None, None),
        (None, None, None),
    ],
)
def test_lenient_integer_rule(spark, text, as_int, as_long):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(lenient_int("t", "int"), lenient_int("t", "bigint")).first()
    assert (row[0], row[1]) == (as_int, as_long)


def test_status_classes(spark):
    codes = [199, 200, 299, 300, 399, 400, 499, 500, 599, 600, None]
    df = spark.createDataFrame([(c,) for c in codes], "response int")
    got = [r[0] for r in df.select(status_class("response")).collect()]
    assert got == [
        "Otro", "Exitoso", "Exitoso", "Redireccion", "Redireccion",
        "Error cliente", "Error cliente", "Error servidor", "Error servidor", "Otro", "Otro",
    ]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_epoch_in_named_zone_and_out_of_range(spark):
    raw = _raw(
        spark,
        [
            ("0", "h", "804571201", "GET", "/", "200", "1"),
            ("1", "h", "99999999999999999", "GET", "/", "200", "1"),
            ("2", "h", "-62135596801", "GET", "/", "200", "1"),
            ("3", "h", "-62135596800", "GET", "/", "200", "1"),
            ("4", "h", "253402300799", "GET", "/", "200", "1"),
            ("5", "h", " 1762063200.123 ", "GET", "/", "200", "1"),
        ],
    )
    # Year-1 wall clocks west of UTC fall in year 0, which Python cannot hold.
    recent = raw.where(~raw["_c0"].isin("3", "4"))
    ny = [r.datetime for r in clean_log(recent, tz="America/New_York").collect()]
    assert ny[0] == T(1995, 7, 1, 0, 0, 1)
    assert ny[1] is None and ny[2] is None
    assert ny[3] == T(2025, 11, 2, 1, 0, 0)
    utc = [r.datetime for r in clean_log(raw).collect()]
    assert utc[3] == T(1, 1, 1, 0, 0, 0)
    assert utc[4] == T(9999, 12, 31, 23, 59, 59)
    assert utc[5] == T(2025, 11, 2, 6, 0, 0)


def test_results_do_not_depend_on_ansi_mode(spark, dirty):
    before = clean_log(dirty).collect()
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = clean_log(dirty).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert_rows_equal(after, before)


def test_results_do_not_depend_on_session_zone(spark, dirty):
    before = clean_log(dirty).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = agg.traffic_by_hour(clean_log(dirty)).collect()
        again = clean_log(dirty).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_rows_equal(again, before)
    assert sorted((r.hour, r.requests) for r in after if r.hour is not None) == [
        (0, 1), (4, 3), (23, 1),
    ]


def test_enforce_types_reads_both_datetime_forms(spark):
    df = spark.createDataFrame(
        [
            ("h", "1", "GET", "/", "200", "0", "2025-12-01 00:20:23"),
            ("h", "1", "GET", "/", " 404 ", "-", " 2025-12-01T00:20:23.000 "),
            ("h", "1", "GET", "/", "bad", "12", "2025-12-01"),
            ("h", "1", "GET", "/", None, None, "2025-02-30 00:00:00"),
            ("h", "1", "GET", "/", "600", "1", None),
        ],
        [f.name for f in CLEAN_SCHEMA.fields],
    )
    got = enforce_types(df).select("response", "bytes", "datetime").collect()
    assert got == [
        (200, 0, T(2025, 12, 1, 0, 20, 23)),
        (404, None, T(2025, 12, 1, 0, 20, 23)),
        (None, 12, None),
        (None, None, None),
        (600, 1, None),
    ]
    assert enforce_types(df).schema == CLEAN_SCHEMA


def test_describe_strings(spark):
    df = spark.createDataFrame([("9",), ("100",), ("-",), (None,)], "v string")
    row = describe_log(df).first()
    assert (row.rows, row.non_null, row.mean, row.min_value, row.max_value) == (4, 3, 54.5, "-", "9")
    assert row.stddev == pytest.approx(64.34672, rel=1e-6)


def test_describe_and_audit_on_empty_log(spark):
    raw = _raw(spark, [])
    rows = describe_log(raw).collect()
    assert [r.column_name for r in rows] == RAW_SCHEMA.fieldNames()
    assert all(r.rows == 0 and r.non_null == 0 and r.mean is None for r in rows)
    audit = column_audit(raw).collect()
    assert [r.ordinal for r in audit] == list(range(1, 8))
    assert all(r.null_count == 0 for r in audit)


def test_column_audit_counts(spark):
    raw = _raw(
        spark,
        [
            ("0", None, "n/a", "GET", "/", "2OO", "-"),
            ("1", "-", " 12 ", None, "/", "200", "oops"),
            ("2", " ", "-", "GET", None, None, "12.5"),
        ],
    )
    audit = {r.column_name: tuple(r)[3:] for r in column_audit(raw).collect()}
    assert audit["host"] == (1, 1, 0)
    assert audit["time"] == (0, 1, 1)
    assert audit["response"] == (1, 0, 1)
    assert audit["bytes"] == (0, 1, 1)
    assert audit["method"] == (1, 0, 0)


def test_local_hours_follow_the_daylight_saving_change(spark):
    # 2025-11-02 05:59:59 UTC is 01:59:59 EDT; one second later it is 01:00:00 EST.
    raw = _raw(
        spark,
        [
            ("0", "h", "1762063199", "GET", "/", "200", "1"),
            ("1", "h", "1762063200", "GET", "/", "200", "1"),
            ("2", "h", "1762066800", "GET", "/", "200", "1"),
        ],
    )
    hours = agg.traffic_by_hour(clean_log(raw, tz="America/New_York")).collect()
    assert [tuple(r) for r in hours] == [(1, 2), (2, 1)]


def test_errors_have_no_upper_bound_but_classes_do(spark):
    codes = ["199", "200", "299", "300", "399", "400", "499", "500", "599", "600"]
    raw = _raw(spark, [(str(i), "h", "1", "GET", "/", c, "1") for i, c in enumerate(codes)])
    summary = agg.traffic_summary(clean_log(raw)).first()
    assert (summary.successes, summary.errors) == (2, 5)
    classes = {r.response: r.status_class for r in agg.status_distribution(clean_log(raw)).collect()}
    assert classes[199] == classes[600] == "Otro"
