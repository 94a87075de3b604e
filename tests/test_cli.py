"""The command-line runner: warehouse jobs and stream jobs."""

from __future__ import annotations

from accesslens.__main__ import available_jobs, available_streams, main
from log_tables import warehouse


def test_every_job_and_stream_is_offered():
    jobs = available_jobs()
    assert {"top_urls", "etl_clean_log", "host_sessions", "sql_reports"} <= set(jobs)
    assert not {"raw_log", "archive", "reloaded_export", "table_path"} & set(jobs)
    assert set(available_streams()) == {
        "clean_log",
        "traffic_by_hour",
        "status_distribution",
        "requests_per_hour_window",
        "top_error_hosts",
        "cleaning_report",
    }


def test_job_output_is_written(spark, tmp_path):
    out = tmp_path / "top"
    main(["top_urls", warehouse("sf0.001"), "--output", str(out), "--format", "csv"])
    back = spark.read.option("header", "true").csv(str(out))
    assert back.count() == 10 and back.columns == ["url", "requests"]


def test_stream_runs_over_landed_files(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    spark.read.parquet(f"{warehouse('sf0.001')}/access_log.parquet").write.parquet(str(landing))
    args = ["stream", "cleaning_report", str(landing), str(tmp_path / "o"), str(tmp_path / "c")]
    main(args + ["--input-format", "parquet"])
    assert "rows_in" in capsys.readouterr().out
