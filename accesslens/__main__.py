"""Run one warehouse job or one stream job from the command line.

    python -m accesslens JOB WAREHOUSE [--output PATH] [--format parquet|csv] [--show N]
    python -m accesslens stream STREAM_JOB LANDING OUTPUT CHECKPOINT [--input-format csv|parquet]

``JOB`` is any job of :mod:`accesslens.plans.jobs` (``top_urls``,
``traffic_summary``, ``etl_clean_log``, ...) and ``WAREHOUSE`` the folder
holding ``access_log.parquet``, ``archive_requests.parquet`` and
``cleaned_export.parquet``.  The result is written to ``--output`` when given
(replacing it), otherwise its first rows are shown.  The Spark session comes
from the environment (``spark-submit`` settings or a local default).

``stream`` processes the raw log files that have arrived in ``LANDING``
(``clean_log``, ``traffic_by_hour``, ``status_distribution``,
``requests_per_hour_window``, ``top_error_hosts`` or ``cleaning_report``),
keeps its progress in ``CHECKPOINT`` and its result in ``OUTPUT``; run it
again as more files arrive.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from accesslens.plans import jobs
from accesslens.streaming import log_stream


def available_jobs() -> dict:
    """Every public job taking (spark, warehouse), by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params == [
            "spark",
            "warehouse",
        ]:
            found[name] = fn
    for helper in ("raw_log", "archive", "reloaded_export"):
        found.pop(helper, None)
    return found


def available_streams() -> dict:
    """Every stream job, by name without its ``stream_`` prefix."""
    return {
        name.removeprefix("stream_"): fn
        for name, fn in inspect.getmembers(log_stream, inspect.isfunction)
        if name.startswith("stream_")
    }


def run_stream(argv: list[str]) -> None:
    table = available_streams()
    parser = argparse.ArgumentParser(prog="accesslens stream")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("landing")
    parser.add_argument("output")
    parser.add_argument("checkpoint")
    parser.add_argument("--input-format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"accesslens-stream-{args.job}").getOrCreate()
    raw = log_stream.read_raw_stream(
        spark, args.landing, args.input_format, args.max_files_per_trigger
    )
    table[args.job](spark, raw, args.output, args.checkpoint).show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "stream":
        run_stream(argv[1:])
        return
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="accesslens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("warehouse")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"accesslens-{args.job}").getOrCreate()
    result = table[args.job](spark, args.warehouse)
    if args.output:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
