"""Spark-native analytics for web-server access logs.

The library reads raw request logs (CSV files, Parquet files or catalog
tables), profiles and cleans them, exports the clean rows, and reports on
traffic: top URLs and clients, status codes and errors, load by hour and
weekday, request methods and bytes served by resource type.  Every operator
is a plain function from DataFrame to DataFrame built from Spark's own
DataFrame and SQL primitives, so Catalyst plans the work and the same code
runs on a laptop or on a cluster.
"""

from accesslens import schema
from accesslens.operators.cleaning import clean_log, rejected_rows
from accesslens.sources.files import read_clean_log, read_raw_log

__all__ = ["schema", "clean_log", "rejected_rows", "read_raw_log", "read_clean_log"]
