"""Column names and Spark schemas of the three forms of the request log."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Index column that a CSV reader names after an empty first header cell.
INDEX_COLUMN = "_c0"

# Text that a raw log writes in the size column for "no body".
SIZE_SENTINEL = "-"

RAW_FIELDS = ("host", "time", "method", "url", "response", "bytes")

# The raw log as a CSV reader returns it: every column nullable text.
RAW_SCHEMA = StructType(
    [StructField(INDEX_COLUMN, StringType(), True)]
    + [StructField(name, StringType(), True) for name in RAW_FIELDS]
)

# Fields whose NULL removes a raw row during cleaning, in reporting order.
REQUIRED_FIELDS = ("host", "url", "response")

# The clean log: typed status, size and wall-clock time.
CLEAN_SCHEMA = StructType(
    [
        StructField("host", StringType(), True),
        StructField("time", StringType(), True),
        StructField("method", StringType(), True),
        StructField("url", StringType(), True),
        StructField("response", IntegerType(), True),
        StructField("bytes", LongType(), True),
        StructField("datetime", TimestampNTZType(), True),
    ]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# A clean CSV export before its types are declared: all text.
CLEAN_TEXT_SCHEMA = StructType(
    [StructField(f.name, StringType(), True) for f in CLEAN_SCHEMA.fields]
)

# Column order of the request table, partitioned by status code: a
# partitioned catalog table returns its partition column last.
TABLE_COLUMNS = ("host", "time", "method", "url", "bytes", "datetime", "response")
