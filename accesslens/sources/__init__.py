"""Sources and sinks: CSV and Parquet files, catalog tables, shared storage."""
