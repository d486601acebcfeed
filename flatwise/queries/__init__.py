"""Predefined jobs that run on a directory of Parquet tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. If `spark.flatwise.outputDir` is set,
the job writes to a subdirectory named after it, overwriting previous output or resuming its stream.
Otherwise it writes to a new temporary directory and logs the path. Each module's `_sql` counterpart
defines equivalent DuckDB queries, which the tests use as a reference.
"""
