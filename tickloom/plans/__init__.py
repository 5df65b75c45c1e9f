"""Named queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

A data directory contains one `<table>.parquet` per input table. A query that wraps a job runs it
to completion in a scratch directory and returns its output; `python -m tickloom` runs the same
jobs with persistent output directories.

Each `<area>_sql` module provides simple DuckDB SQL reference implementations of the `<area>` queries.
The tests compare the Spark results against them.
"""
