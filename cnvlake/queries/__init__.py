"""Predefined queries over a dataset directory (see `sources.dataset`), each taking `(spark, data_dir)`.

Queries that persist output write to a new directory in shared storage and return the written data.
`sql/` contains DuckDB reference implementations of most queries, which the tests compare against.
"""
