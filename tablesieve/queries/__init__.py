"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

A query that wraps a job runs it end to end and writes its output to the shared scratch
directory. The ``*_sql`` modules provide equivalent DuckDB SQL, used as a reference in tests.
"""
