"""Batch jobs. Each reads a data directory, applies operators, and returns a DataFrame.

Jobs that persist results take an ``output`` path and publish a new version under it.
If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Modules ending in ``_sql`` contain equivalent DuckDB reference queries, which the tests
use to verify job results.
"""
