"""Atomic publishing of versioned outputs.

Each run writes to a new version directory under its output path and adds a commit
marker once all its tables are complete. Readers use the latest committed version, so
a rerun replaces the output atomically and an interrupted run has no visible effect.
No file is renamed, overwritten or deleted, which also makes this safe on object stores.
Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matinee.sources import folders
from matinee.sources.tables import table_path
from matinee.workspace import run_concurrently

MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]{8}")

log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed version of an output."""

    number: int
    folder: str


def versions(spark: SparkSession, output: str) -> Iterator[Version]:
    """Yield the committed versions of an output, newest first."""
    for name in sorted(folders.list_folder(spark, output), reverse=True):
        match = _VERSION_NAME.fullmatch(name)
        if match and folders.is_file(spark, f"{output}/{name}/{MARKER}"):
            yield Version(int(match[1]), f"{output}/{name}")


def get_current_version(spark: SparkSession, output: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(versions(spark, output), None)


@contextmanager
def publishing(
    spark: SparkSession, output: str, number: int | None = None
) -> Iterator[str]:
    """Yield the path for a new version and commit it if the ``with`` block succeeds."""
    if number is None:
        latest = get_current_version(spark, output)
        number = latest.number + 1 if latest else 1
    folder = f"{output}/v{number:010d}-{uuid.uuid4().hex[:8]}"
    yield folder
    folders.touch(spark, f"{folder}/{MARKER}")
    log.info("published %s", folder)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to a version directory and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_tables(
    spark: SparkSession, output: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish the tables atomically as a new version and return DataFrames that read them back."""
    with publishing(spark, output) as folder:
        writes = (partial(write_table, df, folder, name) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(spark, *writes)))


def read_table(spark: SparkSession, output: str, name: str) -> DataFrame | None:
    """Read a table from the latest committed version, or return ``None`` if no version exists."""
    latest = get_current_version(spark, output)
    return spark.read.parquet(table_path(latest.folder, name)) if latest else None
