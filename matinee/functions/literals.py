"""Helpers that convert small Python values to Spark literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import DataType


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Encode a nested value as a single literal, so the plan does not grow with its length."""
    return from_json(lit(json.dumps(value)), data_type)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame that can be read without a Python worker."""
    rows_literal = nested_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(rows_literal))


def double_array_literal(values: Iterable[float]) -> Column:
    """Return the values as an ``array<double>`` literal."""
    return nested_literal([float(value) for value in values], "array<double>")


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    text = json.dumps(float(value))
    return f"{text}D" if text[-1].isdigit() else f"double('{text}')"
