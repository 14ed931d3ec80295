"""Dictionary encoding and one-hot encoding for categorical values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, concat, count, lit

from matinee.operators.ordering import with_row_numbers
from matinee.workspace import materialize


def value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows for each distinct value of a column, including null."""
    return df.groupBy(column).agg(count("*").alias(count_col))


def dictionary(df: DataFrame, column: str, index_col: str, count_col: str) -> DataFrame:
    """Index a column's distinct non-null values from 0 in ascending order, with their counts.

    The dictionary stays distributed, so there is no cardinality limit. Indices are
    deterministic for a given set of values.
    """
    counts = materialize(
        value_counts(df.filter(col(column).isNotNull()), column, count_col)
    )
    return with_row_numbers(counts, [column], index_col).select(
        column, (col(index_col) - 1).alias(index_col), count_col
    )


def one_hot(index: Column, size: int) -> Column:
    """Return an array of ``size`` doubles with a 1 at ``index`` and 0 elsewhere."""
    zero = lit(0.0)
    before = array_repeat(zero, index)
    after = array_repeat(zero, size - 1 - index)
    return concat(before, array(lit(1.0)), after)
