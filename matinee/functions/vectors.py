"""Column expressions for dense vectors stored as float or double arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, expr, sqrt

_MAX_UNROLLED_TERMS = 50


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two array columns, summing left to right in double precision.

    The sum is unrolled for up to 50 terms, which is about three times as fast as the
    lambda used for longer vectors. The lambda also keeps the projection out of
    whole-stage code generation, where the sum would become a single method too
    large for the JIT compiler. Returns null if either vector is null.
    """
    unrolled_sum = " + ".join(
        f"coalesce(double(get({left}, {i})) * double(get({right}, {i})), 0D)"
        for i in range(_MAX_UNROLLED_TERMS)
    )
    fallback_sum = f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, x) -> sum + x)"
    is_short = f"array_size({left}) = array_size({right}) AND size({left}) <= {_MAX_UNROLLED_TERMS}"
    return expr(f"IF({is_short}, 0D + {unrolled_sum}, {fallback_sum})")


def norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm of an array column."""
    return sqrt(dot(vector, vector))


def is_nonzero(vector: str) -> Column:
    """Check whether the vector has a nonzero element, as cosine similarity requires."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)
