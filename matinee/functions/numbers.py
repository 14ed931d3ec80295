"""Column expressions for parsing numbers and converting scores to predictions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, transform, when, xxhash64

# Matches a decimal number with optional sign, point, exponent and surrounding spaces.
# Spark's cast alone would also accept "NaN", "1f" and hexadecimal notation.
DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite_numbers(fields: Column) -> Column:
    """Parse a string array as doubles; anything but a finite decimal number becomes null."""
    parsed = transform(
        fields, lambda field: when(field.rlike(DECIMAL_NUMBER), field.cast("double"))
    )
    return transform(
        parsed, lambda value: when(F.abs(value) <= sys.float_info.max, value + 0.0)
    )


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def above(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return (score > threshold).cast("int")


def draw(key: str, seed: int = 0) -> Column:
    """Hash the key and seed to a pseudo-random number in [0, 1] for deterministic sampling."""
    return xxhash64(key, lit(seed)) / 2.0**64 + 0.5
