"""Column expressions for cleaning titles, dates and quoted fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    when,
)

# Movie catalogue conventions: the sentinel for an unknown year, and the pattern for a
# parenthesised single word such as "(1995)".
UNKNOWN_YEAR = 1900
PARENTHESISED_WORD = r"\([A-Za-z0-9_]+\)"


def release_year(release_date: Column) -> Column:
    """Extract the trailing four-digit year, or null if it is missing or ``UNKNOWN_YEAR``."""
    suffix = substring(release_date, -4, 4)
    is_year = suffix.rlike("[0-9]{4}") & (suffix != str(UNKNOWN_YEAR))
    return when(is_year, suffix.cast("int"))


def clean_title(title: Column) -> Column:
    """Remove the year and any other parenthesised single word from a title."""
    return regexp_replace(title, PARENTHESISED_WORD, "")


def title_terms(title: Column) -> Column:
    """Split the cleaned title into words, preserving order and case. Null gives an empty array."""
    return array_remove(split(clean_title(coalesce(title, lit(""))), " "), "")


def distinct_title_terms(title: Column) -> Column:
    """Return the title's distinct terms as a sorted array."""
    return sort_array(array_distinct(title_terms(title)))


def strip_quotes(field: Column) -> Column:
    """Remove all double quotes from a field, including unbalanced ones."""
    return replace(field, lit('"'), lit(""))


def empty_as_null(field: Column) -> Column:
    """Convert empty strings to null. Other values, even whitespace-only ones, are unchanged."""
    return when(field != "", field)
