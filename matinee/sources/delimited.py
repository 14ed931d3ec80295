"""Line formats, validation and I/O for delimited text files.

Lines are split on every delimiter, even inside quotes, and fields are not trimmed.
Unlike in a CSV reader, an unmatched quote therefore cannot shift or merge fields.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    decode,
    desc,
    explode,
    forall,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    size,
    split,
    transform,
    when,
)

from matinee.functions.numbers import finite_numbers
from matinee.functions.text import empty_as_null, strip_quotes
from matinee.sources.tables import N_GENRES, N_PAGE_FEATURES, feature_names, page_fields

OK = "ok"
BAD_FIELD_COUNT = "bad_field_count"
MISSING = "?"
SOURCE_ORDER = ("file", "file_offset", "row_no")


@dataclass(frozen=True)
class Check:
    """A validation rule for a field's raw text, with the status assigned to lines that fail it."""

    status: str
    passes: Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A typed column parsed from one field, or an array from ``width`` consecutive fields."""

    name: str
    data_type: str
    position: int
    width: int | None = None
    check: Check | None = None
    convert: Callable[[Column], Column] = empty_as_null

    def text(self, fields: Column) -> Column:
        """Extract this field's raw value from a split line."""
        if self.width is None:
            return get(fields, self.position)
        return F.slice(fields, self.position + 1, self.width)


@dataclass(frozen=True)
class LineFormat:
    """The declared schema of a delimited line. Checks apply in the order of ``fields``."""

    delimiter: str
    n_fields: int
    fields: tuple[Field, ...]
    quoted: bool = False

    @property
    def names(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line``, adding ``status`` and the typed columns (null unless status is "ok")."""
        line = strip_quotes(col("line")) if self.quoted else col("line")
        fields = col("_fields")
        status = when(size(fields) != self.n_fields, BAD_FIELD_COUNT)
        for field in self.fields:
            if field.check:
                status = status.when(
                    ~field.check.passes(field.text(fields)), field.check.status
                )
        is_valid = col("status") == OK
        typed_columns = {
            field.name: when(
                is_valid, field.convert(field.text(fields)).cast(field.data_type)
            )
            for field in self.fields
        }
        # Wrap the split in a generator so it is evaluated only once, even when filtering on status.
        split_fields = explode(array(split(line, re.escape(self.delimiter))))
        return (
            lines.withColumn("_fields", split_fields)
            .withColumn("status", status.otherwise(OK))
            .withColumns(typed_columns)
            .drop("_fields")
        )


def _regex_check(status: str, pattern: str) -> Check:
    return Check(status, lambda text: text.rlike(rf"\A(?:{pattern})\z"))


def _integer_check(status: str, data_type: str, optional: bool = False) -> Check:
    """Build a check for integers that fit ``data_type``, allowing empty values if ``optional``."""

    def is_valid(text: Column) -> Column:
        is_valid_int = (
            text.rlike(r"\A-?[0-9]+\z") & text.try_cast(data_type).isNotNull()
        )
        return is_valid_int | (text == "") if optional else is_valid_int

    return Check(status, is_valid)


def _identity(text: Column) -> Column:
    return text


def _parse_features(texts: Column) -> Column:
    return finite_numbers(
        transform(texts, lambda text: when(text == MISSING, "0").otherwise(text))
    )


_ID_CHECK = _regex_check("bad_id", "[0-9]{1,18}")
_STORED_ID_CHECK = _integer_check("bad_id", "bigint")
_FLAGS_CHECK = Check(
    "bad_flag", lambda flags: forall(flags, lambda flag: flag.isin("0", "1"))
)
_LABEL_CHECK = _regex_check("bad_label", "[01]")
_NUMBERS_CHECK = Check(
    "bad_number", lambda texts: forall(_parse_features(texts), lambda x: x.isNotNull())
)
_NUMBER_CHECK = Check(
    _NUMBERS_CHECK.status, lambda text: _NUMBERS_CHECK.passes(array(text))
)
_N_NON_FEATURE_FIELDS = len(page_fields(0))

USERS = LineFormat(
    delimiter="|",
    n_fields=5,
    fields=(
        Field("user_id", "bigint", 0, check=_ID_CHECK),
        Field("age", "int", 1, check=_regex_check("bad_age", "[0-9]{0,9}")),
        Field("gender", "string", 2),
        Field("occupation", "string", 3),
        Field("zip_code", "string", 4),
    ),
)

MOVIES = LineFormat(
    delimiter="|",
    n_fields=5 + N_GENRES,
    fields=(
        Field("item_id", "bigint", 0, check=_ID_CHECK),
        Field("title", "string", 1),
        Field("release_date", "string", 2),
        Field("video_release_date", "string", 3),
        Field("url", "string", 4),
        Field("genre_flags", "array<int>", 5, N_GENRES, _FLAGS_CHECK, _identity),
    ),
)

# Partial movie formats: parse only the required fields, so invalid unused fields are ignored.
MOVIE_TITLES = replace(MOVIES, fields=(Field("title", "string", 1),))
MOVIE_LOOKUP = replace(
    MOVIES,
    fields=(
        Field("item_id", "bigint", 0, check=_STORED_ID_CHECK),
        *MOVIE_TITLES.fields,
    ),
)

RATINGS = LineFormat(
    delimiter="\t",
    n_fields=4,
    fields=(
        Field("user_id", "bigint", 0, check=_ID_CHECK),
        Field("item_id", "bigint", 1, check=_ID_CHECK),
        Field("rating", "int", 2, check=_regex_check("bad_rating", "[1-5]")),
        Field("ts", "bigint", 3, check=_regex_check("bad_time", "[0-9]{1,18}")),
    ),
)

# Text format of the stored rating log. Allows missing or out-of-range ratings and timestamps.
RATING_LOG = LineFormat(
    delimiter="\t",
    n_fields=4,
    fields=(
        Field("user_id", "bigint", 0, check=_STORED_ID_CHECK),
        Field("item_id", "bigint", 1, check=_STORED_ID_CHECK),
        Field(
            "rating", "int", 2, check=_integer_check("bad_rating", "int", optional=True)
        ),
        Field(
            "ts", "bigint", 3, check=_integer_check("bad_time", "bigint", optional=True)
        ),
    ),
)


def labeled_page_format(n_features: int = N_PAGE_FEATURES) -> LineFormat:
    """Return the format for pages with a 0/1 label and features that are numeric or ``MISSING``."""
    fields = (
        Field("category", "string", 3, convert=_identity),
        Field("label", "int", 4 + n_features, check=_LABEL_CHECK),
        Field(
            "features", "array<double>", 4, n_features, _NUMBERS_CHECK, _parse_features
        ),
    )
    return LineFormat("\t", _N_NON_FEATURE_FIELDS + n_features, fields, quoted=True)


def labeled_page_text_format(n_features: int = N_PAGE_FEATURES) -> LineFormat:
    """Return a format with `labeled_page_format` validation and the page table's string columns."""
    checks = {"label": _LABEL_CHECK} | dict.fromkeys(
        feature_names(n_features), _NUMBER_CHECK
    )
    fields = (
        replace(field, check=checks.get(field.name))
        for field in _page_text_fields(n_features)
    )
    return replace(labeled_page_format(n_features), fields=tuple(fields))


def raw_page_format(n_features: int = N_PAGE_FEATURES) -> LineFormat:
    """Return a format for raw page fields from ``category`` on, validating only the field count."""
    return LineFormat(
        "\t", _N_NON_FEATURE_FIELDS + n_features, _page_text_fields(n_features)[3:]
    )


def _page_text_fields(n_features: int) -> tuple[Field, ...]:
    names = page_fields(n_features)
    return tuple(
        Field(name, "string", i, convert=_identity) for i, name in enumerate(names)
    )


def infer_page_feature_count(lines: DataFrame) -> int | None:
    """Return the most common positive feature count in page lines, taking the smallest on a tie."""
    n_tabs = octet_length("line") - octet_length(F.replace("line", lit("\t")))
    counts = lines.groupBy(
        (n_tabs + 1 - _N_NON_FEATURE_FIELDS).alias("n_features")
    ).count()
    most_common = (
        counts.filter("n_features > 0").orderBy(desc("count"), "n_features").first()
    )
    return most_common.n_features if most_common else None


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parsed DataFrame, without the raw line and status."""
    return parsed_df.filter(col("status") == OK).drop("status", "line")


def get_rejected_rows(parsed_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the malformed rows of a parsed DataFrame, with the raw line and status."""
    return parsed_df.filter(col("status") != OK).drop(*line_format.names)


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a text file, or a directory of text files, into a ``line`` column.

    Sort by the ``SOURCE_ORDER`` columns to restore the original line order.
    """
    text = col("value")
    if encoding.upper() == "UTF-8":
        line = make_valid_utf8(text)
    else:
        line = decode(text.cast("binary"), encoding)
    sort_keys = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.text(path).select(*sort_keys, line).toDF(*SOURCE_ORDER, "line")


def format_line(line_format: LineFormat) -> Column:
    """Serialize a row's scalar fields to a delimited line, writing nulls as empty fields."""
    values = (coalesce(col(name).cast("string"), lit("")) for name in line_format.names)
    return concat_ws(line_format.delimiter, *values)
