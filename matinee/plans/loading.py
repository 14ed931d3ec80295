"""Jobs that parse raw input lines and text files into typed tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from matinee.operators.merging import latest
from matinee.operators.ordering import with_row_numbers
from matinee.operators.stacking import union_all
from matinee.sources import delimited
from matinee.sources.delimited import (
    BAD_FIELD_COUNT,
    OK,
    SOURCE_ORDER,
    LineFormat,
    accepted,
    get_rejected_rows,
)
from matinee.sources.published import (
    publish_tables,
    publishing,
    read_table,
    write_table,
)
from matinee.sources.tables import N_PAGE_FEATURES, load
from matinee.workspace import materialize, output_folder, run_concurrently

__all__ = [
    "read_users",
    "read_movies",
    "read_ratings",
    "read_labeled_pages",
    "import_data_set",
    "import_text_files",
]

ACCEPTED, QUARANTINE = "accepted", "quarantine"


class _Source(NamedTuple):
    """A source's raw input table, target table and optional deduplication key."""

    delivery: str
    table: str
    key: str | None = None


_SOURCES = {
    "ratings": _Source("rating_lines", "ratings"),
    "users": _Source("user_lines", "user_profiles", "user_id"),
    "movies": _Source("movie_lines", "movies", "item_id"),
    "pages": _Source("page_lines", "labeled_pages"),
}


def delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load and deduplicate a batch of raw lines. Rows with the same line number are duplicates."""
    return load(spark, data_dir, name).select("line_no", "line").distinct()


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read text files and assign a sequential ``line_no`` across them, in file name order."""
    lines = materialize(delimited.read_lines(spark, path, encoding))
    return with_row_numbers(lines, SOURCE_ORDER, "line_no").select("line_no", "line")


def parse_and_materialize(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse lines and materialize the result for reuse. Only malformed rows keep their raw text."""
    parsed = line_format.parse(lines)
    return materialize(
        parsed.withColumn("line", when(col("status") != OK, col("line")))
    )


def merge_with_quarantine(rejected_df: DataFrame, output: str) -> DataFrame:
    """Union rejected rows with any existing quarantine table at ``output`` and deduplicate."""
    existing_df = read_table(rejected_df.sparkSession, output, QUARANTINE)
    return (
        rejected_df if existing_df is None else rejected_df.unionByName(existing_df)
    ).distinct()


def read_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load pipe-delimited user lines into the typed table ``accepted``.

    Malformed lines go to the ``quarantine`` table with their raw text and rejection reason,
    so a bad line never fails the load. A rerun replaces both tables atomically. Returns
    every line with its status.
    """
    return _load(spark, data_dir, "user_lines", delimited.USERS, output)


def read_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load pipe-delimited catalogue lines and their genre flags into the ``accepted`` table.

    Malformed lines go to the ``quarantine`` table. A rerun replaces both tables atomically.
    Returns every line with its status.
    """
    return _load(spark, data_dir, "movie_lines", delimited.MOVIES, output)


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load tab-delimited rating lines into the typed table ``accepted``.

    Malformed lines go to the ``quarantine`` table. A rerun replaces both tables atomically.
    Returns every line with its status.
    """
    return _load(spark, data_dir, "rating_lines", delimited.RATINGS, output)


def read_labeled_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the category, features and label of quoted page records into the ``accepted`` table.

    Malformed and unlabelled lines go to the ``quarantine`` table. A rerun replaces both
    tables atomically. Returns every line with its status.
    """
    loaded = _load(
        spark, data_dir, "page_lines", delimited.labeled_page_format(), output
    )
    return loaded.select("line_no", "status", "category", "features", "label")


def _load(
    spark: SparkSession,
    data_dir: str,
    name: str,
    line_format: LineFormat,
    output: str | None,
) -> DataFrame:
    parsed = parse_and_materialize(delivery(spark, data_dir, name), line_format)
    tables = {
        ACCEPTED: accepted(parsed),
        QUARANTINE: get_rejected_rows(parsed, line_format),
    }
    published = publish_tables(spark, output_folder(spark, output, name), tables)
    accepted_df = published[ACCEPTED].select(
        "line_no", lit(OK).alias("status"), *line_format.names
    )
    return union_all([accepted_df, published[QUARANTINE].drop("line")])


def import_data_set(
    spark: SparkSession,
    data_dir: str | None = None,
    output: str | None = None,
    ratings: str | None = None,
    users: str | None = None,
    movies: str | None = None,
    pages: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Validate all four delimited sources and publish them as a data folder for downstream jobs.

    Each source is read from its headerless text file if given, otherwise from its raw table in
    ``data_dir``. The page feature count is inferred from the most common field count. Only ratings
    from 1 to 5 and labelled pages are accepted. Users and movies are deduplicated by ID, keeping
    the last line. Rejected lines go to a quarantine table per source. Returns each source's
    expected field count and its accepted and rejected line counts.
    """
    files = {"ratings": ratings, "users": users, "movies": movies, "pages": pages}
    if data_dir is None and not all(files.values()):
        raise ValueError("give a data folder or all four text files")

    def import_source(folder: str, source: str) -> DataFrame:
        if files[source]:
            lines = read_numbered_lines(spark, files[source], encoding)
        else:
            lines = delivery(spark, data_dir, _SOURCES[source].delivery)
        line_format, n_fields = _strict_format(source, lines)
        parsed = parse_and_materialize(lines, line_format)
        status = col("status")
        _write_source(parsed, line_format, _SOURCES[source], folder)
        return parsed.agg(
            lit(source).alias("source"),
            lit(n_fields).cast("int").alias("n_fields"),
            count_if(status == OK).alias("n_accepted"),
            count_if(status == BAD_FIELD_COUNT).alias("n_bad_width"),
            count_if(~status.isin(OK, BAD_FIELD_COUNT)).alias("n_bad_value"),
        )

    with publishing(spark, output_folder(spark, output, "data")) as folder:
        import_tasks = (partial(import_source, folder, source) for source in _SOURCES)
        return union_all(run_concurrently(spark, *import_tasks))


def _strict_format(source: str, lines: DataFrame) -> tuple[LineFormat, int | None]:
    """Return a source's strict line format and field count (None if it cannot be inferred)."""
    fixed_formats = {
        "ratings": delimited.RATINGS,
        "users": delimited.USERS,
        "movies": delimited.MOVIES,
    }
    if source in fixed_formats:
        return fixed_formats[source], fixed_formats[source].n_fields
    n_features = delimited.infer_page_feature_count(lines)
    line_format = delimited.labeled_page_text_format(n_features or N_PAGE_FEATURES)
    return line_format, n_features and line_format.n_fields


def import_text_files(
    spark: SparkSession,
    output: str,
    ratings: str | None = None,
    users: str | None = None,
    movies: str | None = None,
    pages: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Import any of the delimited text files into a data folder, without cleaning their values.

    Unlike `import_data_set`, this keeps out-of-range ratings and unlabelled pages, as the splits
    and rating data quality checks need them. Lines are numbered in file order, and the page
    feature count is inferred from the most common field count. Users and movies are deduplicated
    by ID, keeping the last line. Malformed lines go to a quarantine table per source. Returns the
    output folder and the row counts for each table.
    """
    files = {"ratings": ratings, "users": users, "movies": movies, "pages": pages}
    if not any(files.values()):
        raise ValueError("name at least one text file to import")
    n_features = pages and delimited.infer_page_feature_count(
        delimited.read_lines(spark, pages)
    )
    formats = {
        "ratings": delimited.RATING_LOG,
        "users": delimited.USERS,
        "movies": delimited.MOVIES,
        "pages": delimited.raw_page_format(n_features or N_PAGE_FEATURES),
    }
    reports = []
    with publishing(spark, output) as folder:
        for source in filter(files.get, files):
            parsed = parse_and_materialize(
                read_numbered_lines(spark, files[source], encoding), formats[source]
            )
            accepted_df, rejected_df = _write_source(
                parsed, formats[source], _SOURCES[source], folder
            )
            reports.append(
                accepted_df.agg(
                    lit(folder).alias("data_dir"),
                    lit(_SOURCES[source].table).alias("table"),
                    count("*").alias("n_rows"),
                    lit(rejected_df.count()).cast("bigint").alias("n_rejected"),
                )
            )
    return union_all(reports)


def _write_source(
    parsed: DataFrame, line_format: LineFormat, source: _Source, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write a source's target and quarantine tables, and return DataFrames that read them back."""
    accepted_df = accepted(parsed)
    if source.key:
        accepted_df = latest(accepted_df, [source.key], ["line_no"]).drop("line_no")
    return (
        write_table(accepted_df, folder, source.table),
        write_table(
            get_rejected_rows(parsed, line_format),
            folder,
            f"{source.table}_{QUARANTINE}",
        ),
    )
