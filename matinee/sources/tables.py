"""Schemas and loading for input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

N_GENRES = 19
N_PAGE_FEATURES = 22


def feature_names(n_features: int = N_PAGE_FEATURES) -> list[str]:
    """Return the page feature column names, in order."""
    return [f"f{i}" for i in range(n_features)]


def page_fields(n_features: int = N_PAGE_FEATURES) -> list[str]:
    """Return all field names of a page record, in order."""
    return ["url", "page_ref", "body", "category", *feature_names(n_features), "label"]


def _page_schema(n_features: int) -> str:
    return ", ".join(
        ["line_no bigint", *(f"{name} string" for name in page_fields(n_features))]
    )


_RAW_LINE_SCHEMA = "line_no bigint, delivered_at timestamp_ntz, line string"

SCHEMAS = {
    "ratings": "line_no bigint, user_id bigint, item_id bigint, rating int, ts bigint",
    "user_profiles": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "movies": (
        "item_id bigint, title string, release_date string, video_release_date string, "
        "url string, genre_flags array<int>"
    ),
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "item_id bigint, features array<float>",
    "labeled_pages": _page_schema(N_PAGE_FEATURES),
    "rating_lines": _RAW_LINE_SCHEMA,
    "user_lines": _RAW_LINE_SCHEMA,
    "movie_lines": _RAW_LINE_SCHEMA,
    "page_lines": _RAW_LINE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, inferring the page feature count from the files."""
    path = table_path(data_dir, table_name)
    schema = SCHEMAS[table_name]
    if table_name == "labeled_pages":
        columns = spark.read.parquet(path).columns
        schema = _page_schema(
            len(set(columns).intersection(feature_names(len(columns))))
        )
    return spark.read.schema(schema).parquet(path)
