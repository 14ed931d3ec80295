"""Apply deduplication decisions to the source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from matinee.operators.lookup import join_lookup
from matinee.workspace import materialize


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, treating null as an empty string."""
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _dedup_key(digest: Column) -> Column:
    """Build a null-safe join key from the text digest and ``doc_id``."""
    doc_id = coalesce(col("doc_id").cast("bigint").cast("string"), lit(""))
    return concat(digest, doc_id.cast("binary")).alias("identity")


def filter_retained_documents(
    documents_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return the documents retained by deduplication, with all their columns.

    ``decisions_df`` has ``doc_id``, ``digest`` and ``kept`` for every row of ``documents_df``.
    Rows with the same id and text share a decision, and one is retained if any is marked kept.
    Only decisions that remove rows are joined, and these are usually few enough to broadcast.
    """
    removals_df = materialize(
        decisions_df.groupBy(_dedup_key(col("digest")))
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .filter(~col("kept") | (col("n_rows") > 1))
        .drop("n_rows")
    )
    keys_df = decisions_df.select(_dedup_key(col("digest")))
    keyed_df = documents_df.select(_dedup_key(text_digest()), struct("*").alias("row"))
    unmatched_df = join_lookup(
        keyed_df, removals_df, "identity", keys_like=keys_df
    ).filter(col("kept").isNull())
    duplicate_keys_df = removals_df.filter("kept")
    if duplicate_keys_df.isEmpty():
        return unmatched_df.select("row.*")
    deduplicated_df = (
        join_lookup(keyed_df, duplicate_keys_df, "identity", "inner", keys_like=keys_df)
        .groupBy("identity")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return (
        unmatched_df.select("row").union(deduplicated_df.select("row")).select("row.*")
    )
