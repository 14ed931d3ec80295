"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matinee.llm.verdicts import text_digest
from matinee.operators.lookup import join_lookup
from matinee.sources import folders
from matinee.workspace import materialize

_BUCKET_FOLDER = re.compile(r"buckets-(\d+)")


class DigestIndex:
    """An index from the SHA-256 of each text seen so far to its retained document's ``keep_id``.

    The index is a directory of Parquet files, bucketed and sorted by digest, that later
    applications can reopen. Incoming digests are shuffled to match its buckets and merge-joined,
    so neither the index nor the text is ever shuffled. The index is append-only and supports
    only one writer at a time.

    A new index has ``n_buckets`` buckets, defaulting to the number of shuffle partitions. An
    existing index keeps its original bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        matches = filter(
            None, map(_BUCKET_FOLDER.fullmatch, folders.list_folder(spark, path))
        )
        requested_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.n_buckets = next((int(match[1]) for match in matches), requested_buckets)
        self.folder = f"{folders.qualified_uri(spark, path)}/buckets-{self.n_buckets}"
        self._spark = spark
        folders.make_folder(spark, self.folder)

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table, which bucketing requires."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def add(self, documents: DataFrame) -> DataFrame:
        """Flag duplicates in a batch of ``doc_id`` and ``text`` rows, and index its new digests.

        For each input row, returns its ``doc_id``, its text's ``digest`` and ``keep_id``, the
        ``group_size`` (number of rows in the batch with that text) and a ``kept`` flag.
        Texts are compared without normalisation, treating null as empty. An already indexed text
        keeps its ``keep_id``; a new text gets its largest id, or null if all its ids are null.
        Repeated rows are each counted and get the same result. The operation is idempotent:
        rerunning a batch, even after a partial failure, gives the same results and index entries.
        """
        digests = materialize(
            documents.select(col("doc_id").cast("bigint"), text_digest())
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
        )
        with self.as_table() as table:
            self.unseen(groups.drop("group_size"), table).write.insertInto(table)
            sizes = self._in_buckets(groups.drop("keep_id"))
            keep_ids = materialize(
                sizes.join(self._spark.table(table).hint("merge"), "digest")
            )
        is_retained = col("doc_id").eqNullSafe(col("keep_id"))
        return join_lookup(
            digests, keep_ids, "digest", "inner", keys_like=digests
        ).select("doc_id", "keep_id", "group_size", is_retained.alias("kept"), "digest")

    def unseen(self, entries: DataFrame, table: str) -> DataFrame:
        """Return entries whose ``digest`` is not in the index, using a sort-merge anti-join."""
        index = self._spark.table(table).hint("merge")
        return self._in_buckets(entries).join(index, "digest", "left_anti")

    def _in_buckets(self, entries: DataFrame) -> DataFrame:
        return entries.repartition(self.n_buckets, "digest")
