"""A merge-on-read table for streaming upserts."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from matinee.sources import folders
from matinee.sources.published import publishing, versions
from matinee.workspace import materialize

BATCHES_PER_SNAPSHOT = 20

_N_BUCKETS = 64
_SNAPSHOT_FILE = "_SNAPSHOT"


class _Manifest(NamedTuple):
    """The directories of a table's buckets and uncompacted batches, relative to the table path."""

    last_batch: int
    buckets: dict[str, str]
    batches: list[str]


@dataclass
class KeyedTable:
    """A table with one row per ``key``, stored as hash buckets plus per-batch deltas.

    ``merge`` reduces rows from any number of batches to one per key. Each batch writes only its
    delta. After ``BATCHES_PER_SNAPSHOT`` deltas, the next batch compacts them into the affected
    buckets and records every bucket's path in a snapshot file. This bounds the number of
    directories scanned on read, however long the stream has run. Each batch is committed under
    its batch ID, which makes replays idempotent.
    """

    path: str
    schema: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    # Cached manifest. A table has a single writer, so it only needs to list directories at startup.
    _written: _Manifest | None = field(default=None, init=False, repr=False)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes, skipping batches that are already committed."""
        spark = changes.sparkSession
        manifest, self._written = self._written or self._contents(spark), None
        if manifest.last_batch >= batch_id:
            # Upstream stateful operators only commit their state once their output is consumed.
            changes.write.format("noop").mode("append").save()
            return
        with publishing(spark, self.path, batch_id) as folder:
            if len(manifest.batches) < BATCHES_PER_SNAPSHOT:
                changes.write.parquet(folder)
                buckets, batches = manifest.buckets, [
                    *manifest.batches,
                    posixpath.basename(folder),
                ]
            else:
                buckets, batches = self._compact(manifest, changes, folder), []
        self._written = _Manifest(batch_id, buckets, batches)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        manifest = self._contents(spark)
        return self.merge(
            self._scan(spark, [*manifest.buckets.values(), *manifest.batches])
        )

    def _compact(
        self, manifest: _Manifest, changes: DataFrame, folder: str
    ) -> dict[str, str]:
        """Rewrite the buckets affected by pending changes and return the paths of all buckets."""
        spark = changes.sparkSession
        bucket = pmod(xxhash64(*self.key), lit(_N_BUCKETS))
        pending_df = materialize(
            self._scan(spark, manifest.batches).unionByName(changes)
        )
        affected = {
            f"bucket={idx}" for (idx,) in pending_df.select(bucket).distinct().collect()
        }
        base_df = self._scan(
            spark, map(manifest.buckets.get, affected & manifest.buckets.keys())
        )
        merged_df = self.merge(base_df.unionByName(pending_df)).withColumn(
            "bucket", bucket
        )
        merged_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            folder
        )
        version = posixpath.basename(folder)
        buckets = manifest.buckets | {name: f"{version}/{name}" for name in affected}
        folders.write_text(
            spark, f"{folder}/{_SNAPSHOT_FILE}", json.dumps(buckets, indent=1)
        )
        return buckets

    def _contents(self, spark: SparkSession) -> _Manifest:
        last_batch, buckets, batches = -1, {}, []
        for version in versions(spark, self.path):
            last_batch = max(last_batch, version.number)
            if folders.is_file(
                spark, snapshot_path := f"{version.folder}/{_SNAPSHOT_FILE}"
            ):
                buckets = json.loads(folders.read_bytes(spark, snapshot_path))
                break
            batches.append(posixpath.basename(version.folder))
        return _Manifest(last_batch, buckets, batches)

    def _scan(self, spark: SparkSession, parts: Iterable[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )
