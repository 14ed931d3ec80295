"""Write and read pre-shuffled shards of token ids for training.

Documents are sorted by id and concatenated into one token stream, which is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, and each range of
slots is stored as one headerless file of raw little-endian ids. A trainer can read the files
sequentially and still get a global shuffle of the corpus. To resume, it needs only the number
of sequences already read, because slot ``s`` maps to a known file and byte offset.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from matinee.functions.literals import nested_literal
from matinee.llm.packed import as_binary, unpack
from matinee.llm.permutation import Permutation
from matinee.llm.texts import run_indices
from matinee.operators.arrays import run_offsets, concat_ranges
from matinee.operators.stacking import union_all
from matinee.sources import folders
from matinee.sources.published import get_current_version, publishing, write_table
from matinee.sources.tables import table_path
from matinee.workspace import materialize, release_shuffles

_MANIFEST_SCHEMA = "shard bigint, file string, n_sequences bigint, sha256 string"
_SEQUENCES_SCHEMA = "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens bigint, ids binary"
_READ_BYTES = 2**23


class ShardLayout(NamedTuple):
    """On-disk layout of a stream of ``n_tokens``. The last sequence is padded with ``pad_id``."""

    key: str = "epoch-0"
    sequence_length: int = 2_048
    shard_sequences: int = 16_384
    id_bytes: int = 2
    pad_id: int = 0
    n_tokens: int = 0

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.n_sequences, self.key)


def _resolve_shard_path(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(quote(folder, safe=":/@"))
    return filesystem, f"{path}/shard-{shard:08d}.bin"


def _add_token_offsets(
    id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each document's token count and its token offset within the partition."""
    running_total = 0
    for batch in batches:
        offsets = running_total + run_offsets(unpack(batch["ids"], id_bytes)[1])
        with_counts = batch.append_column("n_tokens", pa.array(np.diff(offsets)))
        yield with_counts.append_column("before", pa.array(offsets[:-1]))
        running_total = offsets[-1]


def _build_token_stream(
    documents: DataFrame, ids: Column, id_bytes: int
) -> tuple[DataFrame, int]:
    """Return each document's token ids and stream ``position``, plus the total token count."""
    sorted_docs = documents.select(col("doc_id").cast("bigint"), "text")
    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = sorted_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encoded = materialize(
        sorted_docs.select("doc_id", ids.alias("ids"))
        .mapInArrow(
            partial(_add_token_offsets, id_bytes),
            "doc_id bigint, ids binary, n_tokens bigint, before bigint",
        )
        .withColumn("task", spark_partition_id())
    )
    release_shuffles(encoded)
    totals = dict(encoded.groupBy("task").agg(F.sum("n_tokens")).collect())
    offsets = run_offsets(
        [totals.get(partition, 0) for partition in range(max(totals, default=0) + 1)]
    )
    position = nested_literal(offsets.tolist(), "array<bigint>")[col("task")] + col(
        "before"
    )
    return encoded.select("doc_id", position.alias("position"), "n_tokens", "ids"), int(
        offsets[-1]
    )


def _split_at_sequence_boundaries(
    layout: ShardLayout, shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the segments that belong to ``shards``."""
    seq_len = layout.sequence_length
    for batch in batches:
        ids, counts = unpack(batch["ids"], layout.id_bytes)
        offsets = batch["position"].to_numpy()
        n_segments = np.where(
            counts > 0, (offsets + counts - 1) // seq_len - offsets // seq_len + 1, 0
        )
        doc_idx = run_indices(n_segments)
        seq_ids = concat_ranges(n_segments, offsets // seq_len)
        starts = np.maximum(offsets[doc_idx], seq_ids * seq_len)
        ends = np.minimum((offsets + counts)[doc_idx], (seq_ids + 1) * seq_len)
        slots = layout.order.apply(seq_ids)
        shard_ids = slots // layout.shard_sequences
        output_offsets = slots * seq_len + starts % seq_len
        packed_ids = as_binary(ids, ends - starts)
        segments = pa.record_batch(
            {"shard": shard_ids, "place": output_offsets, "ids": packed_ids}
        )
        yield segments.filter((shard_ids >= shards.start) & (shard_ids < shards.stop))


def _write_shard(
    layout: ShardLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble one shard from its segments, write the file and yield its manifest entry."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = first_batch["shard"][0].as_py()
    first_slot = shard * layout.shard_sequences
    n_sequences = min(layout.shard_sequences, layout.n_sequences - first_slot)
    buffer = np.full(
        n_sequences * layout.sequence_length, layout.pad_id, f"<u{layout.id_bytes}"
    )
    for batch in chain([first_batch], batches):
        ids, counts = unpack(batch["ids"], layout.id_bytes)
        offsets = batch["place"].to_numpy() - first_slot * layout.sequence_length
        for offset, (start, end) in zip(
            offsets.tolist(), pairwise(run_offsets(counts).tolist())
        ):
            buffer[offset : offset + end - start] = ids[start:end]

    # The write is idempotent: all task attempts produce the same bytes, so any can rename last.
    filesystem, path = _resolve_shard_path(folder, shard)
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(buffer.data)
    filesystem.move(temp_path, path)
    entry = {"shard": shard, "file": os.path.basename(path), "n_sequences": n_sequences}
    yield pa.RecordBatch.from_pylist(
        [entry | {"sha256": hashlib.sha256(buffer).hexdigest()}]
    )


def write_shards(
    documents: DataFrame,
    ids: Column,
    output: str,
    layout: ShardLayout = ShardLayout(),
    waves: int = 4,
) -> None:
    """Encode rows of ``doc_id`` and ``text`` and publish the shards as a new version of ``output``.

    ``ids`` is an expression over ``text`` that returns packed token ids of ``layout.id_bytes``
    bytes each. Three tables are written alongside the shards: ``layout``, ``manifest`` with each
    file's sequence count and SHA-256, and ``documents`` with each document's ``position`` and
    ``n_tokens`` in the stream.

    The files are deterministic given the rows and the layout. Null ``doc_id`` values sort first,
    ties are broken by a hash of the text, and duplicate rows are kept. Input with no tokens
    produces no shard files. Each task holds one shard in memory. Shards are written in ``waves``,
    each of which releases its shuffle data, so only one wave's tokens are duplicated on disk.
    """
    spark = documents.sparkSession
    stream, n_tokens = _build_token_stream(documents, ids, layout.id_bytes)
    layout = layout._replace(n_tokens=n_tokens)
    wave_bounds = sorted({layout.n_shards * wave // waves for wave in range(waves + 1)})
    with publishing(spark, output) as folder:
        write_table(spark.createDataFrame([layout]).coalesce(1), folder, "layout")
        write_table(stream.drop("ids"), folder, "documents")
        write_partition = partial(
            _write_shard, layout, folders.qualified_uri(spark, folder)
        )
        manifests = [spark.createDataFrame([], _MANIFEST_SCHEMA)]
        for start_shard, end_shard in pairwise(wave_bounds):
            split_docs = partial(
                _split_at_sequence_boundaries, layout, range(start_shard, end_shard)
            )
            wave_manifest = materialize(
                stream.select("position", "ids")
                .mapInArrow(split_docs, "shard bigint, place bigint, ids binary")
                .repartitionById(
                    end_shard - start_shard, (col("shard") - start_shard).cast("int")
                )
                .mapInArrow(write_partition, _MANIFEST_SCHEMA)
            )
            release_shuffles(wave_manifest)
            manifests.append(wave_manifest)
        write_table(union_all(manifests).repartition(1), folder, "manifest")


class ShardReader(NamedTuple):
    """Reads published shards, in Spark or in a trainer's own process."""

    folder: str
    layout: ShardLayout

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> ShardReader:
        """Open the current version that `write_shards` published at ``output``."""
        version = get_current_version(spark, output)
        if version is None:
            raise FileNotFoundError(f"no shards have been published at {output}")
        layout = spark.read.parquet(table_path(version.folder, "layout")).first()
        return cls(
            folders.qualified_uri(spark, version.folder), ShardLayout(**layout.asDict())
        )

    def read(
        self, first_slot: int = 0, end_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the sequences in ``[first_slot, end_slot)`` as 2D arrays, one row per sequence."""
        layout, slot = self.layout, first_slot
        end_slot = (
            layout.n_sequences
            if end_slot is None
            else min(end_slot, layout.n_sequences)
        )
        while slot < end_slot:
            shard, slot_in_shard = divmod(slot, layout.shard_sequences)
            shard_end = min(end_slot, (shard + 1) * layout.shard_sequences)
            filesystem, path = _resolve_shard_path(self.folder, shard)
            with filesystem.open_input_file(path) as file:
                file.seek(slot_in_shard * layout.stride)
                while slot < shard_end:
                    count = min(shard_end - slot, max(1, _READ_BYTES // layout.stride))
                    ids = np.frombuffer(
                        file.read(count * layout.stride), f"<u{layout.id_bytes}"
                    )
                    yield ids.reshape(count, layout.sequence_length)
                    slot += count

    def sequences(self, spark: SparkSession, first_slot: int = 0) -> DataFrame:
        """Read the shards into a DataFrame with one row per ``slot``, starting at ``first_slot``.

        The other columns are ``sequence_id`` (the index in the stream), ``shard``,
        ``byte_offset``, ``n_tokens`` (excluding padding) and packed ``ids`` (including padding).
        """
        shards = spark.range(
            first_slot // self.layout.shard_sequences, self.layout.n_shards
        )
        return shards.mapInArrow(
            partial(self._read_shards, first_slot), _SEQUENCES_SCHEMA
        )

    def _read_shards(
        self, first_slot: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        layout = self.layout
        seq_len = self.layout.sequence_length
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            slot = max(first_slot, shard * layout.shard_sequences)
            for ids in self.read(slot, (shard + 1) * layout.shard_sequences):
                slots = np.arange(slot, slot + len(ids))
                seq_ids = layout.order.invert(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_id": seq_ids,
                        "shard": np.full(len(ids), shard),
                        "byte_offset": slots % layout.shard_sequences * layout.stride,
                        "n_tokens": np.minimum(
                            seq_len, layout.n_tokens - seq_ids * seq_len
                        ),
                        "ids": as_binary(ids.ravel(), np.full(len(ids), seq_len)),
                    }
                )
                slot += len(ids)
