"""Lists of unsigned integers packed into little-endian binary values.

Token ids use this encoding, with ``id_bytes`` (2 or 4) bytes per id, because Spark copies a
binary value in one operation but copies an array element by element and at twice the size.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from matinee.operators.arrays import run_offsets


def get_id_width(vocab_size: int) -> int:
    """Return the smallest supported byte width that fits every id in the vocabulary."""
    return 2 if vocab_size <= 2**16 else 4


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive runs of ``lengths`` and pack each as a binary value."""
    offsets = pa.array(run_offsets(lengths) * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def unpack(
    column: pa.Array | pa.ChunkedArray, id_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat integer array and per-row lengths (0 for nulls)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return raw.view(f"<u{id_bytes}"), np.diff(offsets) // id_bytes


def as_array(ids: Column | str, id_bytes: int = 4) -> Column:
    """Convert packed ids to an array column. Nulls become empty arrays."""

    def convert(column: pa.Array) -> pa.Array:
        values, lengths = unpack(column, id_bytes)
        return pa.ListArray.from_arrays(
            run_offsets(lengths).astype(np.int32), values.astype(np.int64)
        )

    return arrow_udf(convert, "array<bigint>")(ids)


def compute_checksums(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each run of ids as uint32, so it is independent of the packed width."""
    values_u32 = values.astype("<u4")
    ranges = pairwise(run_offsets(lengths).tolist())
    return pa.array(
        [zlib.crc32(values_u32[start:end]) for start, end in ranges], pa.int64()
    )
