"""Pack tokenised documents into training sequences with balanced compute cost.

With attention masked per document, training on a piece of n tokens costs about ``n + n**2 / c``:
the linear term for the dense layers and the quadratic term for attention. A batch is as slow as
its most expensive sequence, so sequences should be balanced in cost as well as full.

Pieces are hash-partitioned into pools of bounded size. Each pool allocates the fewest sequences
that fit its tokens and assigns pieces, longest first, to the lowest-cost sequence with space.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from matinee.llm.packed import as_binary, compute_checksums, unpack

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double, ids binary"
)


def estimate_cost(length: int | np.ndarray, break_even: float) -> float | np.ndarray:
    """Estimate a piece's cost in tokens; attention and dense costs match at ``break_even``."""
    return length + length * length / break_even


def assign(
    lengths: Sequence[int], capacity: int, break_even: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Bin-pack pieces of at most ``capacity`` tokens into the minimum number of sequences.

    Yields (piece index, offset in piece, token count, sequence index, offset in sequence).
    A piece that fits in no sequence is split to fill the largest gap, and the remainder is
    requeued. Ties are broken by the lowest piece index and the lowest sequence index.
    """
    pieces = sorted(
        (-length, piece_idx, 0) for piece_idx, length in enumerate(lengths) if length
    )
    # Sequences stay in `pending` (most free space first) until a piece fits, then move to `ready`
    # (lowest cost first). They remain eligible there because piece lengths never increase.
    pending = [
        (-capacity, 0.0, index) for index in range(math.ceil(sum(lengths) / capacity))
    ]
    ready = []
    while pieces:
        neg_length, piece_idx, piece_offset = heapq.heappop(pieces)
        while pending and (pending[0][0] <= neg_length or not ready):
            neg_free_space, cost, seq_idx = heapq.heappop(pending)
            heapq.heappush(ready, (cost, seq_idx, -neg_free_space))
        cost, seq_idx, free_space = heapq.heappop(ready)
        n_placed = min(-neg_length, free_space)
        yield piece_idx, piece_offset, n_placed, seq_idx, capacity - free_space
        if n_placed < free_space:
            heapq.heappush(
                pending,
                (
                    n_placed - free_space,
                    cost + estimate_cost(n_placed, break_even),
                    seq_idx,
                ),
            )
        if n_placed < -neg_length:
            heapq.heappush(
                pieces, (neg_length + n_placed, piece_idx, piece_offset + n_placed)
            )


def estimate_max_tokens(documents: DataFrame) -> int:
    """Return an upper bound on the byte-level token count, including one end token per text."""
    text_bytes = coalesce(octet_length("text").cast("bigint"), lit(0))
    return documents.agg(F.sum(text_bytes + 1)).first()[0] or 0


def pack(
    tokens: DataFrame,
    n_tokens: int,
    capacity: int = 2_048,
    id_bytes: int = 4,
    break_even: float = 12_288.0,
    pool_tokens: int = 2**21,
) -> DataFrame:
    """Pack rows of ``doc_id`` and packed ``ids`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, ``cost`` and
    ``ids``. Every token belongs to exactly one piece, and the pieces of a sequence are
    contiguous. Sequence ids are unique but not consecutive.

    ``n_tokens`` is an upper bound, e.g. from `estimate_max_tokens`. It only sets the number of
    pools (one per ``pool_tokens``) and avoids an extra pass over the tokens. Each pool wastes
    less than one sequence. The result is independent of input partitioning. Rows without tokens
    produce no pieces; null document ids and duplicate rows are packed like any other.
    """
    n_pools = max(1, math.ceil(n_tokens / pool_tokens))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids", "total")]
        )
        ids, lengths = unpack(pool["ids"], id_bytes)
        placements = sorted(assign(lengths.tolist(), capacity, break_even))
        piece_idx, piece_offset, length, seq_idx, seq_offset = np.array(
            placements, np.int64
        ).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(piece_idx),
                "start": pool["start"].to_numpy()[piece_idx] + piece_offset,
                "length": length,
                "ids_crc32": compute_checksums(ids, length),
                "doc_tokens": pool["total"].take(piece_idx),
                "sequence_id": seq_idx * n_pools + pool["pool"][0].as_py(),
                "offset": seq_offset,
                "cost": estimate_cost(length, break_even),
                "ids": as_binary(ids, length),
            }
        )

    total, start = col("total"), col("start")
    piece_ids = col("ids").substr(
        (start * id_bytes + 1).cast("int"), lit(capacity * id_bytes)
    )
    return (
        tokens.select(col("doc_id").cast("bigint"), "ids")
        .withColumn("total", floor(octet_length("ids") / id_bytes))
        .filter(total > 0)
        .withColumn("start", explode(sequence(lit(0), total - 1, lit(capacity))))
        .withColumn("ids", piece_ids)
        .withColumn("pool", pmod(xxhash64("doc_id", "start", "ids"), lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECES_SCHEMA)
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack` output into one row per ``sequence_id``, with ``ids`` and piece lengths.

    Trainers need the lengths to build the attention mask.
    """

    def concat_ids(acc: Column, ids: Column) -> Column:
        return concat(acc, ids)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum("cost").alias("cost"),
        aggregate(sorted_pieces["ids"], lit(b""), concat_ids).alias("ids"),
    )
