"""Block matrix multiplication of two vector tables, using tiles of bounded size.

Ranking a catalogue for every user is a product of two tall matrices. Both are
hash-partitioned into blocks. Each pair of blocks forms a tile, which one task
multiplies with BLAS, emitting only a few rows per query. Nothing is broadcast
and the cross join is never materialized as rows.

To prune pairs, both sides are first assigned to cells, and only blocks in the same
cell are multiplied.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matinee.functions.literals import nested_literal
from matinee.limits import TILE_VECTORS
from matinee.operators.arrays import run_offsets, group_batches_by_key
from matinee.workspace import run_concurrently, task_count

MAX_TASKS = 200_000

_MIN_QUERY_BLOCK_SIZE = 512
_PAIRS_PER_BATCH = 4_096

# Per-panel limits on query blocks held in memory and item blocks streamed through.
_RESIDENT_BLOCKS = 8
_STREAMED_BLOCKS = 16

# Each shuffled row packs many query-item pairs into two parallel lists.
BUNDLES_SCHEMA = pa.schema(
    {"query_ids": pa.list_(pa.int64()), "item_ids": pa.list_(pa.int64())}
)

# A panel's rows grouped by the ``turn`` column, as (turn, blocks) pairs.
BlockGroups = Iterator[tuple[int, Iterator[pa.Table]]]


class Tiling:
    """Tile layout for cells whose sizes are given as (query count, item count) pairs."""

    def __init__(self, spark: SparkSession, cells: Sequence[tuple[float, float]]):
        self._block = block_size = TILE_VECTORS.of(spark)
        widths = [max(1, math.ceil(n_items / block_size)) for _, n_items in cells]
        total_queries = max(1.0, sum(n_queries for n_queries, _ in cells))
        min_block_size = _MIN_QUERY_BLOCK_SIZE * min(max(widths), 32)
        n_rows = task_count(spark, total_queries, min_block_size, block_size)
        heights = [
            max(1, math.ceil(n_rows * n_queries / total_queries - 0.1))
            for n_queries, _ in cells
        ]
        n_tiles = self._number_tiles(heights, widths)
        self.splits_items = max(widths) > 1
        # Large tiles get a task each, while small tiles share tasks.
        n_shuffled = sum(
            n_queries * w + n_items * h
            for (n_queries, n_items), h, w in zip(cells, heights, widths)
        )
        target_tasks = max(
            n_rows * max(widths),
            task_count(spark, n_shuffled, block_size, 4 * block_size),
        )
        self._tasks = min(n_tiles, target_tasks, MAX_TASKS)

    def _number_tiles(self, heights: Sequence[int], widths: Sequence[int]) -> int:
        """Assign consecutive tile ids to each cell's grid and return the total tile count."""
        *offsets, n_tiles = accumulate(
            (h * w for h, w in zip(heights, widths)), initial=0
        )
        self._first, self._height, self._width = (
            (
                nested_literal(values, "array<int>")[col("cell")]
                if len(values) > 1
                else lit(values[0])
            )
            for values in (offsets, heights, widths)
        )
        return n_tiles

    def _tile(self, row: Column, column: Column) -> Column:
        return (self._first + row * self._width + column).cast("int")

    def _row(self, *key_columns: str) -> Column:
        return pmod(xxhash64(*key_columns), self._height)

    def _column(self, key_column: str) -> Column:
        return pmod(xxhash64(key_column), self._width)

    def spread_queries(self, queries: DataFrame, *key_columns: str) -> DataFrame:
        """Replicate each query to every tile in its grid row, once per item block."""
        row = self._row(*key_columns)
        tiles = sequence(self._tile(row, lit(0)), self._tile(row, self._width - 1))
        return queries.withColumn("tile", explode(tiles)).drop("cell")

    def spread_items(self, items: DataFrame, key_column: str) -> DataFrame:
        """Replicate each item to every tile in its grid column, once per query block."""
        column = self._column(key_column)
        first_tile = self._tile(lit(0), column)
        last_tile = self._tile(self._height - 1, column)
        tiles = sequence(first_tile, last_tile, self._width)
        return items.withColumn("tile", explode(tiles)).drop("cell")

    def place_pairs(self, pairs: DataFrame, query_key: str, item_key: str) -> DataFrame:
        """Assign each query-item pair to the tile containing both, packed as `BUNDLES_SCHEMA`.

        Pairs far outnumber vectors, so one row per pair would dominate each task's sort.
        """
        block_size = self._block
        tiled_pairs = pairs.select(
            self._tile(self._row(query_key), self._column(item_key)).alias("tile"),
            col(query_key).cast("bigint").alias("query"),
            col(item_key).cast("bigint").alias("item"),
        )
        return tiled_pairs.mapInArrow(
            lambda batches: map(_bundle_pairs, _rebatch(batches, block_size)),
            "tile int, query_ids array<bigint>, item_ids array<bigint>",
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by tile id, distributing tiles evenly across tasks."""
        return df.repartitionById(self._tasks, "tile")


class Panels(Tiling):
    """Tiling for a single large cell that shuffles by panel, a group of many tiles.

    Each vector is replicated per panel instead of per tile. There is one panel per core,
    regardless of the number of vectors, until the panels reach their block limits.
    """

    def __init__(self, spark: SparkSession, n_queries: float, n_items: float):
        self._block = block_size = TILE_VECTORS.of(spark)
        n_cores = spark.sparkContext.defaultParallelism
        n_rows = max(1, math.ceil(n_queries / (_RESIDENT_BLOCKS * block_size)))
        n_columns = max(1, math.ceil(n_items / (_STREAMED_BLOCKS * block_size)))
        min_panels = n_rows * n_columns
        max_useful_panels = math.ceil(
            n_queries * n_items / (block_size * min(block_size, _MIN_QUERY_BLOCK_SIZE))
        )
        n_panels = min(
            n_cores * math.ceil(min_panels / n_cores),
            max(min_panels, max_useful_panels),
        )
        grids = (
            (n_panels // width, width)
            for width in range(n_columns, n_panels // n_rows + 1)
        )
        height, width = min(
            grids, key=lambda grid: n_queries / grid[0] + n_items / grid[1]
        )
        self._tasks = min(self._number_tiles([height], [width]), MAX_TASKS)
        self.splits_items = width > 1

    def on_panels(
        self,
        df: DataFrame,
        func: Callable[[BlockGroups], Iterable[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Shuffle replicated rows by panel and apply ``func`` to each, in ascending ``turn`` order.

        Rows are streamed one block at a time, so a task holds only what ``func`` retains.
        Null arrays are replaced with empty arrays.
        """
        block_size = self._block

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, panel in group_batches_by_key(batches, lambda batch: batch["tile"]):
                turn_groups = group_batches_by_key(panel, lambda batch: batch["turn"])
                for result in func(
                    (turn, _rebatch(group, block_size)) for turn, group in turn_groups
                ):
                    yield from result.to_batches()

        sorted_df = self.gather(df).sortWithinPartitions("tile", "turn")
        return fill_null_lists(sorted_df).mapInArrow(process_partition, schema)


def fill_null_lists(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty arrays.

    Spark takes quadratic time to convert consecutive null arrays to Arrow.
    """
    filled_columns = {
        name: coalesce(name, array().cast(dtype))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    return df.withColumns(filled_columns)


def _bundle_pairs(pairs: pa.Table) -> pa.RecordBatch:
    """Pack pairs into one row per tile, sorted by item for better compression."""
    pairs = pairs.combine_chunks().sort_by(
        [("tile", "ascending"), ("item", "ascending")]
    )
    tiles, counts = np.unique(pairs["tile"].to_numpy(), return_counts=True)
    offsets = run_offsets(counts).astype(np.int32)
    id_arrays = (pairs[name].combine_chunks() for name in ("query", "item"))
    id_lists = (pa.ListArray.from_arrays(offsets, ids) for ids in id_arrays)
    return pa.record_batch([tiles, *id_lists], ["tile", *BUNDLES_SCHEMA.names])


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows; the last may have fewer."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        remainder_start = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size)
            for start in range(0, remainder_start, batch_size)
        )
        buffered = (
            table.slice(remainder_start).to_batches()
            if remainder_start < len(table)
            else []
        )
    if buffered:
        yield pa.Table.from_batches(buffered)


def cell_sizes(queries: DataFrame, items: DataFrame) -> list[tuple[int, int]]:
    """Return (query count, item count) for each ``cell``, starting at cell 0."""
    count_actions = (df.groupBy("cell").count().collect for df in (queries, items))
    query_counts, item_counts = map(
        dict, run_concurrently(queries.sparkSession, *count_actions)
    )
    n_cells = max([0, *query_counts, *item_counts]) + 1
    return [
        (query_counts.get(cell, 0), item_counts.get(cell, 0)) for cell in range(n_cells)
    ]


def apply_to_tiles(
    queries: DataFrame,
    items: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the repartitioned queries and items by tile and apply ``func`` to each group."""
    return (
        queries.groupBy("tile")
        .cogroup(items.groupBy("tile"))
        .applyInArrow(func, schema)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def first_occurrence_indices(matrix: np.ndarray) -> np.ndarray:
    """Return the index of each row's first occurrence in the matrix."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    # Searching with a sorter avoids copying rows; `np.unique` would copy them all three times.
    order = np.argsort(row_bytes, kind="stable")
    return order[np.searchsorted(row_bytes, row_bytes, sorter=order)]


def pair_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot products of the given row pairs, summing from left to right.

    BLAS may give identical vectors scores that differ in the last bit. These scores
    depend only on the two vectors and match `functions.vectors.dot` exactly.
    """
    scores = np.empty(len(left_indices))
    for start in range(0, len(left_indices), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        scores[chunk] = np.cumsum(
            left[left_indices[chunk]] * right[right_indices[chunk]], axis=1
        )[:, -1]
    return scores + 0.0


def position_in_group(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position among equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
