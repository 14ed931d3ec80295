"""Skew-resistant row numbers, running totals and top-N rows.

A plain window sorts each group in a single task, and an unpartitioned window does
so for the whole table. This module uses sampled keys to range-partition rows into
slices of roughly equal size, so a large group spans many slices. Each slice computes
its totals independently, then offsets its first group by that group's total from earlier
slices. The boundaries are literals in the query plan, so a retried task sees the same rows.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from matinee.functions.literals import nested_literal
from matinee.limits import SLICE_ROWS
from matinee.workspace import task_count

MAX_SLICES = 25_000
SAMPLES_PER_SLICE = 40

_MIN_SAMPLES = 2_000
_MIN_SLICE_ROWS = 20_000
_SLICE_COLUMN = "_slice"


class _Slices:
    """Range partitioning on a unique key; slice ``s`` has inclusive upper bound ``cuts[s]``."""

    def __init__(self, rows: DataFrame, key: Sequence[str], at_least: int = 1):
        spark = rows.sparkSession
        self._keys = rows.select(*key)
        self.n_rows = rows.count()
        n_tasks = task_count(spark, self.n_rows, _MIN_SLICE_ROWS, SLICE_ROWS.of(spark))
        self.cuts = self._sample_cuts(min(max(n_tasks, at_least), MAX_SLICES))
        self.count = len(self.cuts) + 1

    def _sample_cuts(self, n_slices: int) -> list[dict]:
        fraction = min(
            1.0, max(n_slices * SAMPLES_PER_SLICE, _MIN_SAMPLES) / max(self.n_rows, 1)
        )
        sorted_keys = to_json(sort_array(collect_set(struct(*self._keys.columns))))
        sample = json.loads(
            self._keys.sample(fraction, seed=0).select(sorted_keys).first()[0]
        )
        indices = (
            {len(sample) * i // n_slices for i in range(1, n_slices)} if sample else ()
        )
        return [sample[index] for index in sorted(indices)]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a column with each row's slice id."""
        node = col(_SLICE_COLUMN)
        key = struct(*self._keys.columns)
        rows = rows.withColumn(_SLICE_COLUMN, lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            # Each binary search step needs only the boundaries at its own level.
            boundaries = self.cuts[2**level - 1 :: 2 ** (level + 1)]
            pivot = get(nested_literal(boundaries, ArrayType(self._keys.schema)), node)
            rows = rows.withColumn(
                _SLICE_COLUMN, 2 * node + when(pivot < key, 1).otherwise(0)
            )
        return rows

    def totals(self, sliced: DataFrame, amounts: Sequence[Column]) -> list[list[int]]:
        """Return the sum of each amount per slice."""
        sums = array(*(coalesce(F.sum(amount), lit(0)) for amount in amounts))
        sums_by_slice = dict(sliced.groupBy(_SLICE_COLUMN).agg(sums).collect())
        return [
            sums_by_slice.get(slice_id, [0] * len(amounts))
            for slice_id in range(self.count)
        ]


def sort_rows(
    rows: DataFrame, order_by: Sequence[str], keys_like: DataFrame
) -> DataFrame:
    """Sort rows by a unique key, choosing the partition count from the row count.

    ``orderBy`` would recompute ``rows`` just to sample them. This instead samples
    ``keys_like``, a cheap-to-scan DataFrame with the same keys.
    """
    slices = _Slices(keys_like, order_by)
    partitioned = slices.assign(rows).repartitionById(slices.count, _SLICE_COLUMN)
    return partitioned.drop(_SLICE_COLUMN).sortWithinPartitions(*order_by)


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total of each named integer amount, including the current row.

    The order is ascending with nulls first, and ``order_by`` must be unique
    within a group. ``rows`` is scanned several times, mostly for its key columns only,
    so materialize it first if it is expensive to compute. It is shuffled once.
    """
    slices = _Slices(rows, [*partition_by, *order_by])
    sliced = slices.assign(rows)
    slice_id = col(_SLICE_COLUMN)
    boundary_groups = [
        {name: boundary.get(name) for name in partition_by} for boundary in slices.cuts
    ]

    def in_boundary_group(boundary_index: Column) -> Column:
        if not partition_by:
            return lit(True)
        groups_literal = nested_literal(
            boundary_groups, ArrayType(rows.select(*partition_by).schema)
        )
        return get(groups_literal, boundary_index).eqNullSafe(struct(*partition_by))

    last_group_totals = slices.totals(
        sliced,
        [when(in_boundary_group(slice_id), amount) for amount in amounts.values()],
    )
    offsets = [[0] * len(amounts)]
    for i, group in enumerate(boundary_groups):
        same_group = i > 0 and group == boundary_groups[i - 1]
        offsets.append(
            [
                total + same_group * previous
                for total, previous in zip(last_group_totals[i], offsets[-1])
            ]
        )

    running_window = (
        Window.partitionBy(*partition_by, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = when(
        in_boundary_group(slice_id - 1),
        nested_literal(offsets, "array<array<bigint>>")[slice_id],
    )
    totals = {
        name: F.sum(amount).over(running_window) + coalesce(offset[index], lit(0))
        for index, (name, amount) in enumerate(amounts.items())
    }
    return (
        sliced.repartitionById(slices.count, slice_id)
        .withColumns(totals)
        .drop(_SLICE_COLUMN)
    )


def with_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group; see `with_running_totals`."""
    return with_running_totals(rows, order_by, {name: lit(1)}, partition_by)


def find_block_boundaries(rows: DataFrame, key: str, n_blocks: int) -> list[int]:
    """Return the last key of each non-empty block except the final one.

    Blocks are consecutive ranges of a unique integer key. Their sizes differ by at most
    one row, with larger blocks first. Only slices containing a block boundary are sorted.
    """
    slices = _Slices(rows, [key], at_least=12 * n_blocks)
    block_size, remainder = divmod(slices.n_rows, n_blocks)
    block_ends = [
        block * block_size + min(block, remainder)
        for block in range(1, min(n_blocks, slices.n_rows))
    ]
    if not block_ends:
        return []
    sliced = slices.assign(rows.select(key))
    offsets = [0, *accumulate(count for (count,) in slices.totals(sliced, [lit(1)]))]
    lower_bounds = [-(2**63), *(boundary[key] + 1 for boundary in slices.cuts)]
    upper_bounds = [*(boundary[key] for boundary in slices.cuts), 2**63 - 1]
    target_slices = {bisect_left(offsets, end) - 1 for end in block_ends}
    in_target_slice = reduce(
        or_, (col(key).between(lower_bounds[i], upper_bounds[i]) for i in target_slices)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(_SLICE_COLUMN).orderBy(key)
    )
    global_row_number = (
        local_row_number + nested_literal(offsets, "array<bigint>")[col(_SLICE_COLUMN)]
    )
    numbered = sliced.filter(in_target_slice).withColumn("_place", global_row_number)
    return sorted(
        row[key] for row in numbered.filter(col("_place").isin(block_ends)).collect()
    )


def first_rows(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Each group is limited to ``n`` rows per input partition before the final shuffle.
    Spark does this automatically for ``n`` up to its window group limit threshold.
    """

    def limit_per_group(candidates: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).filter(col(name) <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn(_SLICE_COLUMN, spark_partition_id())
        rows = limit_per_group(with_partition_id, _SLICE_COLUMN, *partition_by).drop(
            _SLICE_COLUMN
        )
    return limit_per_group(rows, *partition_by)


def get_top_rows(rows: DataFrame, score: Column, tie_breaker: str, n: int) -> DataFrame:
    """Return the ``n`` highest-scoring rows, with a 1-based ``position``."""
    top_rows = rows.orderBy(score.desc(), tie_breaker).limit(n)
    entry = struct(-score, tie_breaker, struct(*rows.columns).alias("row"))
    return (
        top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row"))
        .select((col("pos") + 1).alias("position"), "col.*")
    )
