"""Skew-aware joins between a large fact table and a smaller lookup table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from matinee.limits import TILE_BYTES, get_broadcast_limit
from matinee.workspace import materialize, task_count

_SAMPLES_PER_PARTITION = 200
_FEWEST_FACTS_PER_TILE = 50_000
_MOST_FACTS_PER_TILE = 20_000_000


class Lookup(NamedTuple):
    """A stored lookup table, its join keys, and the join strategy selected by `choose_join`."""

    table: DataFrame
    keys: list[str]
    join: Callable[..., DataFrame]


def _field_bytes(field: StructField) -> str:
    """Return a SQL expression that estimates the field's size in bytes per row."""
    name = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    if not isinstance(data_type, ArrayType):
        return "8"
    element_type = data_type.elementType
    if isinstance(element_type, StringType):
        return f"24 + coalesce(16 * array_size({name}) + octet_length(array_join({name}, '')), 0)"
    if isinstance(element_type, StructType):
        element_bytes = 16 + 8 * len(element_type.fields)
    else:
        element_bytes = 4 if isinstance(element_type, FloatType) else 8
    return f"24 + coalesce({element_bytes} * array_size({name}), 0)"


def _measure_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the table's row count and estimated uncompressed size in bytes."""
    row_bytes = " + ".join(["16L", *map(_field_bytes, table.schema.fields)])
    return tuple(table.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)").first())


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its uncompressed size is within the broadcast limit."""
    _, size_bytes = _measure_table_size(table)
    return size_bytes <= get_broadcast_limit(table.sparkSession)


def join_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``table`` to ``facts``, avoiding task skew from hot keys.

    Uses a broadcast join if ``table`` is small enough and `salted_join` otherwise.
    ``table`` is scanned twice, so it should be stored or materialized.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return choose_join(table)(facts, table, keys, how, keys_like)


def join_two_lookups(
    facts: DataFrame, first: Lookup, second: Lookup, how: str, keys_like: DataFrame
) -> DataFrame:
    """Join two wide lookup tables to ``facts``, each on its own keys; see `join_lookup`.

    Consecutive shuffle joins would shuffle a row of the first table with every fact row. If
    neither table can be broadcast, a tiled join is used instead, unless it shuffles more data.
    """
    lookups = [first, second]
    if all(lookup.join is salted_join for lookup in lookups):
        if grid := _plan_join_grid(first.table, second.table, keys_like.count()):
            return _tiled_join(facts, first, second, grid, how, keys_like)
    # Run broadcast joins last to keep their columns out of the other join's shuffle.
    for table, keys, join in sorted(
        lookups, key=lambda lookup: lookup.join is not salted_join
    ):
        facts = join(facts, table, keys, how, keys_like)
    return facts


def choose_join(table: DataFrame) -> Callable[..., DataFrame]:
    """Return the join strategy `join_lookup` would use, for reuse on tables of the same size."""
    return _broadcast_join if fits_broadcast(table) else salted_join


def _broadcast_join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    keys_like: DataFrame | None,
) -> DataFrame:
    return facts.join(broadcast(table), keys, how)


def anti_join_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``facts`` that have no match in ``keys``.

    ``facts`` should be stored, and ``keys`` should be distinct and materialized.
    """
    joined = join_lookup(
        facts, keys.withColumn("_found", lit(True)), keys.columns, keys_like=facts
    )
    return joined.filter(col("_found").isNull()).select(*facts.columns)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread each across several partitions.

    Hot keys are detected by sampling ``keys_like``, a cheap-to-scan DataFrame with the
    same keys as ``facts``. If it is omitted, ``facts`` is materialized and sampled.
    """
    if keys_like is None:
        facts = keys_like = materialize(facts)
    salted, replicated = _add_salt(facts, table, keys, keys_like, "_salt")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _plan_join_grid(
    first: DataFrame, second: DataFrame, n_facts: int
) -> tuple[int, int] | None:
    """Return the number of blocks to split each table into for a tiled join.

    Returns None unless replicating the blocks is cheaper than shuffling a row of ``first``
    with every fact row.
    """
    spark = first.sparkSession
    (n_first, first_bytes), (_, second_bytes) = _measure_table_size(
        first
    ), _measure_table_size(second)
    height, width = (
        math.ceil(size / TILE_BYTES.of(spark)) for size in (first_bytes, second_bytes)
    )
    n_tasks = task_count(spark, n_facts, _FEWEST_FACTS_PER_TILE, _MOST_FACTS_PER_TILE)
    while height * width < n_tasks:
        if first_bytes / height > second_bytes / width:
            height += 1
        else:
            width += 1
    replicated_bytes = first_bytes * (width - 1) + second_bytes * (height - 1)
    return (
        (height, width) if replicated_bytes < n_facts * first_bytes / n_first else None
    )


def _tiled_join(
    facts: DataFrame,
    first: Lookup,
    second: Lookup,
    grid: tuple[int, int],
    how: str,
    keys_like: DataFrame,
) -> DataFrame:
    """Join both lookups, shuffling ``facts`` only once, before any lookup columns are added.

    Each table is hash-partitioned into blocks, and each pair of blocks (a tile) is one task.
    The task holds both blocks in memory and streams its fact rows without sorting them.
    """
    height, width = grid
    facts, first_df = _add_salt(facts, first.table, first.keys, keys_like, "_row_salt")
    facts, second_df = _add_salt(
        facts, second.table, second.keys, keys_like, "_column_salt"
    )

    def block_id(lookup: Lookup, salt_col: str, n_blocks: int) -> Column:
        # Cast to the lookup's key types, since equal numbers of different types hash differently.
        keys = (
            col(key).try_cast(lookup.table.schema[key].dataType) for key in lookup.keys
        )
        return pmod(xxhash64(*keys, salt_col), n_blocks).cast("int")

    def partition_by_tile(df: DataFrame, tile_id: Column) -> DataFrame:
        return df.withColumn("_tile", tile_id).repartitionById(height * width, "_tile")

    row_start = block_id(first, "_row_salt", height) * width
    col_index = block_id(second, "_column_salt", width)
    row_tiles = explode(sequence(row_start, row_start + (width - 1)))
    col_tiles = explode(
        sequence(col_index, col_index + (height - 1) * width, lit(width))
    )
    first_df = partition_by_tile(first_df, row_tiles)
    second_df = partition_by_tile(second_df, col_tiles)
    return (
        partition_by_tile(facts, row_start + col_index)
        .join(first_df.hint("shuffle_hash"), ["_tile", *first.keys, "_row_salt"], how)
        .join(
            second_df.hint("shuffle_hash"), ["_tile", *second.keys, "_column_salt"], how
        )
        .drop("_tile", "_row_salt", "_column_salt")
    )


def _add_salt(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    keys_like: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides, replicating each hot key's lookup row per salt value."""
    hot_keys = broadcast(_find_hot_keys(keys_like.select(*keys)))
    n_salts = coalesce("_ways", lit(1))
    # Salting by input partition also spreads out exact duplicate rows.
    salted = facts.join(hot_keys, keys, "left").withColumn(
        salt_col, spark_partition_id() % n_salts
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.drop("_ways"), replicated.drop("_ways")


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that fill over half a shuffle partition, with a salt count for each.

    The result is bounded at roughly two keys per shuffle partition.
    """
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = max(keys.count(), 1)
    fraction = min(1.0, _SAMPLES_PER_PARTITION * n_partitions / n_rows)
    partitions_filled = col("count") * n_partitions / (fraction * n_rows)
    return materialize(
        keys.sample(fraction, seed=0)
        .groupBy(*keys.columns)
        .count()
        .filter(partitions_filled > 0.5)
        .select(*keys.columns, ceil(8 * partitions_filled).cast("int").alias("_ways"))
    )
