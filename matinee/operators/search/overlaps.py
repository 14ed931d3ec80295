"""Top-k similarity join of term sets that share a blocking key, without shuffling the pairs.

The queries and candidates for each key are split into blocks, and each query block and candidate
block form a tile. A task processes many small tiles or a few large ones, and receives each set
once. It counts the overlaps in memory and returns only each query's top matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.limits import TILE_VECTORS
from matinee.operators.arrays import (
    run_offsets,
    flatten_lists,
    group_indices,
    parent_indices,
    concat_ranges,
)
from matinee.operators.lookup import join_lookup
from matinee.operators.search.neighbours import COSINE_DECIMALS
from matinee.operators.search.tiles import position_in_group
from matinee.workspace import materialize, task_count

_BLOCKS_PER_TASK = 16

# Batch limits: the approximate number of candidate terms and the maximum number of query entries.
_TERMS_AT_ONCE, _REQUESTS_AT_ONCE = 2**22, 256

_OVERLAPS_SCHEMA = "id bigint, size int, other bigint, other_size int, overlap bigint"


def find_top_overlaps(sets: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return a superset of each query's top ``k`` pairs by cosine among candidates sharing a key.

    ``sets`` has a unique ``id``, a ``size`` and ``terms``. ``entries`` must be materialized and has
    ``key``, ``id``, ``seeks`` (true for a query, false for a candidate) and ``left``, an upper
    bound on the overlap with a set matched on that key. Queries also have a cosine threshold,
    ``bar``, and their current k-th match, ``last`` (``cosine`` and ``other``), which is null if
    they have too few matches. Returns ``id``, ``size``, ``other``, ``other_size`` and the exact
    ``overlap``. The result may contain duplicate pairs.
    """
    spark = sets.sparkSession
    is_query = col("seeks")
    block_size = max(1, TILE_VECTORS.of(spark) // _BLOCKS_PER_TASK)
    n_queries = count_if(is_query)
    n_candidates = count_if(~is_query)
    height = ceil(n_queries / block_size)
    width = ceil(n_candidates / block_size)
    replicas = n_queries * width + n_candidates * height
    grids = materialize(
        entries.groupBy("key")
        .agg(height.alias("height"), width.alias("width"), replicas.alias("copies"))
        .filter(col("copies") > 0)
    )
    (n_replicas,) = grids.agg(zeroifnull(F.sum("copies"))).first()
    n_tasks = task_count(spark, n_replicas, block_size, _BLOCKS_PER_TASK * block_size)

    tile_row = when(is_query, pmod(xxhash64("id"), col("height"))).otherwise(
        col("partner")
    )
    tile_col = when(is_query, col("partner")).otherwise(
        pmod(xxhash64("id"), col("width"))
    )
    return (
        join_lookup(entries, grids, "key", "inner", keys_like=entries)
        .withColumn(
            "partner", expr("explode(sequence(0L, IF(seeks, width, height) - 1))")
        )
        .withColumn("tile", xxhash64("key", tile_row, tile_col))
        .groupBy("id", pmod("tile", lit(n_tasks)).cast("int").alias("task"))
        .agg(
            zeroifnull(F.max("bar")).alias("bar"),
            coalesce(F.max("last.cosine"), lit(-1.0)).alias("last_cosine"),
            zeroifnull(F.max("last.other")).alias("last_id"),
            collect_list(struct("tile", "seeks", "left")).alias("entries"),
        )
        .select("*", "entries.tile", "entries.seeks", "entries.left")
        .drop("entries")
        .join(sets, "id")
        .repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(lambda table: _top_overlaps_in_task(table, k), _OVERLAPS_SCHEMA)
    )


def _top_overlaps_in_task(table: pa.Table, k: int) -> pa.Table:
    sets = _Sets(table)
    set_idx = parent_indices(table["tile"])
    tile, is_query, max_overlap = (
        flatten_lists(table[name]) for name in ("tile", "seeks", "left")
    )
    probes, postings = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    postings = postings[np.argsort(tile[postings])]
    start, end = (
        np.searchsorted(tile[postings], tile[probes], side)
        for side in ("left", "right")
    )
    term_offsets = run_offsets(sets.n_terms[set_idx[postings]])
    costs = (
        term_offsets[end] - term_offsets[start] + _TERMS_AT_ONCE // _REQUESTS_AT_ONCE
    )

    results = [sets.best(np.zeros(0, np.int64), np.zeros(0, np.int64), k)]
    for batch in group_indices(run_offsets(costs)[:-1] // _TERMS_AT_ONCE):
        probe = np.repeat(probes[batch], end[batch] - start[batch])
        posting = postings[concat_ranges(end[batch] - start[batch], start[batch])]
        query = set_idx[probe]
        candidate = set_idx[posting]
        upper_bounds = sets.cosines(
            query, candidate, np.minimum(max_overlap[probe], max_overlap[posting])
        )
        eligible = (query != candidate) & (upper_bounds >= sets.bars[query])
        pair_keys = np.unique(query[eligible] * len(table) + candidate[eligible])
        results.append(sets.best(*np.divmod(pair_keys, len(table)), k))
    return pa.concat_tables(results).combine_chunks()


class _Sets:
    """The sets of one task, with dictionary-encoded terms."""

    def __init__(self, table: pa.Table):
        self.ids, self.sizes, self.bars = (
            table[name].to_numpy() for name in ("id", "size", "bar")
        )
        self._last_cosines = table["last_cosine"].to_numpy()
        self._last_ids = table["last_id"].to_numpy()
        terms = pc.list_flatten(table["terms"]).combine_chunks().dictionary_encode()
        self._terms = terms.indices.to_numpy()
        self._n_distinct = len(terms.dictionary)
        self.n_terms = pc.list_value_length(table["terms"]).to_numpy()
        self._starts = run_offsets(self.n_terms)

    def cosines(
        self, query: np.ndarray, candidate: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's cosine similarity from the given overlap."""
        return overlap / np.sqrt(
            self.sizes[query].astype(float) * self.sizes[candidate]
        )

    def best(self, query: np.ndarray, candidate: np.ndarray, k: int) -> pa.Table:
        """Given distinct pairs, return each query's top ``k`` that meet its threshold."""
        overlap = self._overlaps(query, candidate)
        cosines = self.cosines(query, candidate, overlap)
        # Many pairs only tie with the current k-th match and lose the tie-break to its smaller id.
        eligible = cosines > self._last_cosines[query]
        eligible |= self.ids[candidate] <= self._last_ids[query]
        selected = np.flatnonzero(eligible & (cosines >= self.bars[query]))
        sort_keys = np.floor(cosines[selected] * 10**COSINE_DECIMALS + 0.5)
        selected = selected[
            np.lexsort((self.ids[candidate[selected]], -sort_keys, query[selected]))
        ]
        selected = selected[position_in_group(query[selected]) < k]
        columns = (
            values[side[selected]]
            for side in (query, candidate)
            for values in (self.ids, self.sizes)
        )
        return pa.table(
            [*columns, overlap[selected]],
            ["id", "size", "other", "other_size", "overlap"],
        )

    def _terms_of(self, set_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the sets into parallel arrays of positions in ``set_indices`` and term ids."""
        counts = self.n_terms[set_indices]
        positions = np.repeat(np.arange(len(set_indices)), counts)
        return positions, self._terms[concat_ranges(counts, self._starts[set_indices])]

    def _overlaps(self, query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        """Count shared terms per pair via a small query-term matrix; column 0 is for misses."""
        unique_queries, inverse = np.unique(query, return_inverse=True)
        rows, query_terms = self._terms_of(unique_queries)
        term_cols = np.zeros(self._n_distinct, np.int32)
        term_cols[query_terms] = np.arange(1, len(query_terms) + 1)
        has_term = np.zeros((len(unique_queries), len(query_terms) + 1), bool)
        has_term[rows, term_cols[query_terms]] = True
        pair_idx, terms = self._terms_of(candidate)
        return np.bincount(
            pair_idx[has_term[inverse[pair_idx], term_cols[terms]]],
            minlength=len(candidate),
        )
