"""Exact top-k search for each query vector over a table of item vectors.

A table spanning several blocks is searched in bands of decreasing norm, each as large as all
previous bands combined. The first band gives each query a threshold: its k-th best score so far.
A score cannot exceed the product of the two norms, so a query prunes bands that cannot reach its
threshold (Teflioudi et al., "LEMP", 2015). The remaining bands are streamed through the same few
panels for each query. Each panel raises the threshold as it scans and returns only its top k.

Within a block, queries are batched by direction, and each scores only the items whose upper
bound (see `bounds`) reaches its current threshold.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, lit

from matinee.functions.vectors import norm
from matinee.limits import TILE_VECTORS
from matinee.operators.arrays import (
    Lists,
    as_matrix,
    run_offsets,
    flatten_lists,
    iter_chunks,
    parent_indices,
)
from matinee.operators.lookup import join_lookup
from matinee.operators.ordering import first_rows
from matinee.operators.search.bounds import ScoreBounds, order_by_direction
from matinee.operators.search.tiles import (
    BUNDLES_SCHEMA,
    Panels,
    Tiling,
    BlockGroups,
    cell_sizes,
    first_occurrence_indices,
    apply_to_tiles,
    pair_dot_products,
    position_in_group,
    normalize_rows,
    fill_null_lists,
)
from matinee.operators.stacking import union_all
from matinee.workspace import materialize, run_concurrently

# Cosine similarities are rounded before comparison so that parallel vectors tie.
COSINE_DECIMALS = 9

# Chunk dimensions for scoring a tile, chosen to fit in the CPU cache.
QUERIES_AT_ONCE = 512
ITEMS_AT_ONCE = 512

# Maximum query chunks per batch. Batching amortizes the cost of sorting the items.
_PIECES_PER_BATCH = 4

# A batch ranks its buffered candidates once it has more than this many per requested match.
_CANDIDATES_PER_MATCH = 8

MATCHES = "id bigint, position int, match_id bigint, score double"

# Safety factor, well above the rounding error of a product of two norms.
_LENGTH_MARGIN = 1 + 1e-9

# A panel receives the excluded pairs first, then the queries, then the items by band.
_PAIRS_TURN, _QUERIES_TURN = -2, -1

# This many matches use about as much memory as one vector, so a larger k means fewer queries per panel.
_MATCHES_PER_VECTOR = 16

log = logging.getLogger(__name__)


class RankingConfig(NamedTuple):
    """Ranking settings: matches per query, similarity metric, and rounding before comparison."""

    k: int
    cosine: bool = False
    rounded: bool = False

    @property
    def resolution(self) -> float:
        """The maximum difference between two scores that can still tie."""
        return 10.0**-COSINE_DECIMALS if self.cosine or self.rounded else 0.0

    @property
    def batch_size(self) -> int:
        """The number of queries per batch, which is smaller for large ``k``."""
        return QUERIES_AT_ONCE * max(1, _PIECES_PER_BATCH // self.weight)

    @property
    def weight(self) -> int:
        """The memory footprint of one query's matches, measured in vectors."""
        return math.ceil(self.k / _MATCHES_PER_VECTOR)

    def compared(self, scores: np.ndarray) -> np.ndarray:
        """Return the sort keys for ``scores``, rounded if required."""
        return np.round(scores, COSINE_DECIMALS) + 0.0 if self.resolution else scores


def find_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    cosine: bool = False,
    rounded: bool = False,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Find each query's top ``k`` items by dot product or cosine similarity.

    Both tables have a unique ``id`` and ``features``, which must not be all zeros for
    cosine similarity. With ``rounded``, dot products are rounded for comparison like cosines.
    ``excluded`` lists distinct (``id``, ``match_id``) pairs to skip. Ties go to
    the smaller item id. Returns ``id``, ``position``, ``match_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranking = RankingConfig(k, cosine, rounded)
    n_queries, n_items = run_concurrently(
        queries.sparkSession, queries.count, items.count
    )
    max_norms = _compute_band_max_norms(items, n_items)
    if not max_norms:
        return match_in_cells(queries, items, [(n_queries, n_items)], ranking, excluded)

    band = _count_true([col("length") <= max_norm for max_norm in max_norms])
    items = materialize(
        _with_length(items).select("id", "features", band.alias("cell"))
    )
    first_band = items.where(col("cell") == 0)
    exclusions = [None, None]
    if excluded is not None:
        first_band_ids = first_band.selectExpr("id AS match_id", "cell")
        tagged_pairs = materialize(join_lookup(excluded, first_band_ids, "match_id"))
        exclusions = [
            tagged_pairs.where("cell = 0"),
            tagged_pairs.where("cell IS NULL"),
        ]

    n_first_band = first_band.count()
    log.info("scoring %d of %d pairs", n_queries * n_first_band, n_queries * n_items)
    query_rows = queries.withColumn("bar", lit(-math.inf))
    initial = _match_in_panels(
        query_rows, first_band, (n_queries, n_first_band), ranking, exclusions[0]
    )
    initial = materialize(initial)

    active_queries = materialize(_with_last_band(queries, initial, max_norms, ranking))
    sizes = cell_sizes(active_queries.selectExpr("last_band AS cell"), items)[1:]
    cumulative_items = accumulate(n_in_band for _, n_in_band in sizes)
    scan_sizes = [
        (n_ending, n_scanned)
        for (n_ending, _), n_scanned in zip(sizes, cumulative_items)
        if n_ending
    ]
    if not scan_sizes:
        return initial.drop("compared")
    log.info(
        "scoring up to %d of %d pairs",
        sum(map(math.prod, scan_sizes)),
        n_queries * n_items,
    )
    last_band = max(
        band_idx for band_idx, (n_ending, _) in enumerate(sizes, 1) if n_ending
    )
    candidates = items.where(col("cell").between(1, last_band))
    size = tuple(map(sum, zip(*sizes[:last_band])))
    return _match_in_panels(
        active_queries, candidates, size, ranking, exclusions[1], initial
    ).drop("compared")


def match_in_cells(
    queries: DataFrame,
    items: DataFrame,
    sizes: list[tuple[int, int]],
    ranking: RankingConfig,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Find each query's top-k items in its single ``cell``; ``sizes`` comes from `cell_sizes`."""
    tiling = Tiling(queries.sparkSession, sizes)
    matches = _match_in_tiles(queries, items, tiling, ranking, excluded)
    return (_merge_top_k(matches, ranking.k) if tiling.splits_items else matches).drop(
        "compared"
    )


def _with_length(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("length", norm("features"))


def _count_true(conditions: list[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)


def _compute_band_max_norms(items: DataFrame, n_items: int) -> list[float]:
    """Return the maximum norm of each band after the first, which holds about one block."""
    n_splits = math.ceil(
        math.log2(max(1, n_items / TILE_VECTORS.of(items.sparkSession)))
    )
    if not n_splits:
        return []
    probabilities = [1 - 0.5**level for level in range(n_splits, 0, -1)]
    return _with_length(items).approxQuantile(
        "length", probabilities, 0.5**n_splits / 10
    )


def _with_last_band(
    queries: DataFrame,
    matches: DataFrame,
    max_norms: list[float],
    ranking: RankingConfig,
) -> DataFrame:
    """Add the threshold (``bar``) and ``last_band`` to search, dropping finished queries."""
    thresholds = matches.where(col("position") == ranking.k).selectExpr(
        "id", "compared AS bar"
    )
    bounds = (
        lit(1.0) if ranking.cosine else col("length") * max_norm
        for max_norm in max_norms
    )
    needs_band = [
        bound * _LENGTH_MARGIN + ranking.resolution >= col("bar") for bound in bounds
    ]
    return (
        _with_length(join_lookup(queries, thresholds, "id", keys_like=queries))
        .fillna(-math.inf, ["bar"])
        .withColumn("last_band", _count_true(needs_band))
        .where(col("last_band") > 0)
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    return first_rows(matches, ["id"], [desc("compared"), "match_id"], k)


def _match_in_tiles(
    queries: DataFrame,
    items: DataFrame,
    tiling: Tiling,
    ranking: RankingConfig,
    excluded: DataFrame | None,
) -> DataFrame:
    """Find each query's top-k matches within each tile."""
    query_tiles = tiling.spread_queries(queries.withColumn("bar", lit(-math.inf)), "id")
    if excluded is None:
        query_tiles = tiling.gather(
            query_tiles.withColumn("barred", array().cast("array<bigint>"))
        )
        search = partial(_top_k_in_tile, ranking=ranking)
    else:
        bundles = tiling.place_pairs(excluded, "id", "match_id")
        combined = union_all([query_tiles.where(col("features").isNotNull()), bundles])
        query_tiles = fill_null_lists(tiling.gather(combined))
        search = partial(_top_k_in_tile_with_exclusions, ranking=ranking)
    items = items.withColumnsRenamed({"id": "item", "features": "vector"})
    item_tiles = tiling.gather(tiling.spread_items(items, "item"))
    return apply_to_tiles(
        query_tiles, item_tiles, search, f"{MATCHES}, compared double"
    )


def _top_k_in_tile_with_exclusions(
    mixed: pa.Table, offered: pa.Table, ranking: RankingConfig
) -> pa.Table:
    """Split ``mixed`` into deduplicated queries and excluded pairs, then run `_top_k_in_tile`."""
    queries = mixed.select(["id", "features", "bar"]).filter(mixed["bar"].is_valid())
    ids = pc.unique(queries["id"])
    queries = queries.take(pc.index_in(ids, queries["id"]))
    queries = queries.append_column("barred", _build_exclusion_lists(ids, mixed))
    return _top_k_in_tile(queries, offered, ranking)


def _build_exclusion_lists(ids: pa.Array, bundles: pa.Table) -> pa.ListArray:
    """Build the list of excluded item ids for each query id from the bundled pairs."""
    query_ids, item_ids = (
        pc.list_flatten(bundles[name]) for name in BUNDLES_SCHEMA.names
    )
    pairs = pa.table({"row": pc.index_in(query_ids, ids), "item": item_ids})
    matched = pairs.drop_null().sort_by("row")
    offsets = run_offsets(np.bincount(matched["row"].to_numpy(), minlength=len(ids)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matched["item"].to_numpy()
    )


def _top_k_in_tile(
    queries: pa.Table, offered: pa.Table, ranking: RankingConfig
) -> pa.Table:
    if not len(queries) or not len(offered):
        return pa.table({})
    items = _ItemBlock(offered.sort_by("item"), ranking)
    (query_rows,) = queries.combine_chunks().to_batches()
    order = order_by_direction(
        _as_native_matrix(query_rows["features"]), ranking.batch_size
    )
    batches = map(query_rows.take, iter_chunks(order, ranking.batch_size))
    return pa.concat_tables(map(items.best, batches)).combine_chunks()


def _as_native_matrix(vectors: Lists) -> np.ndarray:
    """Convert the vectors to a matrix, preserving their dtype."""
    return flatten_lists(vectors).reshape(len(vectors), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute the row norms in double precision, upcasting only one chunk at a time."""
    chunks = iter_chunks(vectors, ITEMS_AT_ONCE)
    return np.concatenate(
        [np.linalg.norm(chunk.astype(np.float64), axis=1) for chunk in chunks]
    )


def _match_in_panels(
    queries: DataFrame,
    items: DataFrame,
    size: tuple[int, int],
    ranking: RankingConfig,
    excluded: DataFrame | None,
    prior_matches: DataFrame | None = None,
) -> DataFrame:
    """Find each query's top k among ``prior_matches`` and items meeting its threshold (``bar``).

    ``size`` is the query count and the item count. An item's ``cell`` is its band.
    """
    n_queries, n_items = size
    panel_ranking = ranking._replace(k=max(1, min(ranking.k, n_items)))
    panels = Panels(queries.sparkSession, panel_ranking.weight * n_queries, n_items)
    query_rows = queries.select(
        "id", "features", "bar", lit(_QUERIES_TURN).alias("turn")
    )
    inputs = [
        panels.spread_queries(query_rows, "id"),
        panels.spread_items(items.withColumnRenamed("cell", "turn"), "id"),
    ]
    if excluded is not None:
        bundles = panels.place_pairs(excluded, "id", "match_id")
        inputs.append(bundles.withColumn("turn", lit(_PAIRS_TURN)))
    search = partial(_top_k_in_panel, ranking=panel_ranking)
    matches = panels.on_panels(union_all(inputs), search, f"{MATCHES}, compared double")
    if prior_matches is not None:
        return _merge_top_k(prior_matches.unionByName(matches), ranking.k)
    return _merge_top_k(matches, ranking.k) if panels.splits_items else matches


def _top_k_in_panel(turns: BlockGroups, ranking: RankingConfig) -> Iterator[pa.Table]:
    excluded, query_blocks = BUNDLES_SCHEMA.empty_table(), []
    for turn, blocks in turns:
        if turn == _PAIRS_TURN:
            excluded = pa.concat_tables(blocks)
        elif turn == _QUERIES_TURN:
            query_blocks = [_QueryBlock(block, excluded, ranking) for block in blocks]
            excluded = (
                None  # Release the pairs; the query blocks now hold their own copies.
            )
        else:
            for block in blocks:
                _score_item_block(block, query_blocks, ranking)
    return (queries.matches() for queries in query_blocks)


def _score_item_block(
    block: pa.Table, query_blocks: list[_QueryBlock], ranking: RankingConfig
) -> None:
    """Score the queries against one item block, whose copies are freed before the next is read."""
    item_table = pa.table({"item": block["id"], "vector": block["features"]})
    items = _ItemBlock(item_table.sort_by("item"), ranking)
    for queries in query_blocks:
        queries.meet(items)


class _QueryBlock:
    """A block of a panel's queries with their running top k; empty slots have a NaN score."""

    def __init__(self, queries: pa.Table, excluded: pa.Table, ranking: RankingConfig):
        self._ids, self._features = (
            queries[name].combine_chunks() for name in ("id", "features")
        )
        vectors = _as_native_matrix(self._features)
        self._lengths = _lengths(vectors)
        self._order = order_by_direction(vectors, ranking.batch_size)
        self._bars = queries["bar"].to_numpy().copy()
        self._barred = _build_exclusion_lists(self._ids, excluded)
        self._match_ids = np.zeros((len(queries), ranking.k), np.int64)
        self._scores = np.full(self._match_ids.shape, np.nan)
        self._ranking = ranking

    def meet(self, items: _ItemBlock) -> None:
        """Update the top k from an item block, skipping queries whose threshold it cannot reach."""
        is_active = ~(items.ceilings(self._lengths) < self._bars)
        for rows in iter_chunks(
            self._order[is_active[self._order]], self._ranking.batch_size
        ):
            columns = [
                rows,
                self._features.take(rows),
                self._bars[rows],
                self._barred.take(rows),
            ]
            self._keep(
                items.best(
                    pa.record_batch(columns, ["id", "features", "bar", "barred"])
                )
            )

    def matches(self) -> pa.Table:
        """Return the current top-k matches with the same schema as `_ItemBlock.best`."""
        rows, slots = np.nonzero(~np.isnan(self._scores))
        scores = self._scores[rows, slots]
        return pa.table(
            {
                "id": self._ids.take(rows),
                "position": slots.astype(np.int32) + 1,
                "match_id": self._match_ids[rows, slots],
                "score": scores,
                "compared": self._ranking.compared(scores),
            }
        )

    def _keep(self, matches: pa.Table) -> None:
        """Merge ``matches`` (``id`` is a local row index) into the top k and raise thresholds."""
        k = self._ranking.k
        sort_key = self._ranking.compared
        rows, inverse = np.unique(matches["id"].to_numpy(), return_inverse=True)
        ids = np.pad(self._match_ids[rows], ((0, 0), (0, k)))
        scores = np.pad(self._scores[rows], ((0, 0), (0, k)), constant_values=np.nan)
        slots = inverse, k - 1 + matches["position"].to_numpy()
        ids[slots], scores[slots] = (
            matches["match_id"].to_numpy(),
            matches["score"].to_numpy(),
        )
        top_k = np.lexsort((ids, -sort_key(scores)))[:, :k]
        self._match_ids[rows] = np.take_along_axis(ids, top_k, axis=1)
        self._scores[rows] = np.take_along_axis(scores, top_k, axis=1)
        self._bars[rows] = np.fmax(self._bars[rows], sort_key(self._scores[rows, -1]))


class _ItemBlock:
    """The items of a tile, sorted by id.

    Among duplicate vectors, only the first ``k`` not excluded for a query can make its
    top k. Duplicates are therefore numbered, so most searches can skip the later ones.
    The vectors keep their stored precision and are upcast only one chunk at a time.
    """

    def __init__(self, sorted_items: pa.Table, ranking: RankingConfig):
        self._vectors = vectors = _as_native_matrix(sorted_items["vector"])
        first_indices = pd.Series(first_occurrence_indices(vectors))
        self._copy_no = first_indices.groupby(first_indices).cumcount().to_numpy()
        self._ids = sorted_items["item"].to_numpy()
        self._column_of = pd.Index(self._ids)
        self._lengths = _lengths(vectors)
        self._longest = self._lengths.max() or 1.0
        scale = self._lengths[:, None] if ranking.cosine else self._longest
        self._coarse = np.empty(vectors.shape, np.float32)
        np.divide(self._vectors, scale, out=self._coarse, dtype=np.float64)
        self._bounds = ScoreBounds(self._coarse)
        self._k = ranking.k
        self._cosine = ranking.cosine
        self._resolution = ranking.resolution
        self._compared = ranking.compared

    def ceilings(self, query_norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on this block's scores, after any rounding, for each query norm."""
        bounds = (
            np.ones_like(query_norms) if self._cosine else query_norms * self._longest
        )
        return bounds * _LENGTH_MARGIN + self._resolution

    def best(self, query_batch: pa.RecordBatch) -> pa.Table:
        """Generate candidates in single precision, then rerank them exactly to get the top k."""
        queries = as_matrix(query_batch["features"])
        thresholds = query_batch["bar"].to_numpy()
        excluded_rows, excluded_cols = self._locate(query_batch["barred"])
        max_copies = self._k + np.bincount(excluded_rows, minlength=len(queries))
        item_indices = np.flatnonzero(self._copy_no < max_copies.max())
        rows = cols = np.empty(0, np.int64)
        for new_rows, new_cols in self._screen(
            queries, thresholds, item_indices, excluded_rows, excluded_cols
        ):
            eligible = self._copy_no[new_cols] < max_copies[new_rows]
            rows = np.append(rows, new_rows[eligible])
            cols = np.append(cols, new_cols[eligible])
            rows, cols, scores = self._rank(queries, thresholds, rows, cols)
        return pa.table(
            {
                "id": query_batch["id"].take(rows),
                "position": position_in_group(rows).astype(np.int32) + 1,
                "match_id": self._ids[cols],
                "score": scores,
                "compared": self._compared(scores),
            }
        )

    def _rank(
        self, queries: np.ndarray, bars: np.ndarray, rows: np.ndarray, cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score the pairs and return each query's sorted top ``k`` that meet its threshold."""
        scores = pair_dot_products(queries, rows, self._vectors, cols)
        if self._cosine:
            scores = scores / (
                np.linalg.norm(queries, axis=1)[rows] * self._lengths[cols]
            )
        sort_keys = self._compared(scores)
        order = np.lexsort((self._ids[cols], -sort_keys, rows))
        order = order[sort_keys[order] >= bars[rows[order]]]
        top_k = order[position_in_group(rows[order]) < self._k]
        return rows[top_k], cols[top_k], scores[top_k]

    def _locate(self, id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row and item column of each listed id present in this block."""
        rows = parent_indices(id_lists)
        cols = self._column_of.get_indexer(flatten_lists(id_lists))
        return rows[cols >= 0], cols[cols >= 0]

    def _start_screening(self, queries: np.ndarray, bars: np.ndarray) -> _Candidates:
        """Create an empty candidate buffer with thresholds rescaled to match the coarse scores.

        The tolerance is how far a coarse score can fall below another and still tie or outrank it.
        """
        scales = np.linalg.norm(queries, axis=1) * self._longest
        bars = np.where(scales > 0, bars - self._resolution, -np.inf)
        scales = np.where((scales > 0) & (not self._cosine), scales, 1.0)
        tie_margin = np.minimum(self._resolution / scales, 2).astype(np.float32)
        tolerance = tie_margin + 2 * (queries.shape[1] + 2) * np.finfo(np.float32).eps
        return _Candidates(self._k, bars / scales, tolerance)

    def _screen(
        self,
        queries: np.ndarray,
        bars: np.ndarray,
        item_indices: np.ndarray,
        excluded_rows: np.ndarray,
        excluded_cols: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, item) pairs that may be in the top ``k``, restricted to ``item_indices``.

        Items are scored best-first in chunks that fit in the CPU cache, and a query skips chunks
        whose upper bound is below its cutoff. Candidates are yielded all at once, or in several
        batches if near ties would make the buffer grow too large.
        """
        directions = normalize_rows(queries)
        is_zero = ~queries.any(axis=1)
        order, upper_bounds = self._bounds.best_first(
            directions, item_indices, ITEMS_AT_ONCE
        )
        directions = directions.astype(np.float32)
        excluded = _ExcludedPairs(excluded_rows, excluded_cols, order, len(self._ids))
        candidates = self._start_screening(queries, bars)
        for start, upper_bound in zip(
            range(0, len(order), ITEMS_AT_ONCE), upper_bounds
        ):
            active_rows = np.flatnonzero(~(upper_bound < candidates.floor) | is_zero)
            if not len(active_rows):
                continue
            cols = order[start : start + ITEMS_AT_ONCE]
            chunk = self._coarse.take(cols, axis=0)
            for rows in iter_chunks(active_rows, QUERIES_AT_ONCE):
                scores = chunk @ directions.take(rows, axis=0).T
                # All items tie for a zero query vector, so rank them by ascending id.
                scores[:, is_zero[rows]] = -cols[:, None]
                excluded.strike(scores, start, rows)
                candidates.add(scores, cols, rows)
                if candidates.are_many():
                    yield candidates.take()
        yield candidates.take()


class _ExcludedPairs:
    """The excluded pairs of a batch, sorted by their item's position in the scan order."""

    def __init__(
        self, rows: np.ndarray, cols: np.ndarray, order: np.ndarray, n_items: int
    ):
        scan_positions = np.full(n_items, n_items)
        scan_positions[order] = np.arange(len(order))
        pair_order = np.argsort(scan_positions[cols])
        self._rows = rows[pair_order]
        self._places = scan_positions[cols[pair_order]]

    def strike(self, scores: np.ndarray, start: int, rows: np.ndarray) -> None:
        """Mask excluded pairs with -inf in the item chunk at ``start``; ``rows`` must be sorted."""
        lo, hi = np.searchsorted(self._places, [start, start + len(scores)])
        if lo < hi:
            query_idx = np.searchsorted(rows, self._rows[lo:hi])
            is_scored = rows.take(query_idx, mode="clip") == self._rows[lo:hi]
            scores[self._places[lo:hi][is_scored] - start, query_idx[is_scored]] = (
                -np.inf
            )


class _Candidates:
    """A buffer of a batch's pairs whose coarse score meets their query's rising cutoff, ``floor``.

    Scores are split into strided groups. At least ``k`` items reach the ``k``-th highest group
    maximum, so scores more than ``tolerance`` below that value or the threshold can be pruned.
    """

    def __init__(self, k: int, bars: np.ndarray, tolerance: np.ndarray):
        finfo = np.finfo(np.float32)
        self._k, self._error = k, tolerance
        self.floor = np.clip(bars - tolerance, finfo.min, finfo.max).astype(np.float32)
        self._maxima = np.full((len(bars), k), finfo.min)
        self._clear()

    def _clear(self) -> None:
        self._kept = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        self._count = 0

    def add(self, scores: np.ndarray, cols: np.ndarray, rows: np.ndarray) -> None:
        """Add candidates from ``scores``, shaped as items (``cols``) by queries (``rows``)."""
        k, cutoffs = self._k, self.floor
        group_size = max(1, len(scores) // max(32, 2 * k))
        if padding := -len(scores) % group_size:
            scores = np.pad(scores, ((0, padding), (0, 0)), constant_values=-np.inf)
        groups = scores.reshape(group_size, -1, len(rows))
        group_max = groups.max(axis=0)

        active = np.flatnonzero(group_max.max(axis=0) >= cutoffs[rows])
        if not len(active):
            return
        rows = rows[active]
        group_max = group_max.T[active]
        self._maxima[rows] = np.partition(
            np.hstack([self._maxima[rows], group_max]), -k
        )[:, -k:]
        cutoffs[rows] = np.maximum(
            self._maxima[rows, 0] - self._error[rows], cutoffs[rows]
        )

        query_idx, group_idx = np.nonzero(group_max >= cutoffs[rows, None])
        values = groups[:, group_idx, active[query_idx]]
        offsets, hits = np.nonzero(values >= cutoffs[rows[query_idx]])
        item_idx = offsets * groups.shape[1] + group_idx[hits]
        self._kept.append(
            (rows[query_idx[hits]], cols[item_idx], values[offsets, hits])
        )
        self._count += len(hits)

    def are_many(self) -> bool:
        """Return whether the buffer is large enough that it should be flushed."""
        return self._count > _CANDIDATES_PER_MATCH * self._maxima.size

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the buffer and return the rows and columns of pairs meeting the current cutoff."""
        rows, cols, values = map(np.concatenate, zip(*self._kept))
        self._clear()
        meets_cutoff = values >= self.floor[rows]
        return rows[meets_cutoff], cols[meets_cutoff]
