"""Approximate top-k search for tables too large to score every query-item pair.

Queries with similar directions have similar top items, so they are clustered by direction
into cells. Each cell shortlists the items whose score against its centre is within a margin
of the centre's own top k, and each query is ranked exactly against its cell's shortlist
only. The number of cells grows with the square root of the number of vectors, so larger
tables get narrower cells, whose shortlists cover a smaller fraction of the items.

The margin is calibrated by running an exact search for a few hundred probe queries and
making the shortlists just long enough to reach the target recall on those results.
Vectors with no cluster structure therefore increase run time rather than reduce recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructType

from matinee.functions.numbers import draw
from matinee.functions.vectors import is_nonzero
from matinee.operators.arrays import as_lists, as_matrix
from matinee.operators.ordering import first_rows
from matinee.operators.search.neighbours import (
    MATCHES,
    RankingConfig,
    find_top_k,
    match_in_cells,
)
from matinee.operators.search.tiles import cell_sizes, normalize_rows
from matinee.workspace import materialize, run_concurrently, spread

TARGET_RECALL = 0.96

# The number of cells is this factor times the square root of the number of vectors.
_CELLS_PER_ROOT = 0.5

_SAMPLES_PER_CELL = 256
_CLUSTERING_STEPS = 4
_PROBES = 512
_SCORES_PER_BATCH = 2**22

log = logging.getLogger(__name__)


def find_approximate_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    cosine: bool = False,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Approximate `find_top_k`, returning roughly a ``recall`` fraction of the true matches.

    Every query still gets ``k`` matches, and their scores are exact.
    """
    spark = queries.sparkSession
    ranking = RankingConfig(k, cosine)
    items = materialize(_limit_duplicate_vectors(items, k))
    n_queries, n_items = run_concurrently(spark, queries.count, items.count)
    if not n_queries or not n_items:
        return spark.createDataFrame([], MATCHES)
    n_cells = math.ceil(_CELLS_PER_ROOT * math.sqrt(n_queries + n_items))
    centres = _cluster_directions(queries, n_queries, n_cells)
    thresholds = _compute_shortlist_thresholds(
        centres, _sample_directions(queries, _PROBES, seed=2), items, ranking, recall
    )

    def assign_nearest_cell(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(vectors)), _find_nearest_centres(centres, vectors)

    def assign_shortlist_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(
            (normalize_rows(vectors) if cosine else vectors) @ centres.T >= thresholds
        )

    assigned_queries, assigned_items = run_concurrently(
        spark,
        partial(_assign_to_cells, queries, assign_nearest_cell, len(centres)),
        partial(_assign_to_cells, items, assign_shortlist_cells, len(centres)),
    )
    sizes = cell_sizes(assigned_queries, assigned_items)
    log.info("scoring %d of %d pairs", sum(map(math.prod, sizes)), n_queries * n_items)
    return match_in_cells(assigned_queries, assigned_items, sizes, ranking)


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` items, by id, for each distinct vector.

    Further duplicates can never reach the top k and would inflate the shortlists.
    """
    hashed = items.withColumn("digest", xxhash64("features"))
    return first_rows(hashed, ["digest", "features"], ["id"], k).select(
        "id", "features"
    )


def _sample_directions(vectors: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Return a deterministic sample of up to ``sample_size`` unit vectors.

    If all input vectors are zero, return a single zero vector.
    """
    sample = vectors.orderBy(~is_nonzero("features"), draw("id", seed)).limit(
        sample_size
    )
    directions = normalize_rows(as_matrix(sample.toArrow()["features"]))
    return directions[: max(1, np.count_nonzero(directions.any(axis=1)))]


def _find_nearest_centres(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        vectors, 1 + len(vectors) * len(centres) // _SCORES_PER_BATCH
    )
    return np.concatenate([(chunk @ centres.T).argmax(axis=1) for chunk in chunks])


def _sum_by_centre(centres: np.ndarray, batches: Iterator[pa.RecordBatch]):
    """Sum one partition's normalized vectors by nearest centre."""
    sums = np.zeros_like(centres)
    has_members = np.zeros(len(centres), bool)
    for batch in batches:
        directions = normalize_rows(as_matrix(batch["features"]))
        nearest = _find_nearest_centres(centres, directions)
        np.add.at(sums, nearest, directions)
        has_members[nearest] = True
    yield pa.record_batch(
        {"cell": np.flatnonzero(has_members), "sum": as_lists(sums[has_members])}
    )


def _cluster_directions(queries: DataFrame, n_queries: int, n_cells: int) -> np.ndarray:
    """Run spherical k-means on a distributed sample and return the non-empty clusters' centres."""
    centres = _sample_directions(queries, n_cells, seed=1)
    in_sample = draw("id", 1) * n_queries <= _SAMPLES_PER_CELL * n_cells
    sample = materialize(queries.filter(in_sample).select("features"))
    vector_sum = array(*(F.sum(col("sum")[i]) for i in range(centres.shape[1]))).alias(
        "sum"
    )
    for _ in range(_CLUSTERING_STEPS):
        partial_sums = sample.mapInArrow(
            partial(_sum_by_centre, centres), "cell bigint, sum array<double>"
        )
        cell_sums = (
            partial_sums.groupBy("cell").agg(vector_sum).toArrow().sort_by("cell")
        )
        centres = normalize_rows(as_matrix(cell_sums["sum"]))
    return centres


def _compute_shortlist_thresholds(
    centres: np.ndarray,
    probes: np.ndarray,
    items: DataFrame,
    ranking: RankingConfig,
    recall: float,
) -> np.ndarray:
    """Return the minimum score an item needs to be shortlisted for each centre.

    The threshold is the centre's lowest exact top-k score minus a margin shared by all centres.
    """
    features = as_lists(np.vstack([centres, probes]))
    queries = pa.table(
        {"id": np.arange(-len(centres), len(probes)), "features": features}
    )
    queries = items.sparkSession.createDataFrame(queries)
    matches = materialize(find_top_k(queries, items, ranking.k, cosine=ranking.cosine))
    centre_min_scores = (
        matches.filter("id < 0").groupBy("id").agg(F.min("score").alias("score"))
    )
    kth_scores = centre_min_scores.toArrow().sort_by("id")["score"].to_numpy()

    # Small enough to broadcast: k rows for each of a few hundred probes.
    probe_matches = broadcast(
        matches.filter("id >= 0").selectExpr("id AS probe", "match_id AS id")
    )
    matched_items = items.join(probe_matches, "id").toArrow()
    cells = _find_nearest_centres(centres, probes)[matched_items["probe"].to_numpy()]
    vectors = as_matrix(matched_items["features"])
    scores = (
        (normalize_rows(vectors) if ranking.cosine else vectors) * centres[cells]
    ).sum(axis=1)
    margin = max(0.0, np.quantile(kth_scores[cells] - scores, recall, method="higher"))
    return (
        kth_scores - margin - 1e-9 * max(np.abs(scores).max(), np.abs(kth_scores).max())
    )


def _assign_to_cells(
    vectors: DataFrame,
    choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    n_cells: int,
) -> DataFrame:
    """Return one row per vector and assigned ``cell``.

    ``choose`` maps a matrix of vectors to parallel arrays of row and cell indices.
    """
    chunk_size = max(1, _SCORES_PER_BATCH // n_cells)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                row_indices, cells = choose(as_matrix(chunk["features"]))
                offsets = np.searchsorted(
                    row_indices, np.arange(len(chunk) + 1)
                ).astype(np.int32)
                cell_lists = pa.ListArray.from_arrays(offsets, cells.astype(np.int32))
                yield chunk.append_column("cell", cell_lists)

    schema = StructType(list(vectors.schema)).add("cell", ArrayType(IntegerType()))
    assigned = materialize(spread(vectors).mapInArrow(assign_partition, schema))
    return assigned.withColumn("cell", explode("cell"))
