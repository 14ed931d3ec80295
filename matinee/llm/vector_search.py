"""Approximate maximum inner product search using a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, and each shard's graph is stored
as table rows. Queries are sent to every shard in blocks of bounded size, and the top matches
from each shard are merged. Vectors that are null or zero, contain a null or non-finite value, or
have a null id are excluded. Vectors of different dimensions are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from matinee.llm.pruned_graph import (
    Graph,
    GraphSettings,
    build_graph,
    lift_to_unit_sphere,
)
from matinee.llm.texts import run_indices
from matinee.operators.arrays import (
    as_lists,
    as_matrix,
    run_offsets,
    flatten_lists,
    concat_ranges,
)
from matinee.operators.ordering import first_rows
from matinee.workspace import materialize, task_count

_SMALLEST_SHARD = 1_000
_QUERIES_PER_BLOCK = 65_536

# Number of queries each task samples to measure recall when tuning its beam width.
_PROBES = 64

_INDEX = (
    "shard int, size int, node int, ids array<bigint>, vector array<double>, "
    "edges array<int>, is_entry boolean"
)
_MATCHES = "query_id bigint, vec_id bigint, score double"


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and ``size`` for rows with a valid ``vec_id`` and ``embedding``.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        embeddings.filter(is_finite & exists(vector, lambda x: x != 0))
        .groupBy(col("vec_id").cast("bigint").alias("id"))
        .agg(F.max(vector).alias("vector"))
        .filter(col("id").isNotNull())
        .withColumn("size", size("vector"))
    )


def _index_shard(settings: GraphSettings, shard: pa.Table) -> pa.Table:
    """Build one shard's graph nodes. Duplicate vectors share a node that lists their sorted ids."""
    shard = shard.sort_by("id")
    vectors, inverse = np.unique(
        as_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    row_to_node = np.argsort(order)[inverse.ravel()]
    graph = build_graph(lift_to_unit_sphere(vectors), settings)
    nodes = np.arange(len(vectors), dtype=np.int32)
    ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            "shard": shard["shard"][: len(nodes)],
            "size": shard["size"][: len(nodes)],
            "node": nodes,
            "ids": pa.ListArray.from_arrays(
                run_offsets(np.bincount(row_to_node)).astype(np.int32), ids
            ),
            "vector": as_lists(vectors),
            "edges": as_lists(graph.edges[:-1]),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


def build_index(
    vectors_df: DataFrame,
    settings: GraphSettings = GraphSettings(),
    max_shard_values: int = 2**23,
) -> DataFrame:
    """Index the output of `get_valid_vectors`. The result can be stored and read like any table.

    Shards hold up to roughly ``max_shard_values`` coordinates, or fewer if cores would be idle.
    """
    n_vectors, n_values = vectors_df.agg(count("*"), F.sum("size")).first()
    max_shard_rows = max(1, max_shard_values * n_vectors / (n_values or 1))
    n_shards = task_count(
        vectors_df.sparkSession, n_vectors, _SMALLEST_SHARD, max_shard_rows
    )
    return materialize(
        vectors_df.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard", "size")
        .applyInArrow(lambda shard: _index_shard(settings, shard), _INDEX)
    )


class _Shard:
    """One shard of the index, loaded in a task."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("node")
        self.vectors = as_matrix(rows["vector"])
        self._ids = flatten_lists(rows["ids"])
        self._n_ids = pc.list_value_length(rows["ids"]).to_numpy()
        self._first_id = run_offsets(self._n_ids)
        edges = flatten_lists(rows["edges"]).reshape(len(rows), -1)
        self.graph = Graph(
            lift_to_unit_sphere(self.vectors),
            edges,
            np.flatnonzero(rows["is_entry"].to_numpy()),
        )

    def scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of each query with each of its candidate nodes."""
        columns = [(self.vectors[column] * queries).sum(axis=1) for column in nodes.T]
        return np.where(nodes >= 0, np.column_stack(columns), -np.inf)

    def by_beam(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the approximate top nodes for each query using beam search."""
        augmented = np.pad(
            queries / np.abs(queries).max(axis=1, keepdims=True), [(0, 0), (0, 1)]
        )
        return self.graph.search(augmented.astype(np.float32), width)[0]

    def by_brute_force(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the exact top ``k`` nodes for each query."""
        k = min(k, len(self.vectors))
        return np.argpartition(queries @ self.vectors.T, -k, axis=1)[:, -k:]

    def beam_for(self, probes: np.ndarray, k: int, recall: float) -> int:
        """Find a beam width at which the probe queries reach the target ``recall`` at ``k``."""
        top_scores = self.scores(probes, self.by_brute_force(probes, k))
        width = 2 * k
        while width < len(self.vectors):
            hits = (
                self.scores(probes, self.by_beam(probes, width))
                >= top_scores.min(axis=1)[:, None]
            )
            if np.minimum(hits.sum(axis=1), k).sum() >= recall * top_scores.size:
                break
            width += width // 2
        return width

    def matches(
        self, ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, k: int
    ) -> pa.Table:
        """Return each query's top ``k`` vectors from its candidate nodes, excluding itself."""
        scores = self.scores(queries, nodes)
        threshold = np.sort(scores, axis=1)[:, -(k + 1) :][:, :1]
        query_idx, column_idx = np.nonzero((nodes >= 0) & (scores >= threshold))
        node = nodes[query_idx, column_idx]
        score = scores[query_idx, column_idx]
        n_ids = np.minimum(self._n_ids[node], k + 1)
        match_ids = self._ids[concat_ranges(n_ids, self._first_id[node])]
        pair_idx = run_indices(n_ids)
        order = np.lexsort((match_ids, -score[pair_idx], query_idx[pair_idx]))
        order = order[match_ids[order] != ids[query_idx[pair_idx[order]]]]
        order = order[concat_ranges(np.bincount(query_idx[pair_idx[order]])) < k]
        columns = [
            ids[query_idx[pair_idx[order]]],
            match_ids[order],
            score[pair_idx[order]],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


# Maps a shard and a query block to a batch size and a function that finds candidate nodes.
_SearchStrategy = Callable[
    [_Shard, np.ndarray], tuple[int, Callable[[np.ndarray], np.ndarray]]
]


def _search_all_shards(
    index_df: DataFrame, queries_df: DataFrame, k: int, strategy: _SearchStrategy
) -> DataFrame:
    def search_tile(shard_rows: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard_rows) or not len(query_block):
            fields = {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
            return pa.schema(fields).empty_table()
        shard = _Shard(shard_rows)
        query_block = query_block.sort_by("id")
        ids = query_block["id"].to_numpy()
        vectors = as_matrix(query_block["vector"])
        batch_size, find_nodes = strategy(shard, vectors)
        batches = (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        )
        return pa.concat_tables(
            shard.matches(ids[batch], vectors[batch], find_nodes(vectors[batch]), k)
            for batch in batches
        )

    n_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(queries_df.count() / _QUERIES_PER_BLOCK))

    def replicate_to_tiles(df: DataFrame, replica_col: str, n_replicas: int):
        return (
            df.withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
            .withColumn("tile", (col("shard") * n_blocks + col("block")).cast("int"))
            .repartitionById(n_shards * n_blocks, "tile")
            .groupBy("tile", "size")
        )

    blocks_df = queries_df.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
    tiles = replicate_to_tiles(index_df, "block", n_blocks).cogroup(
        replicate_to_tiles(blocks_df, "shard", n_shards)
    )
    matches_df = tiles.applyInArrow(search_tile, _MATCHES)
    top_k_df = first_rows(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def search(
    index_df: DataFrame, queries_df: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Return the approximate top ``k`` matches for each query from `get_valid_vectors`.

    Rows have ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision inner product
    as ``score``. A query never matches its own id, and ties go to the smaller id. Each task
    widens its beam until a sample of its queries reaches ``recall`` against brute force.
    """

    def beam_strategy(shard: _Shard, vectors: np.ndarray):
        probes = vectors[:: math.ceil(len(vectors) / _PROBES)]
        width = shard.beam_for(probes, k + 1, recall)
        return shard.graph.batch_size, lambda batch: shard.by_beam(batch, width)

    return _search_all_shards(index_df, queries_df, k, beam_strategy)


def measure_recall(
    index_df: DataFrame,
    queries_df: DataFrame,
    results_df: DataFrame,
    k: int,
    max_queries: int = 500,
) -> float:
    """Compute recall at ``k`` for ``results_df``, the output of `search`.

    Ground truth comes from a brute-force search of the whole index for a sample of at most
    ``max_queries`` queries. Recall is 1 if there are no true matches.
    """

    def brute_force_strategy(shard: _Shard, _: np.ndarray):
        return _PROBES, lambda batch: shard.by_brute_force(batch, 2 * (k + 1))

    sample_df = materialize(queries_df.orderBy(xxhash64("id")).limit(max_queries))
    ground_truth_df = materialize(
        _search_all_shards(index_df, sample_df, k, brute_force_strategy)
    )
    n_true = ground_truth_df.count()
    hits_df = results_df.join(
        broadcast(ground_truth_df), ["query_id", "vec_id"], "left_semi"
    )
    return hits_df.count() / n_true if n_true else 1.0
