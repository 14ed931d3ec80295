"""Robust-pruned nearest-neighbour graph for one shard of vectors, built and searched in a task.

Construction follows Subramanya et al., "DiskANN" (2019). Points are inserted in batches of
doubling size so that their searches can be vectorised.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matinee.operators.arrays import concat_ranges

# Entry points are the first N inserted nodes, plus up to N evenly spaced over the rest.
_N_ENTRY_POINTS = 16

# Number of top-scoring unexpanded nodes that a search expands per step.
_EXPANSIONS = 4

# Limits per search batch: the maximum number of queries and of visited flags.
_BATCH, _BATCH_FLAGS = 512, 2**26


class GraphSettings(NamedTuple):
    """Build parameters: maximum degree after pruning, beam width and pruning relaxation factor.

    A candidate is pruned if a selected neighbour is ``relaxation`` times closer to it than the
    node is.
    """

    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


def lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Map non-zero vectors onto the unit sphere by scaling uniformly and adding a dimension.

    This reduces maximum inner product search to nearest-neighbour search, provided the query
    is 0 in the added dimension (Bachrach et al., 2014).
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    lifted = np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    return (lifted / np.sqrt(squared_norms.max())).astype(np.float32)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of the ``k`` highest scores in each row, unsorted."""
    columns = np.argpartition(scores, -k, axis=1)[:, -k:]
    return columns + np.arange(len(scores))[:, None] * scores.shape[1]


class Graph:
    """A directed graph over unit ``points``, with adjacency lists (``edges``) and entry points.

    Node -1 is a sentinel. It pads short adjacency lists and indexes an extra, empty last row.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray, entry_points: np.ndarray):
        self.points, self.entries = points, entry_points
        self.edges = np.vstack([edges, np.full(edges.shape[1], -1, edges.dtype)])
        self.batch_size = max(1, min(_BATCH, _BATCH_FLAGS // len(points)))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search and return each query's top ``beam_width`` nodes and expanded nodes."""
        beam_width = max(beam_width, _EXPANSIONS)
        n_flags = len(self.edges)
        visited = np.zeros((len(queries), n_flags), bool)
        visited[:, 0] = visited[:, self.entries + 1] = True
        visited = visited.ravel()
        flag_offsets = np.arange(len(queries))[:, None] * n_flags + 1

        nodes = np.full((len(queries), beam_width), -1, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        open_scores, expanded = scores.copy(), []
        candidates = np.tile(self.entries.astype(np.int32), (len(queries), 1))
        candidate_scores = queries @ self.points[self.entries].T
        while True:
            scores = np.hstack([scores, candidate_scores])
            beam_idx = _top_k_indices(scores, beam_width)
            nodes = np.hstack([nodes, candidates]).take(beam_idx)
            scores = scores.take(beam_idx)
            open_scores = np.hstack([open_scores, candidate_scores]).take(beam_idx)
            expand_idx = _top_k_indices(open_scores, _EXPANSIONS)
            current = np.where(
                open_scores.take(expand_idx) > -np.inf, nodes.take(expand_idx), -1
            )
            if current.max() < 0:
                return nodes, np.hstack(expanded)
            expanded.append(current)
            open_scores.put(expand_idx, -np.inf)

            candidates = self.edges[current]
            for neighbours in candidates.transpose(1, 0, 2):
                flag_idx = flag_offsets + neighbours
                neighbours[visited.take(flag_idx)] = -1
                visited[flag_idx] = True
            candidates = candidates.reshape(len(queries), -1)
            candidate_scores = (
                self.points.take(candidates, axis=0) @ queries[:, :, None]
            )[..., 0]
            candidate_scores[candidates < 0] = -np.inf

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Replace each node's edges with a diverse subset of its row of distinct candidates.

        Candidates are selected nearest first, skipping any occluded by a selected neighbour. A
        strict pass runs before the relaxed one so near-duplicates cannot displace long-range edges.
        """
        points = self.points.take(candidates, axis=0)
        # All distances in this method are half the squared Euclidean distance.
        dists = 1 - (points @ self.points[nodes, :, None])[..., 0]
        dists[candidates < 0] = np.inf
        rows = np.arange(len(nodes))[:, None]
        order = np.argsort(dists, axis=1)[
            :, : np.count_nonzero(candidates >= 0, axis=1).max()
        ]
        candidates = candidates[rows, order]
        dists = dists[rows, order]
        points = points[rows, order]
        pairwise_dists = np.maximum(
            1 - points @ points.transpose(0, 2, 1), np.float32(1e-9)
        )

        occlusion = np.where(candidates < 0, np.float32(np.inf), np.float32(0))
        edges = np.full_like(self.edges[nodes], -1)
        degree = np.zeros(len(nodes), np.int64)
        for threshold in (1.0, settings.relaxation**2):
            for i in range(candidates.shape[1]):
                active = np.flatnonzero(
                    (occlusion[:, i] < threshold) & (degree < settings.degree)
                )
                edges[active, degree[active]] = candidates[active, i]
                degree[active] += 1
                dist_ratios = dists[active, i:] / pairwise_dists[active, i, i:]
                occlusion[active, i:] = np.maximum(occlusion[active, i:], dist_ratios)
                occlusion[active, i] = np.inf
        self.edges[nodes] = edges

    def link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges to newly inserted nodes, pruning adjacency lists that overflow."""
        row, column = np.nonzero(self.edges[nodes] >= 0)
        order = np.argsort(self.edges[nodes[row], column], kind="stable")
        sources = nodes[row[order]]
        targets = self.edges[sources, column[order]]
        capacity = self.edges.shape[1]
        rounds, slots = np.divmod(
            concat_ranges(np.unique(targets, return_counts=True)[1]), capacity
        )
        for round_idx in np.unique(rounds):
            in_round = rounds == round_idx
            updated_nodes, row = np.unique(targets[in_round], return_inverse=True)
            merged = np.hstack(
                [self.edges[updated_nodes], np.full_like(self.edges[updated_nodes], -1)]
            )
            degree = np.count_nonzero(merged >= 0, axis=1)
            merged[row, degree[row] + slots[in_round]] = sources[in_round]
            self.edges[updated_nodes] = merged[:, :capacity]
            overflow_rows = np.flatnonzero(merged[:, capacity] >= 0)
            for start in range(0, len(overflow_rows), _BATCH):
                batch = overflow_rows[start : start + _BATCH]
                self.prune(updated_nodes[batch], merged[batch], settings)

    def reach_all(self) -> None:
        """Add entry points until every node is reachable."""
        visited = np.zeros(len(self.edges), bool)
        frontier = self.entries
        visited[-1] = True
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~visited[frontier]]
            if not len(frontier):
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)


def build_graph(points: np.ndarray, settings: GraphSettings) -> Graph:
    """Build a graph from distinct points produced by `lift_to_unit_sphere`.

    Vectors with the largest original norms are inserted first. They account for most of the top
    matches, and early nodes become the hubs that every search passes through.
    """
    order = np.argsort(points[:, -1], kind="stable")
    # Allocate 25% extra capacity per row so that adding an edge does not always trigger pruning.
    edges = np.full((len(points), settings.degree * 5 // 4), -1, np.int32)
    graph = Graph(points, edges, order[:1])
    n_inserted = 1
    while n_inserted < len(points):
        nodes = order[n_inserted : n_inserted + min(n_inserted, graph.batch_size)]
        _, expanded = graph.search(points[nodes], settings.beam)
        graph.prune(nodes, expanded, settings)
        graph.link_back(nodes, settings)
        n_inserted += len(nodes)
        inserted = order[:n_inserted]
        graph.entries = np.union1d(
            inserted[:_N_ENTRY_POINTS], inserted[:: 1 + n_inserted // _N_ENTRY_POINTS]
        )
    graph.reach_all()
    return graph
