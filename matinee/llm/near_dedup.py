"""Near-duplicate clustering with locality-sensitive hashing (LSH) of DartMinHash signatures.

Distinct texts whose signatures match on an entire band share a bucket. A bucket can hold a
third of the corpus, so candidate pairs are never enumerated. They are resolved in two passes:

1. Each bucket's best-connected member becomes its hub, and each text is compared with at
   most two hubs. This merges groups of near-duplicates in time linear in their size.
2. In buckets that still contain several clusters, members outside the largest cluster are
   compared with all others, so no edge depends on the choice of hub. Oversized buckets are
   first pruned with an exact bound (see `crowds`), and signature comparison filters out
   most of the remaining candidates.

Both passes split their work into tiles of bounded size. Each tile compares its texts exactly
and emits only the edges needed to connect them.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from matinee.llm.components import connected_components
from matinee.llm.crowds import prune_candidates
from matinee.llm.dart_minhash import build_shingle_sets, compute_signatures
from matinee.llm.packed import as_binary, unpack
from matinee.llm.texts import map_texts, sanitize_text
from matinee.llm.verdicts import text_digest
from matinee.operators.lookup import join_lookup, salted_join
from matinee.workspace import materialize, materialize_as_parquet

# Fixed overhead added to each text's byte size, which caps the number of short texts per tile.
_TEXT_LOAD = 4_096

# Discard pairs whose signature matches are over this many standard deviations below expectation.
_DEVIATIONS = 5

# Bytes of text per signature batch, small enough for its darts to stay in the CPU cache.
_SIGNING_BYTES = 2**18

_TILES = "tile bigint, node bigint, component bigint, on_left boolean, on_right boolean"


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH banding for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 1 in 17,000 at the
    threshold and 1 in 4 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    @property
    def signature_size(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching hash values for a pair's texts to be compared."""
        expected = self.signature_size * self.threshold
        return expected - _DEVIATIONS * math.sqrt(expected * (1 - self.threshold))


def _compute_packed_signatures(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    signatures = compute_signatures(
        build_shingle_sets(texts, likeness.shingle_words), likeness.signature_size
    )
    return as_binary(signatures.ravel(), np.full(len(texts), likeness.signature_size))


def _screen(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Keep rows whose signature is close to one in another component on the tile's other side."""
    signatures = unpack(tile["signature"], 2)[0].reshape(len(tile), -1)
    component = tile["component"].to_numpy()
    right_rows = np.flatnonzero(tile["on_right"].to_numpy())
    band = tile["band"].to_numpy().min()
    keep_mask = np.zeros(len(tile), bool)
    for left in np.flatnonzero(tile["on_left"].to_numpy()):
        candidates = right_rows[component[right_rows] != component[left]]
        matches = signatures[candidates] == signatures[left]
        similar = np.flatnonzero(
            np.count_nonzero(matches, axis=1) >= likeness.least_agreement
        )
        # Pairs that share an earlier band are handled in that band's bucket.
        band_matches = matches[similar].reshape(
            len(similar), likeness.bands, likeness.band_size
        )
        matched_rows = candidates[
            similar[~band_matches[:, :band].all(axis=2).any(axis=1)]
        ]
        keep_mask[matched_rows] = True
        keep_mask[left] |= len(matched_rows) > 0
    return tile.select(["tile", "node", "component", "on_left", "on_right"]).filter(
        keep_mask
    )


def _verify_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return enough edges to connect left-right pairs that meet the weighted Jaccard threshold."""
    shingles = build_shingle_sets(tile["text"].combine_chunks(), likeness.shingle_words)
    shingle_ids = pa.array(shingles.elements).dictionary_encode().indices.to_numpy()
    ends = np.cumsum(shingles.sizes)
    totals = shingles.totals(shingles.weights)
    nodes = tile["node"].to_numpy()
    component = tile["component"].to_numpy().copy()
    on_right, edges = tile["on_right"].to_numpy(), []
    for left in np.flatnonzero(tile["on_left"].to_numpy()):
        is_candidate = on_right & (component != component[left])
        if not is_candidate.any():
            continue
        left_slice = slice(ends[left] - shingles.sizes[left], ends[left])
        left_weights = np.zeros(len(shingle_ids), shingles.weights.dtype)
        left_weights[shingle_ids[left_slice]] = shingles.weights[left_slice]
        overlap = shingles.totals(
            np.minimum(left_weights.take(shingle_ids), shingles.weights)
        )
        is_similar = is_candidate & (
            overlap / (totals + totals[left] - overlap) >= likeness.threshold
        )
        matched_components, first_indices = np.unique(
            component[is_similar], return_index=True
        )
        edges += [(nodes[left], node) for node in nodes[is_similar][first_indices]]
        component[np.isin(component, matched_components)] = component[left]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"])


def _group_by_tile(tiles: DataFrame, node_attributes: DataFrame) -> GroupedData:
    """Join node attributes and group by tile, range-partitioning because tile sizes are skewed."""
    joined = salted_join(tiles, node_attributes, ["node"], "inner")
    return joined.repartitionByRange("tile").groupBy("tile")


def _screen_tiles(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Filter tile rows with `_screen`. Each input row must include its bucket's ``band``."""
    grouped = _group_by_tile(tiles, texts.select("node", "signature"))
    return grouped.applyInArrow(lambda tile: _screen(likeness, tile), _TILES)


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the (``left``, ``right``) edges that `_verify_tile` finds in each tile."""
    grouped = _group_by_tile(tiles, texts.select("node", "text"))
    return grouped.applyInArrow(
        lambda tile: _verify_tile(likeness, tile), "left bigint, right bigint"
    )


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, documents: DataFrame, hashed_docs: DataFrame
) -> DataFrame:
    """Return ``signature`` and ``text`` for nodes that share a bucket, shuffling no other text."""
    candidates = materialize(
        nodes.select("node", "digest", "signature").join(
            members.select("node").distinct(), "node"
        )
    )
    matched_docs = join_lookup(
        documents.select(text_digest(), "text"),
        candidates,
        "digest",
        "inner",
        hashed_docs,
    )
    aggs = first("signature").alias("signature"), sanitize_text(first("text")).alias(
        "text"
    )
    return materialize_as_parquet(matched_docs.groupBy("node").agg(*aggs))


def _assign_lsh_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``band``, ``node``, ``load`` and ``bucket_load`` for shared buckets."""
    band_bytes = 2 * likeness.band_size
    buckets = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(likeness.bands)
    )
    banded = nodes.select(
        "node", "load", posexplode(array(*buckets)).alias("band", "bucket")
    )
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(F.sum("load").alias("bucket_load"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
        .drop("n_members")
    )
    return materialize(
        join_lookup(banded, shared_buckets, "bucket", "inner", keys_like=banded)
    )


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _select_hubs(members: DataFrame) -> DataFrame:
    """For each ``node``, select its most frequent ``hub`` and the hub of its smallest bucket.

    A node's ``reach`` is the total load of its buckets; a bucket's hub is its highest-reach member.
    The smallest bucket finds a text's near-duplicates even if many texts share one of its passages.
    """
    by_node = members.groupBy("node").agg(
        F.sum("bucket_load").alias("reach"), collect_list("bucket").alias("buckets")
    )
    hubs = materialize(
        by_node.select(
            "reach", col("node").alias("hub"), explode("buckets").alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.max(struct("reach", "hub")).alias("best"))
        .select("bucket", "best.*")
    )
    scores = col("n_buckets"), -col("least_load")
    best_hubs = (
        F.max(struct(score.alias("merit"), "reach", "hub")) for score in scores
    )
    return (
        join_lookup(members, hubs, "bucket", "inner", keys_like=members)
        .filter(col("node") != col("hub"))
        .repartition("node")
        .groupBy("node", "reach", "hub")
        .agg(count("*").alias("n_buckets"), F.min("bucket_load").alias("least_load"))
        .groupBy("node")
        .agg(array(*best_hubs).alias("choices"))
        .select("node", inline("choices"))
    )


def _hub_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build tiles with a hub on the left and a block of its assigned nodes on the right."""
    tile = xxhash64("hub", _block(ceil(col("reach") / tile_bytes))).alias("tile")
    endpoints = posexplode(array("hub", "node")).alias("side", "node")
    side_flags = "side = 0 AS on_left", "side = 1 AS on_right"
    return (
        _select_hubs(members)
        .select(tile, endpoints)
        .distinct()
        .selectExpr("tile", "node", "node AS component", *side_flags)
    )


def _find_unresolved_members(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return members of buckets with more than one ``group``, with the largest as ``main``.

    ``n_main`` and ``n_other`` are the block counts needed for that group and for the rest.
    """
    main_load = F.max("load")
    bucket_layouts = materialize(
        members.groupBy("bucket", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            max_by("group", "load").alias("main"),
            ceil(main_load / tile_bytes).alias("n_main"),
            ceil((F.sum("load") - main_load) / tile_bytes).alias("n_other"),
        )
        .filter(col("n_other") > 0)
    )
    return join_lookup(members, bucket_layouts, "bucket", "inner", keys_like=members)


def _get_remaining_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return members of multi-component buckets, pruned where tiling would be quadratic."""
    unresolved = _find_unresolved_members(
        members.withColumn("group", col("component")), tile_bytes
    )
    is_oversized = col("n_other") > 1
    dominant = when(col("n_main") > 1, col("main"))
    oversized = unresolved.filter(is_oversized).select(
        *members.columns, dominant.alias("dominant")
    )
    if oversized.isEmpty():
        return unresolved
    candidates = prune_candidates(
        oversized, texts, likeness.shingle_words, likeness.threshold
    )
    return unresolved.filter(~is_oversized).unionByName(
        _find_unresolved_members(candidates, tile_bytes)
    )


def _leftover_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that pair each bucket's members outside its largest group with all others."""
    # Blocks of the largest group are numbered last and are never paired with each other.
    in_main = col("group") == col("main")
    n_main = col("n_main")
    n_other = col("n_other")
    block = when(in_main, n_other + _block(n_main)).otherwise(_block(n_other))
    n_partners = when(in_main, n_other).otherwise(n_other + n_main)
    partner = col("partner")
    return candidates.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    ).select(
        xxhash64("bucket", least(block, partner), greatest(block, partner)).alias(
            "tile"
        ),
        "node",
        "component",
        (block <= partner).alias("on_left"),
        (block >= partner).alias("on_right"),
        "band",
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    # Each node has at most one row per band, so the join key is not skewed.
    joined = nodes.join(components, "node", "left")
    return materialize(joined.withColumn("component", coalesce("component", "node")))


def _build_dedup_decisions(hashed_docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each row with its component's smallest document id and size, and a ``kept`` flag."""
    canonical = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
    clusters = materialize(
        nodes.groupBy("component").agg(
            canonical["first_id"].alias("class_id"),
            canonical["digest"].alias("kept_digest"),
            F.sum("n_rows").alias("class_size"),
        )
    )
    by_digest = materialize(
        join_lookup(nodes, clusters, "component", "inner", keys_like=nodes).selectExpr(
            "digest", "class_id", "class_size", "digest = kept_digest AS text_kept"
        )
    )
    is_canonical = col("text_kept") & col("doc_id").eqNullSafe(col("class_id"))
    return join_lookup(
        hashed_docs, by_digest, "digest", "inner", keys_like=hashed_docs
    ).select("doc_id", "class_id", "class_size", is_canonical.alias("kept"), "digest")


def cluster_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = 2**21,
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into near-duplicate clusters.

    Two texts share an edge if the count-weighted Jaccard similarity of their shingles meets
    the threshold; clusters are the connected components. For each input row, returns ``doc_id``,
    ``class_id`` (the cluster's smallest id), ``class_size`` (its row count), ``kept`` (whether
    this is its canonical document) and the ``digest`` of the text.

    Null, empty and blank texts form one cluster. Texts shorter than a shingle match only texts
    with the same words. ``class_id`` is null only if all ids in the cluster are null. Duplicate
    rows are each counted and get the same decision. Each side of a tile holds about
    ``tile_bytes`` of text, or a single longer text.
    """
    signature = map_texts(
        partial(_compute_packed_signatures, likeness), "text", "binary", _SIGNING_BYTES
    )
    load = _TEXT_LOAD + coalesce(octet_length("text").cast("bigint"), lit(0))
    hashed_docs = materialize(
        documents.select(
            col("doc_id").cast("bigint"),
            text_digest(),
            load.alias("load"),
            signature.alias("signature"),
        )
    )
    nodes = materialize(
        hashed_docs.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("n_rows"),
            first("load").alias("load"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _assign_lsh_buckets(nodes, likeness)
    texts = _get_candidate_texts(members, nodes, documents, hashed_docs)
    components = connected_components(
        _find_verified_edges(_hub_tiles(members, tile_bytes), texts, likeness)
    )

    members = _with_component(
        members.select("bucket", "band", "node", "load"), components
    )
    tiles = _leftover_tiles(
        _get_remaining_candidates(members, texts, likeness, tile_bytes)
    )
    remaining_edges = _find_verified_edges(
        _screen_tiles(tiles, texts, likeness), texts, likeness
    )
    components = connected_components(remaining_edges.union(components))
    return _build_dedup_decisions(
        hashed_docs, _with_component(nodes.drop("signature", "load"), components)
    )
