"""Check MinHash signatures against Jaccard similarity, and clusters against brute force."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matinee.limits import BROADCAST_BYTES
from matinee.llm import jobs, near_dedup
from matinee.llm.components import connected_components
from matinee.llm.dart_minhash import (
    WeightedSets,
    build_shingle_sets,
    compute_signatures,
)
from tests.helpers import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    random_words,
)


def lowest_connected(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts):
    """Map each document id to its cluster id by comparing every pair that shares a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        terms = (text or "").lower().split()
        shingle_counts[doc_id] = Counter(
            tuple(terms[i : i + 5]) for i in range(max(len(terms) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }

    def is_near_duplicate(pair):
        left, right = map(shingle_counts.get, pair)
        return 5 * (left & right).total() >= 4 * (left | right).total()

    return lowest_connected(texts, filter(is_near_duplicate, candidate_pairs))


def apply_random_edits(terms, seed, n_edits):
    edited = list(terms)
    for i in random.Random(seed).sample(range(len(terms)), n_edits):
        edited[i] = f"edit{seed}"
    return edited


@pytest.mark.parametrize(
    "n_elements, scale", [(1, 3.0), (20, 0.05), (20, 900.0), (5_000, 2.0)]
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(
    n_elements, scale
):
    weights = scale * np.random.default_rng(1).uniform(0.1, 1, (2, n_elements))
    elements = np.tile(np.arange(n_elements, dtype=np.uint64), 2)
    left, right = compute_signatures(
        WeightedSets(elements, weights.ravel(), np.full(2, n_elements)), 2_000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.04)


def test_signatures_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(1, 500),
        "la " * 300,
    ]
    batched = compute_signatures(build_shingle_sets(pa.array(texts), 5), 64)
    unbatched = [
        compute_signatures(build_shingle_sets(pa.array([text]), 5), 64)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = jobs.near_duplicates(spark, sample_dir).collect()
    assert {row.doc_id: row.class_id for row in rows} == brute_force_clusters(texts)
    assert sum(row.kept for row in rows) < len(set(texts.values()))


def test_finds_all_matches_in_large_buckets_with_small_tiles_and_no_broadcast(
    spark, settings
):
    settings({BROADCAST_BYTES.setting: 0, "spark.sql.shuffle.partitions": 4})
    # Most variants share buckets but are just below the similarity threshold; every fourth
    # has a near duplicate.
    variants = [
        apply_random_edits(random_words("base", 150), seed, 3) for seed in range(60)
    ]
    variants += [
        apply_random_edits(terms, 100 + seed, 2)
        for seed, terms in enumerate(variants[::4])
    ]
    chain = [random_words("chain", 150)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], 200 + seed, 2))
    # One pair is exactly at the threshold (40 of 50 shingles), the other just below (39 of 49).
    boundary_cases = [
        random_words("at", 54),
        random_words("at", 44),
        random_words("below", 53),
        random_words("below", 43),
    ]
    texts = [" ".join(terms) for terms in variants + chain + boundary_cases]
    rows = near_dedup.cluster_near_duplicates(
        make_documents_df(spark, texts), tile_bytes=40_000
    ).collect()
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert list(expected.values())[-4:] == [88, 88, 90, 91]


@pytest.fixture
def tile_rows(monkeypatch):
    """Return a list that records the tile row count of each pass as its tiles are built."""
    counts = []

    def record_row_count(build_tiles, *args):
        tiles_df = build_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    for name in ("_hub_tiles", "_leftover_tiles"):
        monkeypatch.setattr(
            near_dedup, name, partial(record_row_count, getattr(near_dedup, name))
        )
    return counts


def test_large_near_duplicate_cluster_scales_linearly(spark, tile_rows):
    texts = [
        " ".join(apply_random_edits(random_words("hot", 200), seed, 1))
        for seed in range(1_500)
    ]
    rows = near_dedup.cluster_near_duplicates(make_documents_df(spark, texts)).collect()
    assert {(row.class_id, row.class_size) for row in rows} == {(0, 1_500)}
    assert sum(tile_rows) < 3 * len(texts)


@pytest.mark.parametrize(
    "fewest_own_words", [14, 8], ids=["none alike", "the shortest alike"]
)
def test_texts_with_shared_passage_avoid_all_pairs_comparison(
    spark, tile_rows, fewest_own_words
):
    # The passage has 96 shingles, so two texts match if their suffixes total at most 24 words.
    counts = [fewest_own_words + doc_id % 30 for doc_id in range(1_500)]
    suffixes = [
        [f"own{doc_id}x{i}" for i in range(count)]
        for doc_id, count in enumerate(counts)
    ]
    texts = [
        " ".join(random_words("passage", 100) + suffix)
        for suffix in [*suffixes, suffixes[9] + ["more"]]
    ]
    rows = near_dedup.cluster_near_duplicates(
        make_documents_df(spark, texts), tile_bytes=100_000
    ).collect()
    expected = [
        0 if count + counts[0] <= 24 else doc_id for doc_id, count in enumerate(counts)
    ]
    assert [row.class_id for row in sorted(rows)] == [*expected, 9]
    assert sum(tile_rows) < 3 * len(texts)


def test_edge_cases_are_assigned_expected_clusters(spark, odd_corpus, odd_documents):
    rows = jobs.near_duplicates(spark, odd_corpus).collect()
    row_counts = Counter(tuple(row)[:4] for row in rows)
    assert len(rows) == len(odd_documents)
    expected = {
        (1_000, 1_000, 4, True): 1,
        (1_002, 1_000, 4, False): 1,
        (None, 1_000, 4, False): 1,
        (2_000, 2_000, 1, True): 1,
        (2_002, 3, 2, False): 1,
        (2_003, 2_003, 3, True): 3,
        (2_004, 2_004, 1, True): 2,
        (None, None, 2, True): 2,
        (None, 9, 2, False): 1,
    }
    assert {key: row_counts[key] for key in expected} == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100)] + [(250, i) for i in range(200, 300)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(220)]
    result_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    expected = lowest_connected(range(700), edges)
    assert sorted(result_df.collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]
