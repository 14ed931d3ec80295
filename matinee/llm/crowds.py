"""Candidate pruning for buckets that are oversized only because their texts share a passage.

A shingle is *private* if it occurs in only one candidate cluster, so it cannot contribute to any
overlap between clusters. If two texts have private-to-shared weight ratios ``a`` and ``b``, their
similarity is therefore at most ``1 / (1 + a + b)``. Aggregating the candidates' shingles gives
this ratio for every text and eliminates most candidates without any pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

from matinee.llm.dart_minhash import build_shingle_sets
from matinee.llm.texts import run_indices, iter_text_chunks
from matinee.operators.lookup import join_lookup
from matinee.workspace import materialize

_SHINGLES_SCHEMA = "node bigint, component bigint, shingle bigint, weight bigint"

# Prevents floating-point rounding from pruning a text whose bound equals the threshold.
_ROUNDING_TOLERANCE = 1e-9


def _explode_shingles(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], n_words)
        rows = chunk.select(["node", "component"]).take(run_indices(shingle_sets.sizes))
        rows = rows.append_column(
            "shingle", pa.array(shingle_sets.elements.view("int64"))
        )
        yield rows.append_column("weight", pa.array(shingle_sets.weights))


def _compute_private_weight_ratios(texts: DataFrame, n_words: int) -> DataFrame:
    """Compute ``private``, the private-to-shared weight ratio per ``node``; null if none shared."""
    shingles = texts.mapInArrow(partial(_explode_shingles, n_words), _SHINGLES_SCHEMA)
    is_shared = (F.min("component") < F.max("component")).alias("common")
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(is_shared).filter("common")
    )
    ratio = try_divide(F.sum("weight"), F.sum(when(col("common"), col("weight")))) - 1
    flagged_shingles = join_lookup(
        shingles, shared_shingles, "shingle", keys_like=shingles
    )
    return materialize(flagged_shingles.groupBy("node").agg(ratio.alias("private")))


def prune_candidates(
    members: DataFrame, texts: DataFrame, n_words: int, threshold: float
) -> DataFrame:
    """Keep members that could meet the threshold with another cluster, assigning each a ``group``.

    Members in the same bucket and group do not need to be compared. ``members`` has ``bucket``,
    ``node``, ``component`` (the cluster id) and the bucket's ``dominant`` cluster, if any.
    ``texts`` has the ``text`` of each node.
    """
    member_texts = members.select("node", "component").distinct().join(texts, "node")
    ratios = _compute_private_weight_ratios(
        materialize(member_texts.select("node", "component", "text")), n_words
    )
    # Upper bound on the sum of the ratios of two near-duplicates.
    max_ratio_sum = 1 / threshold - 1 + _ROUNDING_TOLERANCE
    ratio = col("private")
    candidates = join_lookup(
        members,
        ratios.filter(ratio <= max_ratio_sum),
        "node",
        "inner",
        keys_like=members,
    )
    dominant_members = candidates.filter(col("component") == col("dominant"))
    min_ratios = materialize(
        dominant_members.groupBy("bucket").agg(F.min(ratio).alias("least"))
    )
    # These members cannot meet the threshold with each other or with the dominant cluster.
    is_distant = ratio > greatest(lit(max_ratio_sum / 2), max_ratio_sum - col("least"))
    group = when(is_distant, coalesce("dominant", lit(-1))).otherwise(col("component"))
    grouped = join_lookup(
        candidates, min_ratios, "bucket", keys_like=members
    ).withColumn("group", group)
    return materialize(grouped.drop("private", "least", "dominant"))
