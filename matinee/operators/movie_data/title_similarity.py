"""Exact top-k title similarity without a full self-join on shared terms.

A term like "The" appears in a fixed fraction of titles, so the number of pairs sharing
a term is quadratic in the catalogue size. However, among the titles containing a given
set of terms, only the ``k + 1`` shortest can be in the top ``k`` of a title with which
they share exactly that set. Each title therefore enumerates its term subsets and is
compared only with those *candidates* for each subset, which scales linearly.

Subsets are enumerated only for a title's few most frequent terms, its *tail*. This covers
every pair whose rarest shared term is in both tails. The remaining pairs share a term
from the *head* (the rarer terms) of a long title. They are found by a prefix-filtered join
(Xiao et al., "Top-k Set Similarity Joins", 2009), which prunes pairs that cannot beat
the current matches and counts the remaining overlaps in tiles, so no pair is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from matinee.functions.text import distinct_title_terms
from matinee.operators.lookup import join_lookup
from matinee.operators.ordering import first_rows
from matinee.operators.search.neighbours import COSINE_DECIMALS
from matinee.operators.search.overlaps import find_top_overlaps
from matinee.operators.stacking import union_all
from matinee.workspace import materialize, run_concurrently

TAIL_TERMS = 8

_PAIR = ("id", "size", "other", "other_size")
_ROUNDING = 10.0**-COSINE_DECIMALS


def find_similar_titles(movies: DataFrame, k: int) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by cosine similarity of title term sets.

    Only movies that share a term are matched, and ties go to the smaller id. Returns
    ``item_id``, ``position``, ``similar_id`` and ``cosine``.
    """
    normalized_title = array_join(distinct_title_terms(col("title")), " ")
    titles = materialize(
        movies.select(col("item_id").alias("id"), normalized_title.alias("wording"))
    )
    titles = titles.filter(col("wording") != "")
    # Among titles with identical terms, only the first k + 1 can appear in any top k.
    capped_titles = materialize(
        first_rows(titles, ["wording"], ["id"], k + 1, "copy_no")
    )
    matches, duplicate_matches = run_concurrently(
        movies.sparkSession,
        lambda: _match_term_sets(materialize(_find_shared_terms(capped_titles)), k),
        lambda: _match_excess_duplicates(titles, capped_titles, k),
    )
    return matches.union(duplicate_matches).toDF(
        "item_id", "position", "similar_id", "cosine"
    )


def _match_term_sets(term_sets: DataFrame, k: int) -> DataFrame:
    matches = _top_k_by_cosine(_overlaps_with_leaders(term_sets, k), k)
    max_size, max_shared_terms = term_sets.select(
        F.max("size"), F.max(F.size("terms"))
    ).first()
    if (max_shared_terms or 0) > TAIL_TERMS:
        matches = materialize(matches)
        probes = _build_probe_entries(
            term_sets, matches.filter(col("position") == k), max_size
        )
        prefix_overlaps = find_top_overlaps(
            term_sets,
            materialize(_assign_join_keys(probes, _build_index_entries(term_sets, k))),
            k,
        )
        known_overlaps = matches.select(*_PAIR, "overlap")
        pairs = (
            known_overlaps.unionByName(prefix_overlaps)
            .repartition("id")
            .groupBy(*_PAIR)
        )
        matches = _top_k_by_cosine(pairs.agg(F.max("overlap").alias("overlap")), k)
    return matches.select("id", "position", "other", "cosine")


def _cosine(overlap: Column, other_size: str = "other_size") -> Column:
    return overlap / expr(f"sqrt(double(size) * {other_size})")


def _top_k_by_cosine(overlaps: DataFrame, k: int) -> DataFrame:
    scored = overlaps.withColumn("cosine", _cosine(col("overlap")))
    quantized_cosine = floor(col("cosine") * 10**COSINE_DECIMALS + 0.5)
    return first_rows(scored, ["id"], [quantized_cosine.desc(), "other"], k)


def _find_shared_terms(titles: DataFrame) -> DataFrame:
    """Return each title's ``size`` and the ``terms`` it shares with other titles, rarest first."""
    title_terms = titles.select("id", split("wording", " ").alias("terms")).select(
        "id", F.size("terms").alias("size"), explode("terms").alias("term")
    )
    frequencies = materialize(
        title_terms.groupBy("term").count().filter(col("count") > 1)
    )
    # Each row later explodes into many subsets, so small partitions must not be coalesced here.
    n_partitions = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        join_lookup(title_terms, frequencies, "term", "inner", keys_like=title_terms)
        .repartition(n_partitions, "id")
        .groupBy("id", "size")
        .agg(sort_array(collect_list(struct("count", "term")))["term"].alias("terms"))
    )


def _explode_subsets(term_sets: DataFrame) -> DataFrame:
    """Return one row per title and ``subset`` of its tail, with the subset size in ``tail_terms``.

    Each head term is also emitted on its own, with ``tail_terms`` set to 0. Those rows only
    provide good initial matches between long titles.
    """
    tail_size = f"least(size(terms), {TAIL_TERMS})"
    selected_terms = ", ".join(
        f"IF(bit_get(mask, {bit}) = 1, get(terms, size(terms) - {bit + 1}), NULL)"
        for bit in range(TAIL_TERMS)
    )
    masks = term_sets.selectExpr(
        "*", f"explode(sequence(1, shiftleft(1, {tail_size}) - 1)) AS mask"
    )
    tail_subsets = masks.selectExpr(
        "id", "size", f"concat_ws(' ', {selected_terms})", "bit_count(mask)"
    )
    head_terms = term_sets.selectExpr(
        "id", "size", f"explode(slice(terms, 1, size(terms) - {tail_size}))", "0"
    )
    return tail_subsets.union(head_terms).toDF("id", "size", "subset", "tail_terms")


def _overlaps_with_leaders(term_sets: DataFrame, k: int) -> DataFrame:
    """Return a lower bound on each title's overlap with the candidates for its subsets.

    A subset's candidates (``leaders``) are its ``k + 1`` shortest titles. The bound is exact
    where it matters: a true match is a candidate for exactly the subset that the pair shares.
    """
    subsets = _explode_subsets(term_sets)
    join_keys = ["subset", "tail_terms"]
    candidate = struct(col("id").alias("other"), col("size").alias("other_size"))
    candidates = materialize(
        first_rows(subsets, join_keys, ["size", "id"], k + 1)
        .groupBy(*join_keys)
        .agg(collect_list(candidate).alias("leaders"))
        .filter(F.size("leaders") > 1)
    )
    # A full candidate list guarantees k matches at least as similar as its longest title.
    tail_overlap = col("tail_terms")
    in_head = col("tail_terms") == 0
    lower_bound = when(
        F.size("leaders") > k, _cosine(tail_overlap, "array_max(leaders.other_size)")
    )
    threshold = (
        F.max(lower_bound.otherwise(0.0)).over(Window.partitionBy("id")) - _ROUNDING
    )
    return (
        join_lookup(subsets, candidates, join_keys, "inner", keys_like=subsets)
        .withColumn("bar", threshold)
        .select("id", "size", "tail_terms", "bar", inline("leaders"))
        .filter(
            (col("id") != col("other"))
            & (in_head | (_cosine(tail_overlap) >= col("bar")))
        )
        .groupBy(*_PAIR)
        .agg((F.max(tail_overlap) + count_if(in_head)).alias("overlap"))
    )


def _build_probe_entries(
    term_sets: DataFrame, kth_matches: DataFrame, max_size: int
) -> DataFrame:
    """Return each ``term`` and ``size_class`` in which a match could reach a title's threshold.

    The threshold (``bar``) is the cosine of the title's current k-th match. Two titles can
    share no more terms than either has remaining (``left``) from their rarest shared term
    onwards. This bounds their cosine, and therefore the candidate sizes to probe.
    """
    threshold = coalesce(col("cosine") - _ROUNDING, lit(0.0))
    kth_match = struct("cosine", "other").alias("last")
    entries = (
        term_sets.join(kth_matches.select("id", "cosine", kth_match), "id", "left")
        .select(
            "id",
            "size",
            "terms",
            threshold.alias("bar"),
            "last",
            F.size("terms").alias("n_terms"),
        )
        .select(
            "id",
            "size",
            "bar",
            "last",
            "n_terms",
            posexplode("terms").alias("at", "term"),
        )
        .withColumn("left", col("n_terms") - col("at"))
    )
    min_overlap = col("bar") ** 2 * col("size")
    min_match_size = greatest(min_overlap, lit(1.0))
    max_match_size = least(try_divide(col("left") ** 2, min_overlap), lit(max_size))
    size_classes = explode(
        sequence(_size_class(min_match_size), _size_class(max_match_size))
    ).alias("size_class")
    return entries.filter(min_match_size <= max_match_size).select(
        "term", size_classes, "id", "left", "bar", "last"
    )


def _build_index_entries(term_sets: DataFrame, k: int) -> DataFrame:
    """Index by ``term`` the titles that could match when it is the pair's rarest shared term.

    Only the suffix starting at that term can be shared. Among titles with the same suffix,
    such as the parts of a long series, only the ``k + 1`` shortest are needed.
    """
    entries = term_sets.select("*", posexplode("terms").alias("at", "term")).selectExpr(
        "term",
        "id",
        "size",
        "size(terms) - at AS left",
        "unhex(sha2(array_join(slice(terms, at + 1, size(terms)), ' '), 256)) AS rest",
    )
    candidates = first_rows(entries, ["rest"], ["size", "id"], k + 1)
    return candidates.select(
        "term", _size_class("size").alias("size_class"), "id", "left"
    )


def _assign_join_keys(probes: DataFrame, index_entries: DataFrame) -> DataFrame:
    """Union probe and index entries, with a ``key`` that matches if the term is in either head."""
    in_head = col("left") > TAIL_TERMS
    head_flags = when(in_head, lit([True, False])).otherwise(lit([True]))
    entries = [
        probes.withColumn("from_head", explode(head_flags)).withColumn(
            "seeks", lit(True)
        ),
        index_entries.withColumns({"from_head": in_head, "seeks": lit(False)}),
    ]
    join_key = xxhash64("term", "size_class", "from_head").alias("key")
    return union_all(entries).select(join_key, "id", "seeks", "left", "bar", "last")


def _size_class(size: Column | str) -> Column:
    return floor(log2(size))


def _match_excess_duplicates(
    titles: DataFrame, capped_titles: DataFrame, k: int
) -> DataFrame:
    """Match each duplicate excluded from ``capped_titles`` to the first ``k`` identical titles."""
    duplicate_groups = materialize(
        capped_titles.groupBy("wording")
        .agg(sort_array(collect_list("id")).alias("firsts"))
        .filter(F.size("firsts") > k)
    )
    return (
        join_lookup(titles, duplicate_groups, "wording", "inner", keys_like=titles)
        .filter(col("id") > array_max("firsts"))
        .select("id", posexplode(F.slice("firsts", 1, k)))
        .select("id", col("pos") + 1, "col", lit(1.0))
    )
