"""Tests for the quality and toxicity classifiers: held-out accuracy, components and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from matinee.limits import BROADCAST_BYTES
from matinee.llm import jobs, learning, quality, toxicity
from tests.helpers import read_rows, shuffled_rows
from tests.llm import corpora

CLASSIFIERS = [
    pytest.param(jobs.quality_scores, "quality", (3, 1), 0.5, id="quality"),
    pytest.param(jobs.toxicity_scores, "toxic", (4, 2), 0.3, id="toxicity"),
]


def is_held_out(doc_id, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]


@pytest.mark.parametrize("job, label, fold, threshold", CLASSIFIERS)
def test_held_out_error_is_at_most_half_of_majority_class_baseline(
    spark, sample_dir, job, label, fold, threshold
):
    labels_by_id = {
        row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")
    }
    rows = job(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(row.held_out == is_held_out(row.doc_id, fold) for row in rows)
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    predictions, labels = np.array(
        [(row.predicted, labels_by_id[row.doc_id]) for row in eval_rows]
    ).T
    assert (predictions != labels).sum() <= np.bincount(labels).min() / 2


@pytest.mark.parametrize("job, label, fold, threshold", CLASSIFIERS)
def test_edge_cases_are_scored_and_held_out_labels_do_not_leak(
    spark, odd_corpus, tmp_path, job, label, fold, threshold
):
    tables = corpora.edge_case_tables()
    rows = job(spark, odd_corpus).collect()
    assert len(rows) == len(tables["documents"])
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
    expected = [
        record[1 if label == "quality" else 2] for record in tables["labels"][:200]
    ]
    assert [row.score >= threshold for row in rows[:200]] == expected

    tables["labels"] = [
        (record[0], 0, 1) if is_held_out(record[0], fold) else record
        for record in tables["labels"]
    ]
    assert job(spark, corpora.write_data_dir(tmp_path, **tables)).collect() == rows


def test_detects_insult_at_end_of_long_text(spark, odd_corpus):
    texts = [corpora.LONG_TEXT, corpora.LONG_TEXT + " NITWIT!", None, "", "nit", "wit"]
    scores = corpora.apply(
        spark, texts, jobs.train_toxicity_model(spark, odd_corpus).score("text")
    )
    assert scores[0] < jobs.TOXIC_FROM < scores[1]
    assert scores[2] == scores[3] < jobs.TOXIC_FROM


def test_ngram_ratios_use_document_frequency(spark):
    # A unique arrow character makes each text distinct and is normalized to a space.
    texts = [
        letter + chr(0x2190 + i) + letter
        for i, letter in enumerate("a" * 30 + "b" * 90)
    ]
    train_df = corpora.make_documents_df(spark, texts).withColumn(
        "label", expr("int(doc_id < 30)")
    )
    # " a " and "a a" are in all 30 toxic texts, and " b " and "b b" in all 90 clean ones.
    toxic_fraction = (60 + 1) / (240 + 2)
    expected = [np.log(2 / (90 / (1 - toxic_fraction) + 2))] * 2 + [
        np.log((30 / toxic_fraction + 2) / 2)
    ] * 2
    assert sorted(toxicity.fit(train_df, sizes=[3]).ratios) == pytest.approx(expected)


@pytest.mark.parametrize("label", [0, 1])
def test_duplicate_training_rows_do_not_change_toxicity_model(spark, label):
    def make_text(seed, is_toxic):
        return " ".join(
            corpora.random_words(seed, 60) + [corpora.INSULTS[seed % 3]] * is_toxic
        )

    def fit_with_copies(n_copies):
        texts = [make_text(seed, seed % 5 == 0) for seed in range(200)]
        texts += [
            make_text(200, label) + " " + corpora.random_text(0, 500, "bb")
        ] * n_copies
        label_expr = expr(f"if(doc_id < 200, int(doc_id % 5 = 0), {label})")
        return toxicity.fit(
            corpora.make_documents_df(spark, texts).withColumn("label", label_expr)
        )

    baseline_model = fit_with_copies(1)
    model_with_duplicates = fit_with_copies(100)
    assert model_with_duplicates.cells.tolist() == baseline_model.cells.tolist()
    assert model_with_duplicates.ratios == pytest.approx(baseline_model.ratios)
    assert model_with_duplicates.weights == pytest.approx(baseline_model.weights)
    unseen_texts = [make_text(seed, seed % 2) for seed in range(300, 340)]
    scores = corpora.apply(spark, unseen_texts, model_with_duplicates.score("text"))
    assert [score >= jobs.TOXIC_FROM for score in scores] == [False, True] * 20


def test_feature_selection_keeps_all_significant_ngrams(spark):
    def get_ngram_hashes(texts):
        batches = toxicity._hash_ngrams(pa.array(texts), toxicity.NGRAM_SIZES)
        return np.concatenate([hashes for _, hashes in batches])

    passage = " ".join(str(number**3) for number in range(1_000))
    texts = [f"{passage} {corpora.random_text(seed, 5)}" for seed in range(20)]
    texts += [corpora.random_text(seed, 500, "bb") for seed in range(200)]
    train_df = corpora.make_documents_df(spark, texts).withColumn(
        "label", expr("int(doc_id < 20)")
    )
    significant_hashes = np.setdiff1d(
        get_ngram_hashes([passage]), get_ngram_hashes(texts[20:])
    )
    assert len(significant_hashes) > 10_000
    assert np.isin(significant_hashes, toxicity.fit(train_df).cells).all()


def test_context_vectors_sum_neighbour_index_vectors_within_document():
    texts = pa.array(["a b c a", "", "d, a"])
    bits = 8
    width = 16
    (actual,) = quality._sum_contexts(
        bits, width, 2, [pa.record_batch({"text": texts})]
    )
    (rows, doc_indices), entries = quality._hash_tokens_to_rows(
        texts, bits
    ), quality._build_index_entries(bits, width)
    expected = np.zeros((2**bits, width))
    for i, j in np.ndindex(len(rows), len(rows)):
        if 0 < abs(i - j) <= 2 and doc_indices[i] == doc_indices[j]:
            expected[rows[i], entries[0][:, rows[j]]] += entries[1][:, rows[j]]
    assert (np.column_stack(actual.columns[1:]) == expected[expected.any(axis=1)]).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(margins)) < learning.sigmoid(margins)).astype(int)
    assert quality.fit_temperature(3 * margins, labels) == pytest.approx(3, rel=0.1)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    train_df = spark.range(900).selectExpr(
        "id % 300 AS doc_id", "string(id) AS text", "1 AS label"
    )
    samples = [
        sorted(
            learning.bounded_sample(train_df.repartition(n_partitions), 50).collect()
        )
        for n_partitions in (1, 5)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_minimise_solves_ill_conditioned_quadratic():
    scales = np.geomspace(1, 1_000, 20)
    target = np.arange(20.0)

    def objective(point):
        return scales @ (point - target) ** 2 / 2, scales * (point - target)

    solution = learning.minimise(
        objective, np.zeros(20), max_steps=1_000, tolerance=1e-12
    )
    assert solution == pytest.approx(target, abs=1e-3)


def test_ngrams_are_independent_of_batching_and_window_boundaries(monkeypatch):
    def get_ngram_sets(texts):
        ngram_sets = [set() for _ in texts]
        for doc_indices, hashes in toxicity._hash_ngrams(pa.array(texts), (1, 3, 6)):
            for doc_index, ngram_hash in zip(
                doc_indices[hashes > 0], hashes[hashes > 0]
            ):
                ngram_sets[doc_index].add(ngram_hash)
        return ngram_sets

    texts = ["abcdefgh", "", "x", "ijklm nop"]
    unbatched = [get_ngram_sets([text])[0] for text in texts]
    assert [len(hashes) for hashes in unbatched] == [9 + 8 + 5, 1, 2 + 1, 9 + 9 + 6]
    monkeypatch.setattr(toxicity, "_WINDOW", 5)
    assert get_ngram_sets(texts) == unbatched


def test_only_sampled_texts_are_shuffled_when_labels_exceed_broadcast_limit(
    spark, odd_corpus, settings
):
    settings({BROADCAST_BYTES.setting: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    tables = (
        jobs.read_table(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    sample_df = learning.bounded_sample(learning.join_labels(*tables, "toxic"), 5)
    # Each of the few exchanges shuffles only the five sampled rows, out of more than 200.
    assert shuffled_rows(spark, sample_df.collect) <= 4 * 5
