"""Tests for the masked language model: gradients, probabilities and training results."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jobs, pseudo_likelihood
from matinee.llm.hashing import SpanHasher
from matinee.llm.window_network import RowGradient, NetworkShape, WindowNetwork
from tests.llm.corpora import apply, make_documents_df

SMALL_SHAPE = NetworkShape(reach=2, width=8, hidden=16, branches=6)


def sequential_text(seed, length=40):
    """Generate text in which every word is predictable from its neighbours."""
    return " ".join(f"w{(seed + i) % 20}" for i in range(length))


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents_df(
        spark, [sequential_text(seed, 30 + seed % 37) for seed in range(600)]
    ).repartition(2)
    return pseudo_likelihood.fit(corpus_df, SMALL_SHAPE, batch_tokens=64)


def to_dense(gradient, param):
    if not isinstance(gradient, RowGradient):
        return gradient
    dense = np.zeros_like(param)
    dense[gradient.rows] = gradient.slopes
    return dense


@pytest.mark.parametrize("n", [9, 40])
def test_gradients_match_finite_differences(n):
    rng = np.random.default_rng(0)
    initial = WindowNetwork.from_counts(
        np.ones(n), NetworkShape(reach=1, width=2, hidden=3, branches=3)
    )
    network = initial._make(rng.normal(0, 0.5, param.shape) for param in initial)
    contexts = rng.integers(n, size=(30, 2))
    targets = rng.integers(n, size=30)
    loss = -network.log_probabilities(contexts, targets).sum()
    for param, gradient in zip(network, network.gradients(contexts, targets)):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            numerical_grad = (
                -network.log_probabilities(contexts, targets).sum() - loss
            ) / 1e-6
            param[index] -= 1e-6
            assert to_dense(gradient, param)[index] == pytest.approx(
                numerical_grad, abs=1e-3
            )


@pytest.mark.parametrize("n", [36, 37, 5_000])
def test_probabilities_initialize_from_counts_and_sum_to_one_for_any_vocab_size(n):
    rng = np.random.default_rng(0)
    counts = 1 / np.arange(1, n + 1)
    initial = WindowNetwork.from_counts(counts, SMALL_SHAPE)
    randomized = initial._make(rng.normal(0, 0.5, param.shape) for param in initial)
    batch = np.tile([0, 3, 5, 7], (n, 1)), np.arange(n)
    assert np.exp(initial.log_probabilities(*batch)) == pytest.approx(
        counts / counts.sum(), rel=1e-4
    )
    assert np.exp(randomized.log_probabilities(*batch)).sum() == pytest.approx(1)


def test_penalizes_wrong_language_words_outside_top_thousand_tokens(spark):
    rng = random.Random(0)

    def make_text(languages):
        return " ".join(f"{language}{rng.randrange(1_000)}" for language in languages)

    common_words = " ".join(f"c{number}" for number in range(1_000))
    texts = [f"{common_words} {i}" for i in range(150)] + [
        make_text(lang * 100) for lang in "ab" * 1_000
    ]
    model = pseudo_likelihood.fit(
        make_documents_df(spark, texts).repartition(2), batch_tokens=512
    )
    monolingual, mixed = apply(
        spark, [make_text("a" * 600), make_text("aab" * 200)], model.score("text")
    )
    assert (
        monolingual["log_likelihood"] - monolingual["unigram_log_likelihood"]
        > 0.3 * 600
    )
    assert mixed["log_likelihood"] < mixed["unigram_log_likelihood"]


def test_frequent_tokens_get_unique_symbols_and_rare_tokens_back_off_to_suffixes(spark):
    texts = (
        ["walking ing"] * 5 + [f"{stem}ing {stem}ung" for stem in "bcdfg"] + ["odd one"]
    )
    model = pseudo_likelihood._init_unigram_model(
        make_documents_df(spark, texts).select("text"), SMALL_SHAPE, min_count=5
    )
    entries, _ = model.vocabulary.entries(
        pa.array(["walking ing bing bung odd zing unseen"])
    )
    assert len(set(model.symbols[entries[:5]])) == 5
    assert entries[5:].tolist() == entries[[2, 4]].tolist()
    unigram_probs = np.exp(model.log_share_of_corpus[entries[:5]])
    assert unigram_probs == pytest.approx(np.array([5, 5, 1, 1, 1]) / 22, rel=0.01)


def test_suffixes_are_hashed_only_for_unknown_tokens(model, monkeypatch):
    hash_spans, n_spans = SpanHasher.__call__, []

    def record_span_count(hasher, starts, ends):
        n_spans.append(len(starts))
        return hash_spans(hasher, starts, ends)

    monkeypatch.setattr(SpanHasher, "__call__", record_span_count)
    model.vocabulary.entries(pa.array([sequential_text(0, 100), "never seen"]))
    assert n_spans == [102, 2]


def test_duplicate_row_gradients_accumulate_in_order_without_sorting(monkeypatch):
    rng = np.random.default_rng(0)
    expected = np.zeros((300, 3), np.float32)
    rows = rng.integers(300, size=1_000)
    row_grads = rng.standard_normal((1_000, 3), np.float32)
    np.add.at(expected, rows, row_grads)
    with monkeypatch.context() as patch:
        patch.delattr(np, "sort")
        gradient = RowGradient.summed(rows, row_grads, len(expected))
    assert sorted(gradient.rows) == sorted(set(rows))
    assert np.array_equal(to_dense(gradient, expected), expected)


def test_token_probabilities_sum_to_one_for_fixed_context(model):
    symbols = np.arange(SMALL_SHAPE.branches**2)
    symbol_log_probs = model.network.log_probabilities(
        np.tile([0, 3, 5, 7], (len(symbols), 1)), symbols
    )
    token_probs = np.exp(
        symbol_log_probs[model.symbols] + model.log_share_of_symbol, dtype=np.float64
    )
    assert token_probs.sum() == pytest.approx(1, abs=1e-4)


def test_context_window_is_bidirectional_and_excludes_target_and_other_documents(model):
    entries = np.argsort(model.symbols, kind="stable")[:5]
    contexts, targets = model.windows(entries, np.array([3, 0, 2]))
    assert targets.tolist() == [1, 2, 3, 4, 5]
    expected = [[0, 0, 2, 3], [0, 1, 3, 0], [1, 2, 0, 0], [0, 0, 5, 0], [0, 4, 0, 0]]
    assert contexts.tolist() == expected


def test_unseen_fluent_text_scores_higher_than_shuffled_text(spark, model):
    fluent_text = sequential_text(3, 200)
    shuffled_text = " ".join(random.Random(0).sample(fluent_text.split(), 200))
    fluent, shuffled, unknown = apply(
        spark, [fluent_text, shuffled_text, "never seen"], model.score("text")
    )
    assert fluent["n_tokens"] == 200
    assert fluent["unigram_log_likelihood"] == pytest.approx(
        shuffled["unigram_log_likelihood"]
    )
    assert fluent["log_likelihood"] > -0.5 * 200
    assert shuffled["log_likelihood"] < shuffled["unigram_log_likelihood"]
    assert -math.inf < unknown["log_likelihood"] < -20


def test_network_outperforms_unigram_baseline_on_sample(spark, sample_dir):
    scores = jobs.likelihood_scores(spark, sample_dir).toPandas()
    gain = scores.log_likelihood.sum() - scores.unigram_log_likelihood.sum()
    assert gain / scores.n_tokens.sum() > 0.2


def test_edge_cases_are_scored_without_truncation(spark, odd_corpus, odd_documents):
    rows = jobs.likelihood_scores(spark, odd_corpus).collect()
    assert len(rows) == len(odd_documents)
    assert all(-math.inf < row.log_likelihood <= 0 for row in rows)
    scores_by_id = {row.doc_id: tuple(row)[1:] for row in rows}
    assert scores_by_id[1_000] == scores_by_id[1_001] == (0, 0, 0, None)
    assert scores_by_id[2_000][0] == 150_000
