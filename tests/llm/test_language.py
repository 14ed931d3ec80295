"""Tests for language identification: held-out accuracy, spans and Viterbi decoding."""

from itertools import product

import numpy as np
import pytest

from matinee.llm import jobs, language
from tests.helpers import read_rows
from tests.llm.corpora import SYLLABLES, apply, random_text


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (random_text(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(10)
    ]
    rows += [(None, "aa"), ("ka ri", None), ("123", "digits")]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(examples):
    return language.fit(examples)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = jobs.languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus, odd_documents):
    rows = jobs.languages(spark, odd_corpus).collect()
    has_letter = [any(map(str.isalpha, text or "")) for _, text, _ in odd_documents]
    assert [row.lang_pred != "und" for row in rows] == has_letter
    assert {row.lang_pred for row in rows} == {"aa", "bb", "und"}
    assert all(0 <= row.score <= 1 for row in rows)


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    segments = [
        (random_text("x", 30, "aa"), "aa"),
        (random_text("y", 60, "bb"), "bb"),
        ("дани", "cc"),
    ]
    segments.append((random_text("z", 10, "aa"), "aa"))
    text = "😀 " + ". ".join(segment for segment, _ in segments)
    (result,) = apply(spark, [text], model.identify("text"))
    assert [
        (text[span["start"] : span["end"]], span["lang"]) for span in result["spans"]
    ] == segments
    letter_fraction = sum(map(str.isalpha, segments[1][0])) / sum(
        map(str.isalpha, text)
    )
    assert (result["lang"], result["score"]) == ("bb", pytest.approx(letter_fraction))


def test_single_loanword_does_not_split_span_and_unknown_scripts_score_zero(
    spark, model
):
    loanword_text = f"{random_text(1, 20)} verlichkeit {random_text(2, 20)}"
    loanword, greek, no_letters = apply(
        spark, [loanword_text, "αβγ δε", " 1 "], model.identify("text")
    )
    assert model.languages == ("aa", "bb", "cc")
    assert loanword["spans"] == [{"start": 0, "end": len(loanword_text), "lang": "aa"}]
    assert (greek["lang"], greek["score"]) == ("aa", 0)
    assert no_letters == {"lang": "und", "score": 0, "spans": []}


def test_empty_model_returns_undetermined_and_too_many_languages_raises(
    spark, examples
):
    untrained_expr = language.fit(examples.limit(0)).identify("text")
    assert apply(spark, ["ka"], untrained_expr) == [
        {"lang": "und", "score": 0, "spans": []}
    ]
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit(examples, max_languages=2)


def test_viterbi_matches_exhaustive_search():
    counts = np.array([3, 0, 7, 1, 7, 5, 0])
    penalty = 1.0
    scores = (
        np.random.default_rng(0).normal(0, 1.5, (counts.sum(), 3)).astype(np.float32)
    )
    expected = []
    for rows in np.split(scores, np.cumsum(counts)[:-1]):
        paths = list(product(range(3), repeat=len(rows)))
        path_scores = [
            sum(row[state] for row, state in zip(rows, path))
            - penalty * np.count_nonzero(np.diff(path))
            for path in paths
        ]
        expected += paths[np.argmax(path_scores)]
    assert language.viterbi(scores, counts, penalty).tolist() == expected
