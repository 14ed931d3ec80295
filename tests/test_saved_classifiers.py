"""Saved classifiers score incoming pages without needing the training data."""

from collections import Counter

import numpy as np
import pytest

from matinee.plans import classifiers, saved_classifiers
from matinee.plans.inputs_sql import NEW_CELLS
from matinee.plans.saved_classifiers_sql import LINEAR_AND_BAYES_PREDICTIONS
from matinee.sources.published import read_table
from tests import brute_force
from tests.helpers import add_rows, query_duckdb, assert_same_rows

_NEW_POINTS = (
    f"WITH {NEW_CELLS} SELECT list(value ORDER BY slot) FROM new_cells GROUP BY line_no"
)


def _add_page_lines(data_dir, *pages):
    lines = [
        (line_no, None, "u\tr\tb\t" + "\t".join(page))
        for line_no, page in enumerate(pages)
    ]
    return add_rows(data_dir, "page_lines", lines)


def test_predictions_match_reference_sql_and_decision_paths(spark, data_dir):
    result_df = saved_classifiers.apply_saved_classifiers(spark, data_dir)
    expected = query_duckdb(data_dir, LINEAR_AND_BAYES_PREDICTIONS)
    assert_same_rows(result_df.select(*expected.column_names), expected)

    features, labels = brute_force.points(data_dir)
    pages = query_duckdb(data_dir, f"{_NEW_POINTS} ORDER BY line_no")[0].to_pylist()
    for page, row in zip(pages, sorted(result_df.collect()), strict=True):
        indices = [int(name[1:]) for name in row.path_features]
        thresholds = row.path_thresholds
        same_branch = (features[:, indices] <= thresholds) == (
            np.take(page, indices) <= thresholds
        )
        assert 1 <= len(indices) <= 5
        assert row.decision_tree == (labels[same_branch.all(axis=1)].mean() > 0.5)


def test_each_classifier_is_evaluated_on_labeled_incoming_pages(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "out")
    pos_page = ("?", "9", *["0"] * 21)
    neg_page = ("?", "0", "9", *["0"] * 20)
    training_rows = [
        (1, "u", "r", "b", *pos_page, "1"),
        (2, "u", "r", "b", *neg_page, "0"),
    ]
    training_dir = add_rows(tmp_path / "training", "labeled_pages", training_rows)
    classifiers.classifier_comparison_run(spark, training_dir, model=model_dir)
    pages = [
        (*pos_page, "1"),
        (*pos_page, "0"),
        (*neg_page, "0"),
        (*neg_page, '"0"'),
        (*neg_page, "?"),
    ]
    saved_classifiers.predict_with_classifiers(
        spark, _add_page_lines(tmp_path, *pages), model_dir, output_dir
    )
    metric_counts = Counter(
        row[1:] for row in read_table(spark, output_dir, "quality").collect()
    )
    assert list(metric_counts.items()) == [
        ((4, 1, 1, 0, 2, 0.75, 0.75, pytest.approx(5 / 6)), 4)
    ]


def test_predict_raises_when_saved_classifiers_are_missing(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        saved_classifiers.predict_with_classifiers(spark, odd_dir, str(tmp_path))
