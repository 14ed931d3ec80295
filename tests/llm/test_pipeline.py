"""Tests for the pipeline stages on edge-case rows, and for every job on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from matinee.cli import main
from matinee.llm import jobs
from matinee.sources.published import read_table


def test_each_stage_removes_expected_rows_and_preserves_schema(
    spark, odd_corpus, tmp_path
):
    chunks = corpus_pipeline.run(spark, odd_corpus, str(tmp_path)).collect()
    input_df, removed = jobs.read_table(spark, odd_corpus, "documents"), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = read_table(spark, str(tmp_path), name)
        assert output_df.schema == input_df.schema
        input_rows, output_rows = Counter(input_df.collect()), Counter(
            output_df.collect()
        )
        assert output_rows <= input_rows
        removed[name], input_df = (
            Counter(row.doc_id for row in (input_rows - output_rows).elements()),
            output_df,
        )

    assert removed["toxicity"] == Counter(range(0, 200, 5))
    ids_without_letters = {None, 1_000, 1_001, 1_002, 1_004}
    assert (
        ids_without_letters <= set(removed["language"]) <= {None, *range(1_000, 1_010)}
    )
    assert removed["exact_dedup"] == {1: 1, 2_003: 2, None: 2}
    assert removed["near_dedup"] == {2_002: 1}
    packed_ids = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert packed_ids == Counter(row.doc_id for row in input_df.collect())


@pytest.mark.parametrize("name", jobs.__all__)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert getattr(jobs, name)(spark, empty_corpus).collect() == []


def test_pipeline_returns_no_rows_for_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_job_runs_from_cli(spark, odd_corpus, odd_documents, tmp_path):
    commands = {name: getattr(jobs, name) for name in jobs.__all__}
    output_path = str(tmp_path / "saved")
    main(
        [
            "token_round_trip",
            "--data-dir",
            odd_corpus,
            "--save",
            output_path,
            "--show",
            "0",
        ],
        commands,
    )
    assert spark.read.parquet(output_path).count() == len(odd_documents)
