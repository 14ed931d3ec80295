"""Tests for the digest index: reference SQL parity, incremental batches and the query plan."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.limits import BROADCAST_BYTES
from matinee.llm import jobs, jobs_sql
from matinee.llm.exact_dedup import DigestIndex
from matinee.llm.verdicts import filter_retained_documents, text_digest
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df

SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_exact_duplicates_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(jobs_sql.EXACT_DUPLICATES))
    assert_same_rows(jobs.exact_duplicates(spark, folder), expected)


def test_index_persists_across_batches_and_replay_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")

    def add_batch(rows, n_buckets):
        result_df = DigestIndex(spark, path, n_buckets).add(
            spark.createDataFrame(rows, SCHEMA)
        )
        return sorted(tuple(row)[:4] for row in result_df.collect())

    first_batch = [(1, "a"), (2, "a"), (3, "A")]
    second_batch = [(7, "a"), (8, "b"), (9, "b")]
    assert add_batch(first_batch, 3) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    expected = [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    assert add_batch(second_batch, 5) == expected
    assert add_batch(second_batch, 5) == expected
    index = DigestIndex(spark, path)
    assert index.n_buckets == 3
    assert sorted(
        row.keep_id for row in spark.read.parquet(index.folder).collect()
    ) == [2, 3, 9]


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path):
    documents_df = make_documents_df(spark, [str(number) for number in range(200)])
    index = DigestIndex(spark, str(tmp_path), 4)
    index.add(documents_df)
    digests_per_file = [
        pq.read_table(path)["digest"] for path in tmp_path.glob("*/*.parquet")
    ]
    assert len(digests_per_file) == 4
    assert all(
        digests.to_pylist() == sorted(digests.to_pylist())
        for digests in digests_per_file
    )
    with index.as_table() as table_name:
        unseen_df = index.unseen(documents_df.select(text_digest()), table_name)
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_deduplicates_hot_key_and_repeated_rows_without_broadcast(
    spark, tmp_path, settings
):
    settings({BROADCAST_BYTES.setting: 0})
    rows = [(i, "hot" if i % 3 == 0 else str(i)) for i in range(300)] + [(1, "1")] * 100
    documents_df = spark.createDataFrame(rows, SCHEMA)
    deduped_df = filter_retained_documents(
        documents_df, DigestIndex(spark, str(tmp_path)).add(documents_df)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        i for i in range(300) if i % 3 or i == 297
    ]
