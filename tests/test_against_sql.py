"""Check that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from matinee.cli import JOBS
from tests.helpers import query_duckdb, assert_same_rows, get_reference_sql

JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_reference_sql(job))


def _assert_matches_sql(spark, job_name, data_dir):
    assert_same_rows(
        JOBS[job_name](spark, data_dir),
        query_duckdb(data_dir, get_reference_sql(JOBS[job_name])),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    _assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name", ["age_distribution", "movie_age_distribution", "user_rating_counts"]
)
def test_report_sort_order_matches_reference_sql(spark, odd_dir, name):
    expected = query_duckdb(odd_dir, get_reference_sql(JOBS[name]))[0].to_pylist()
    assert [row[0] for row in JOBS[name](spark, odd_dir).collect()] == pytest.approx(
        expected
    )
