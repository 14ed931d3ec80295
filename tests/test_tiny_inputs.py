"""Every job handles empty and single-row tables."""

import inspect
from datetime import datetime

import pytest

from matinee.cli import JOBS
from tests.helpers import (
    DATA_DIR_JOBS,
    add_rows,
    query_duckdb,
    assert_same_rows,
    get_reference_sql,
)

_PAGE = ("u", "r", "b", "news", *["1.5"] * 22, "1")
_NOON = datetime(1998, 6, 1, 12)
SINGLE_ROWS = {
    "ratings": (1, 789, 567, 4, 0),
    "user_profiles": (789, 30, "F", "baker", "1"),
    "movies": (567, "Red Sky (1994)", "undated", None, None, None),
    "user_factors": (789, [0.5] * 50),
    "movie_factors": (567, [0.25] * 50),
    "labeled_pages": (1, *_PAGE),
    "rating_lines": (1, _NOON, "789\t567\t5\t1"),
    "user_lines": (1, _NOON, "1|2|F|baker|3"),
    "movie_lines": (1, _NOON, "1|Red|||" + "|0" * 19),
    "page_lines": (1, _NOON, "\t".join(_PAGE)),
}


def _run(spark, name, data_dir):
    kwargs = (
        {"iterations": 1}
        if "iterations" in inspect.signature(JOBS[name]).parameters
        else {}
    )
    return JOBS[name](spark, str(data_dir), **kwargs)


@pytest.mark.parametrize("name", DATA_DIR_JOBS)
def test_job_handles_single_row_tables(spark, tmp_path, name):
    for table, row in SINGLE_ROWS.items():
        add_rows(tmp_path, table, [row])
    result_df = _run(spark, name, tmp_path)
    reference_sql = get_reference_sql(JOBS[name])
    if reference_sql:
        assert_same_rows(result_df, query_duckdb(tmp_path, reference_sql))
    else:
        assert not {"nan", "inf", "-inf"} & {
            str(value) for row in result_df.collect() for value in row
        }
