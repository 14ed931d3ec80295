"""Fuzz the line parsers to check that they accept and reject the same lines as the reference SQL."""

import random

import pytest

from matinee.cli import JOBS
from tests.helpers import add_rows, query_duckdb, assert_same_rows, get_reference_sql

# Both these lines and the corruption applied to them are synthetic.
VALID_LINES = {
    "read_users": ("user_lines", "12|34|F|baker|01234"),
    "read_movies": ("movie_lines", "12|Red (1994)|01-Jan-1994||url" + "|0" * 19),
    "read_ratings": ("rating_lines", "12\t34\t5\t880000000"),
    "read_labeled_pages": (
        "page_lines",
        'u\tr\tb\t"pets"' + '\t"1.5"\t?' * 11 + '\t"1"',
    ),
}
INSERTIONS = [
    "",
    "",
    *'0159|\t" -+.eEfdx?,',
    "9" * 17,
    "e999",
    "\x00",
    "\x85",
    "\u0663",
    "\u2028",
]


def _corrupt_line(line, rng):
    for _ in range(rng.randint(1, 3)):
        offset = rng.randint(0, len(line))
        line = (
            line[:offset] + rng.choice(INSERTIONS) + line[offset + rng.randint(0, 2) :]
        )
    return line


@pytest.mark.parametrize("name", VALID_LINES)
def test_parsing_corrupted_lines_matches_reference_sql(spark, tmp_path, name):
    table, line = VALID_LINES[name]
    rng = random.Random(name)
    data_dir = add_rows(
        tmp_path, table, [(i, None, _corrupt_line(line, rng)) for i in range(5_000)]
    )
    expected = query_duckdb(data_dir, get_reference_sql(JOBS[name]))
    assert len(expected["status"].unique()) >= 4
    assert_same_rows(JOBS[name](spark, data_dir), expected)
