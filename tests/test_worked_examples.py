"""Check job output on a small dataset against hand-computed results."""

from datetime import datetime
from math import sqrt

import pytest

from matinee.cli import JOBS
from matinee.streaming import jobs as streams
from tests.helpers import add_rows

DAY = 86_400
SECOND_DAY = datetime(1970, 1, 2)
THIRD_DAY = datetime(1970, 1, 3)


def _page(f0, f1, label):
    return ("u", "r", "b", "news", str(f0), str(f1), *["0"] * 20, str(label))


def _movie_line(title):
    return f"9|{title}|||" + "|0" * 19


# User 3 has no profile, and movie 40 is not in the movies table. Neither has a factor vector.
# Predicted scores for movies 10, 20 and 30 are 4, 1 and 2 for user 1, and 2, 6 and 0 for user 2.
TABLES = {
    "user_profiles": [
        (1, 30, "F", "baker", "01"),
        (2, 40, "M", "Baker", ""),
        (4, None, "F", None),
    ],
    "movies": [
        (10, "Red Sky (1994)", "07-Mar-1994", None, None, [0, 1, 1]),
        (20, "red Sky Sky", "01-Jan-1900", None, None, [0, 0, 1]),
        (30, "(1997)", "1997"),
    ],
    "user_factors": [(1, [1.0, 0.0]), (2, [0.0, 2.0])],
    "movie_factors": [(10, [4.0, 1.0]), (20, [1.0, 3.0]), (30, [2.0, 0.0])],
    "ratings": [
        (1, 1, 10, 5, 0),
        (2, 1, 10, 3, DAY),
        (3, 1, 20, 4, DAY + 1),
        (4, 2, 10, 2, None),
        (5, 2, 40, 1, 5),
        (6, 3, 20, 3, 2 * DAY),
        (7, 2, 30, 0, 0),
        (8, 1, 30, None, 0),
    ],
    "rating_lines": [
        (1, SECOND_DAY, f"1\t10\t5\t{DAY}"),
        (1, SECOND_DAY, f"1\t10\t5\t{DAY}"),
        (2, SECOND_DAY, "1\t10\t3.5\t0"),
        (3, THIRD_DAY, f"1\t10\t2\t{DAY}"),
        (4, THIRD_DAY, f"1\t10\t1\t{DAY - 1}"),
    ],
    "movie_lines": [
        (1, SECOND_DAY, _movie_line("Sky Blue Red Sky (1998)")),
        (2, SECOND_DAY, _movie_line("SKY")),
        (3, SECOND_DAY, "9|Red"),
    ],
    # A page is evergreen (label 1) if f0 > f1. The last row is the only exception.
    "labeled_pages": [
        (line_no, *_page(*page))
        for line_no, page in enumerate(
            [(2, 0, 1), (0, 2, 0)] * 4 + [(2, 0, 1), (2, 0, 0)]
        )
    ],
    "page_lines": [
        (1, SECOND_DAY, "\t".join(_page(3, 0, "?"))),
        (2, SECOND_DAY, "\t".join(_page(-9, 1, 1))),
        (3, SECOND_DAY, "\t".join(_page(0, 0, 1))),
        (4, THIRD_DAY, "cut\toff"),
        (4, THIRD_DAY, "cut\toff"),
    ],
}

HALF = pytest.approx(sqrt(0.5))


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    for table, rows in TABLES.items():
        add_rows(data_dir, table, rows)
    return str(data_dir)


def test_streams_quarantine_each_malformed_line_once(spark, example_dir, tmp_path):
    output_dir = str(tmp_path)
    streams.stream_rating_ingest(spark, example_dir, output_dir)
    streams.stream_page_predictions(spark, example_dir, output_dir)
    assert streams.ingested_ratings_table(output_dir).quarantine(spark).collect() == [
        (2, SECOND_DAY, "1\t10\t3.5\t0", "bad_rating")
    ]
    assert streams.page_predictions_table(output_dir).quarantine(spark).collect() == [
        (4, THIRD_DAY, "cut\toff", "bad_field_count")
    ]
