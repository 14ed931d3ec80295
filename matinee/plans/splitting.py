"""Jobs that split the rating log into training and test sets.

All rows are used in ``line_no`` order, including duplicate and invalid ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators import splits
from matinee.operators.ordering import sort_rows
from matinee.operators.splits import BASE, HOLDOUTS, N_FOLDS, TEST
from matinee.sources.delimited import RATING_LOG, format_line
from matinee.sources.published import publishing
from matinee.sources.tables import load
from matinee.workspace import cached, materialize, output_folder, run_concurrently

__all__ = ["kfold_split", "per_user_holdout", "capped_holdout", "write_rating_splits"]

_KEYS = ("line_no", "user_id", "item_id")


def kfold_split(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign each rating to one of ``n_folds`` contiguous test folds of equal size."""
    return splits.with_fold(load(spark, data_dir, "ratings").select(*_KEYS), n_folds)


def per_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark two disjoint test sets: each user's first ten ratings, and their next ten."""
    numbered = splits.with_user_position(
        load(spark, data_dir, "ratings").select(*_KEYS)
    )
    position = col("user_position")
    return numbered.withColumns(
        {
            f"side_{name}": splits.side(position.between(*bounds))
            for name, bounds in HOLDOUTS.items()
        }
    )


def capped_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: int = 1,
    stop: int = 10,
    max_test: int = 100_000,
) -> DataFrame:
    """Hold out each user's ratings at positions ``start`` to ``stop``, up to ``max_test`` in total.

    A ``max_test`` of 0 or less means no limit. The test and training sets are published as folders
    of tab-separated lines, ``test`` and ``base``. Returns every row with its train/test assignment.
    """
    assigned = splits.hold_out(load(spark, data_dir, "ratings"), start, stop, max_test)
    lines = assigned.withColumn("line", format_line(RATING_LOG))
    subsets = {name: lines.filter(col("side") == name) for name in (BASE, TEST)}
    with publishing(spark, output_folder(spark, output, "holdout")) as folder:
        run_concurrently(
            spark,
            *(partial(_write_lines, df, folder, name) for name, df in subsets.items()),
        )
    return assigned.select(*_KEYS, "side", "test_no")


def write_rating_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the seven standard splits: the folds u1 to u5 and the holdouts ua and ub.

    Each training or test set is a folder ``<split>/<side>`` of tab-separated lines, sorted
    by user and movie across its files. The rating log is sorted once for all fourteen sets.
    Returns the size of each set.
    """
    ratings = load(spark, data_dir, "ratings")
    fold, numbered = run_concurrently(
        spark,
        lambda: splits.fold_number(ratings),
        lambda: splits.with_user_position(ratings),
    )
    lines = numbered.withColumns({"fold": fold, "line": format_line(RATING_LOG)})
    subset_filters = {
        (split, name): condition
        for split, is_test in splits.standard_tests().items()
        for name, condition in ((BASE, ~is_test), (TEST, is_test))
    }
    with (
        cached(
            sort_rows(lines, ["user_id", "item_id", "line_no"], ratings)
        ) as sorted_df,
        publishing(spark, output_folder(spark, output, "splits")) as folder,
    ):
        # Populate the cache once before the concurrent jobs read it.
        sorted_df.count()
        report, *_ = run_concurrently(
            spark,
            lambda: materialize(splits.describe_sides(sorted_df, subset_filters)),
            *(
                partial(_write_lines, sorted_df.filter(condition), folder, *path_parts)
                for path_parts, condition in subset_filters.items()
            ),
        )
    return report


def _write_lines(rows: DataFrame, *path: str) -> None:
    rows.select("line").write.text("/".join(path))
