"""Check that ordering operators match window functions without a single-task bottleneck."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from matinee.operators.ordering import (
    find_block_boundaries,
    first_rows,
    get_top_rows,
    with_row_numbers,
)


def _largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    df = spark.range(200_000).withColumn("user", expr("IF(id % 2 = 0, 0, id % 1000)"))
    numbered_df = with_row_numbers(df, ["id"], "n", ["user"])
    assert numbered_df.filter("user = 0 AND n != id / 2 + 1").count() == 0
    assert _largest_partition_fraction(numbered_df.filter("n > 0")) < 2 / min(
        spark.sparkContext.defaultParallelism, 10
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3, 5, 6, 9, 503])
def test_blocks_are_contiguous_with_larger_blocks_first(spark, n_rows):
    keys = sorted(
        [
            -(2**63),
            2**63 - 1,
            *random.Random(2).sample(range(-(10**6), 10**6), 501),
        ][:n_rows]
    )
    blocks = [
        block for block in np.array_split(np.array(keys, np.int64), 5) if len(block)
    ]
    df = spark.createDataFrame([(key,) for key in keys], "line_no bigint")
    assert find_block_boundaries(df, "line_no", 5) == [
        block[-1] for block in blocks[:-1]
    ]


@pytest.mark.parametrize("n", [3, 1_500])
def test_first_rows_returns_top_n_per_group(spark, n):
    top_n_df = first_rows(
        spark.range(4_000).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], n
    )
    expected = [(key, key % 2, 2_000 - key // 2) for key in range(4_000 - 2 * n, 4_000)]
    assert sorted(top_n_df.select("id", "odd", "position").collect()) == expected


def test_top_rows_break_ties_by_ascending_id(spark):
    df = spark.range(10).withColumn("score", col("id") % 3)
    assert get_top_rows(df, col("score"), "id", 4).collect() == [
        (1, 2, 2),
        (2, 5, 2),
        (3, 8, 2),
        (4, 1, 1),
    ]
