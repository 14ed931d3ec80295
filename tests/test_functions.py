"""Test column expressions against hand-computed expected values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from matinee.functions.literals import double_array_literal, sql_double
from matinee.functions.numbers import above, finite_numbers
from matinee.functions.text import release_year, title_terms
from matinee.functions.vectors import dot
from matinee.operators.classifier.scaling import Scaler
from matinee.operators.encoding import dictionary, one_hot
from matinee.operators.movie_data.profiles import count_movies_by_age
from matinee.operators.search.tiles import pair_dot_products


def _apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_release_year_parses_trailing_four_digits(spark):
    cases = {
        "01-Jan-1995": 1995,
        "4-Feb-1990": 1990,
        "1994": 1994,
        "12345": 2345,
        "01-Jan-1900": None,
    }
    cases |= dict.fromkeys(
        [None, "", "95", "unknown", "1994-03-07", "1994 ", "-994", "199\uff14"]
    )
    assert _apply(spark, release_year, cases) == list(cases.values())


def test_missing_release_years_are_imputed_with_mean(spark):
    dates = [("01-Jan-1995",), ("4-Feb-1990",), ("",), ("95",), ("unknown",)]
    age_counts_df = count_movies_by_age(
        spark.createDataFrame(dates, "release_date string")
    )
    assert sorted(age_counts_df.collect()) == [(3.0, 1), (5.5, 3), (8.0, 1)]


def test_title_terms_strips_only_parenthesised_single_words(spark):
    cases = {
        "Red (Recut) Sky (1994)": ["Red", "Sky"],
        "Red Sky (Part Two) ()": ["Red", "Sky", "(Part", "Two)", "()"],
        "((twice)) (été) a(b)c": ["()", "(été)", "ac"],
        "no\xa0break  The the the": ["no\xa0break", "The", "the", "the"],
        "(1994)": [],
        None: [],
    }
    assert _apply(spark, title_terms, cases) == list(cases.values())


def test_only_finite_decimal_numbers_are_parsed(spark):
    cases = {
        "0.5": 0.5,
        "-2": -2.0,
        " +.5e1 ": 5.0,
        "5.": 5.0,
        "1.3E-03": 0.0013,
        "1e-999": 0.0,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "?",
            ".",
            "NaN",
            "Infinity",
            "1e999",
            "1f",
            "0x10",
            "1,5",
            "\t1",
            "1\n",
        ]
    )
    cases["1" * 100_000 + "x"] = None
    assert _apply(spark, finite_numbers, [list(cases)], "array<string>") == [
        list(cases.values())
    ]


def test_score_threshold_is_exclusive(spark):
    assert _apply(spark, above, [0.5, 0.500001, -1.0], "double") == [0, 1, 0]


@pytest.mark.parametrize("length", [1, 10, 50, 51, 200])
def test_spark_and_tile_dot_products_are_bitwise_equal(spark, length):
    vectors = (
        np.random.default_rng(length)
        .standard_normal((2, length), np.float32)
        .astype(float)
    )
    rows = [tuple(vectors.tolist()), (vectors[0].tolist(), None)]
    pairs_df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    actual = pairs_df.select(dot("a", "b")).collect()
    assert actual == [
        (pair_dot_products(vectors, np.array([0]), vectors, np.array([1]))[0],),
        (None,),
    ]


def test_double_literals_preserve_exact_values(spark):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, 1e22, math.inf, -math.inf]
    row = (
        spark.range(1)
        .select(
            double_array_literal(values),
            expr(f"array({', '.join(map(sql_double, values))})"),
        )
        .first()
    )
    assert row == (values, values)


def test_categories_are_indexed_in_order_and_one_hot_encoded_without_dropping_any(
    spark,
):
    df = spark.createDataFrame(
        [("b",), ("?",), ("a",), ("b",), (None,)], "category string"
    )
    encoded_df = dictionary(df, "category", "slot", "n").withColumn(
        "vector", one_hot(col("slot").cast("int"), 3)
    )
    assert encoded_df.collect() == [
        ("?", 0, 1, [1, 0, 0]),
        ("a", 1, 1, [0, 1, 0]),
        ("b", 2, 2, [0, 0, 1]),
    ]


def test_constant_feature_is_scaled_to_zero(spark):
    features_df = spark.createDataFrame(
        [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "f0 double, f1 double"
    )
    assert [
        row[0] for row in features_df.select(Scaler.fit(features_df).vector()).collect()
    ] == [
        [-1, 0],
        [0, 0],
        [1, 0],
    ]
