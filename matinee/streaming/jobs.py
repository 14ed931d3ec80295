"""Streaming jobs that update tables incrementally as ratings and pages arrive.

Results are independent of row order and batch boundaries, and late data is never
dropped. Each job resumes from its checkpoint when restarted with the same ``output``.
With a trigger ``interval`` it runs indefinitely; otherwise it processes all available
data, stops and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, pmod, size, when

from matinee.operators.classifier import bayes
from matinee.operators.classifier.pages import clean_features, feature_columns
from matinee.operators.merging import latest
from matinee.operators.movie_data.profiles import rating_statistics
from matinee.operators.movie_data.ratings import filter_valid_ratings
from matinee.operators.recommender.rating_error import (
    add_error_sums,
    error_sums,
    mean_errors,
)
from matinee.plans.inputs import load_model, load_points
from matinee.sources.delimited import OK, RATINGS, accepted, raw_page_format
from matinee.sources.published import get_current_version, publish_tables, read_table
from matinee.sources.tables import N_PAGE_FEATURES, table_path
from matinee.streaming.keyed_table import KeyedTable
from matinee.streaming.line_table import LineTable
from matinee.streaming.runner import Stream
from matinee.workspace import output_folder

__all__ = [
    "stream_rating_ingest",
    "stream_user_rating_stats",
    "stream_latest_ratings",
    "stream_daily_rating_error",
    "stream_page_predictions",
]

DAY_SECONDS = 86_400


def ingested_ratings_table(output: str) -> LineTable:
    """Return the append-only sink for `stream_rating_ingest`."""
    return LineTable(
        table_path(output, "ratings"),
        "user_id bigint, item_id bigint, rating int, ts bigint",
    )


def page_predictions_table(output: str) -> LineTable:
    """Return the append-only sink for `stream_page_predictions`."""
    return LineTable(table_path(output, "predictions"), "prediction int")


def user_stats_table(output: str) -> KeyedTable:
    """Return the sink for `stream_user_rating_stats`. A user's latest row has the highest count."""
    return KeyedTable(
        f"{output}/user_stats",
        "user_id bigint, n_ratings bigint, min_rating int, max_rating int, "
        "mean_rating double, last_ts bigint",
        ["user_id"],
        lambda df: latest(df, ["user_id"], ["n_ratings"]),
    )


def latest_ratings_table(output: str) -> KeyedTable:
    """Return the sink for `stream_latest_ratings`."""
    return KeyedTable(
        f"{output}/latest_ratings",
        "user_id bigint, item_id bigint, rating int, ts bigint, line_no bigint",
        ["user_id", "item_id"],
        lambda df: latest(df, ["user_id", "item_id"], ["ts", "line_no"]),
    )


def daily_errors_table(output: str) -> KeyedTable:
    """Return the sink for `stream_daily_rating_error`."""
    return KeyedTable(
        f"{output}/daily_errors",
        "day_start bigint, n_ratings bigint, n_scored bigint, squared_error double",
        ["day_start"],
        lambda df: add_error_sums(df, "day_start"),
    )


def stream_rating_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming rating line exactly once to the ``ratings`` table or its quarantine.

    Duplicates can arrive arbitrarily late, so line numbers stay in the deduplication
    state indefinitely. Returns counts per delivery day of accepted lines, rejected
    lines, and accepted lines that arrived more than a day late.
    """
    stream = Stream(
        spark, output_folder(spark, output, "ingest"), interval, files_per_batch
    )
    parsed_df = RATINGS.parse(stream.read(data_dir, "rating_lines"))
    stream.run({"ratings": ingested_ratings_table(stream.output).writer(parsed_df)})
    return ingest_report(spark, stream.output)


def ingest_report(spark: SparkSession, output: str) -> DataFrame:
    """Return daily counts of rows committed by `stream_rating_ingest`, even while it is running."""
    table = ingested_ratings_table(output)
    accepted_df = table.accepted(spark)
    rejected_df = table.quarantine(spark)
    delivered_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', delivered_at)"
    )
    is_late = expr(
        f"(CAST(ts AS DECIMAL(20)) + {DAY_SECONDS}) * 1000000 < {delivered_micros}"
    )
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(col("delivered_at").cast("date").alias("delivery_day"))
        .agg(
            count("ts").alias("n_accepted"),
            count("status").alias("n_rejected"),
            count_if(is_late).alias("n_late"),
        )
    )


def stream_user_rating_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's rating count, minimum, maximum, mean and latest timestamp."""
    stream = Stream(
        spark, output_folder(spark, output, "user-stats"), interval, files_per_batch
    )
    table = user_stats_table(stream.output)
    ratings = filter_valid_ratings(stream.read(data_dir, "ratings"))
    stats = ratings.groupBy("user_id").agg(
        *rating_statistics(), F.max("ts").alias("last_ts")
    )
    stream.run(
        {
            "user_stats": stats.writeStream.outputMode("update").foreachBatch(
                table.upsert
            )
        }
    )
    return table.read(spark)


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late, duplicate and corrected lines.

    Deduplication happens in the sink's merge, so the streaming query is stateless.
    """
    stream = Stream(
        spark, output_folder(spark, output, "latest"), interval, files_per_batch
    )
    table = latest_ratings_table(stream.output)
    ratings = accepted(RATINGS.parse(stream.read(data_dir, "rating_lines"))).drop(
        "delivered_at"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(table.merge(batch_df), batch_id)

    stream.run({"latest_ratings": ratings.writeStream.foreachBatch(upsert_batch)})
    return table.read(spark)


def stream_daily_rating_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the saved model's daily rating coverage and prediction error.

    Falling coverage or rising error indicates that the model needs retraining.
    """
    stream = Stream(
        spark, output_folder(spark, output, "daily-errors"), interval, files_per_batch
    )
    table = daily_errors_table(stream.output)
    factor_model = load_model(spark, data_dir, model)
    valid_df = filter_valid_ratings(stream.read(data_dir, "ratings")).filter(
        col("ts").isNotNull()
    )
    day_start = (col("ts") - pmod("ts", DAY_SECONDS)).alias("day_start")
    ratings = valid_df.select(day_start, "user_id", "item_id", "rating")

    def upsert_batch_errors(batch_df: DataFrame, batch_id: int) -> None:
        predictions = factor_model.for_batch(batch_df).predict(
            batch_df, keep_unknown=True
        )
        table.upsert(error_sums(predictions, "day_start"), batch_id)

    stream.run({"daily_errors": ratings.writeStream.foreachBatch(upsert_batch_errors)})
    return mean_errors(table.read(spark))


def stream_page_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify incoming pages with naive Bayes, appending each to ``predictions`` exactly once.

    The model is fitted and saved on the first run and reused on every restart.
    Lines with the wrong field count are quarantined.
    """
    stream = Stream(
        spark, output_folder(spark, output, "predictions"), interval, files_per_batch
    )
    model_path = f"{stream.output}/model"
    if get_current_version(spark, model_path) is None:
        publish_tables(
            spark, model_path, {"naive_bayes": bayes.fit(load_points(spark, data_dir))}
        )
    model = read_table(spark, model_path, "naive_bayes")

    (n_features,) = model.agg(F.max(size("log_weights"))).first()
    line_format = raw_page_format(n_features or N_PAGE_FEATURES)
    pages = clean_features(line_format.parse(stream.read(data_dir, "page_lines")))
    prediction = when(
        col("status") == OK, bayes.prediction(model, feature_columns(pages))
    )
    table = page_predictions_table(stream.output)
    predictions_df = pages.withColumn("prediction", prediction).drop(*line_format.names)
    stream.run({"predictions": table.writer(predictions_df)})
    return table.accepted(spark).select("line_no", "prediction")
