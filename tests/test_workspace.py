"""Tests for job storage locations, partitioning and concurrency."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, xxhash64

from matinee import workspace


def _fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(_fake_session("yarn", {}))
    session = _fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.output_folder(session, None, "model").startswith(
        "hdfs:///shared/model-"
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_local_session_reuses_temp_dir():
    session = _fake_session("local[2]", {})
    assert workspace.shared_folder(session) == workspace.shared_folder(session)


@pytest.mark.parametrize(
    ("size", "tasks"), [(0, 2), (35, 4), (700, 8), (801, 16), (10**6, 10_000)]
)
def test_task_count_scales_up_to_default_parallelism_then_in_multiples(size, tasks):
    session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=8))
    assert workspace.task_count(session, size, smallest=10, largest=100) == tasks


@pytest.mark.parametrize(("n_rows", "is_spread"), [(100, False), (500_000, True)])
def test_only_mid_sized_files_are_repartitioned(spark, tmp_path, n_rows, is_spread):
    path = str(tmp_path / "a name with spaces")
    spark.range(0, n_rows, 1, 1).select(xxhash64("id").alias("noise")).write.parquet(
        path
    )
    df = spark.read.parquet(path)
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (workspace.spread(df) is not df) == (is_spread and has_multiple_cores)


def test_materialized_rows_are_unchanged_after_shuffle_cleanup(spark):
    source_df = spark.range(100).repartition(4).withColumn("token", expr("uuid()"))
    materialized_df = workspace.materialize(source_df)
    expected = sorted(materialized_df.collect())
    workspace.release_shuffles(source_df)
    assert sorted(materialized_df.collect()) == expected


def test_run_concurrently_propagates_exceptions(spark):
    assert workspace.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
