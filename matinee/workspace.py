"""Cluster utilities for shared storage, checkpointing and parallelism."""

from __future__ import annotations

import atexit
import logging
import math
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matinee.sources.folders import file_size

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_PLANNING = threading.Lock()
_FEW_FILES = 64

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local session without
    this setting falls back to a temporary directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="matinee-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared directory."""
    if not output:
        output = f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
        log.info("writing to %s", output)
    return output.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve partitioning and sort order for downstream plans.

    Adaptive plans do not report these, so adaptive query execution (AQE) is disabled during
    planning only. Any other query planned in that window simply runs without AQE too.
    """
    conf = rows.sparkSession.conf
    with _PLANNING:
        original_aqe_setting = conf.get(_ADAPTIVE_SETTING)
        conf.set(_ADAPTIVE_SETTING, "false")
        try:
            rows._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_ADAPTIVE_SETTING, original_aqe_setting)
    return materialize(rows)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write a Parquet table so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. A join's estimate is the product of its
    input sizes, so in a loop, multiplying the estimates soon costs more than processing the data.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_shuffles(df: DataFrame) -> None:
    """Clean up the shuffle files of a DataFrame that has just been materialized.

    Otherwise they remain on executor disks until garbage collection, and an
    iterative job can run out of disk space long before then.
    """
    df.rdd.cleanShuffleDependencies()


class CheckpointScope:
    """Tracks and cleans up temporary checkpoints, such as those of an iterative job.

    Spark otherwise retains a checkpoint until garbage collection, or indefinitely.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._checkpoints: list[str] = []

    def materialize(self, rows: DataFrame, partitioned: bool = False) -> DataFrame:
        """Write ``rows`` to a new checkpoint and clean up the upstream shuffle files."""
        checkpointed_df = (
            materialize_partitioned(rows) if partitioned else materialize(rows)
        )
        checkpointed_rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
        self._checkpoints.append(checkpointed_rdd.getCheckpointFile().get())
        release_shuffles(rows)
        return checkpointed_df

    def store(
        self, rows: DataFrame, partition_by: str, options: Mapping[str, object]
    ) -> DataFrame:
        """Checkpoint ``rows`` as a new partitioned Parquet table to allow partition pruning."""
        path = f"{shared_folder(self._spark)}/table-{uuid.uuid4().hex}"
        rows.write.options(**options).partitionBy(partition_by).parquet(path)
        self._checkpoints.append(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration's result and delete this scope's earlier checkpoints."""
        checkpointed_df = self.materialize(rows)
        self.keep_newest(1)
        return checkpointed_df

    def close(self) -> None:
        """Delete all checkpoints in this scope. Their DataFrames can no longer be read."""
        self.keep_newest(0)

    def keep_newest(self, count: int) -> None:
        """Delete all but the latest ``count`` checkpoints in this scope."""
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        while len(self._checkpoints) > count:
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(
                self._checkpoints.pop(0)
            )
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few mid-sized files to parallelize expensive per-row work.

    Such files often have a single row group, which only one task can read. Scans that
    are tiny, or already large enough to saturate the cluster, are returned unchanged.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if len(files) >= min(cores, _FEW_FILES):
        return rows
    size_mb = sum(file_size(spark, unquote(path)) for path in files) // 2**20
    return rows.repartition(min(cores, size_mb)) if 1 < size_mb < 128 * cores else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def task_count(
    spark: SparkSession, total_size: float, smallest: float, largest: float
) -> int:
    """Return the number of tasks to use for ``total_size`` units of work.

    Use one task per core as long as each gets at least ``smallest`` units. If tasks would
    exceed ``largest`` units each, scale up to a multiple of the core count.
    """
    cores = spark.sparkContext.defaultParallelism
    if total_size > cores * largest:
        return cores * math.ceil(total_size / (cores * largest))
    return max(2, min(cores, math.ceil(total_size / min(smallest, largest))))
