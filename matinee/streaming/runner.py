"""Helpers for reading tables as streams and running streaming queries to completion."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from matinee.sources import folders
from matinee.sources.tables import SCHEMAS, table_path

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Stream:
    """The output, checkpoint and trigger configuration of a streaming job.

    Without a trigger ``interval`` such as "1 minute", the job processes the available
    files and stops. When restarted with the same ``output``, it processes only new files.
    """

    spark: SparkSession
    output: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, data_dir: str, table_name: str) -> DataFrame:
        """Read a table in ``data_dir`` as a file stream with its declared schema."""
        path = table_path(data_dir, table_name)
        if folders.is_file(self.spark, path):
            # The file source accepts a directory or a glob pattern, but not a plain file path.
            path = table_path(data_dir, f"{{{table_name}}}")
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file seen.
        return reader.option("maxFileAge", "36500d").parquet(path)

    def run(self, writers: Mapping[str, DataStreamWriter]) -> None:
        """Start a query per writer and wait for all to terminate. If one fails, stop the others."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        queries = []
        try:
            for name, writer in writers.items():
                checkpoint_dir = f"{self.output}/progress/{name}"
                queries.append(
                    writer.option("checkpointLocation", checkpoint_dir)
                    .trigger(**trigger)
                    .start()
                )
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
