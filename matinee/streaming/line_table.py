"""An append-only streaming sink that writes each input line exactly once."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.streaming import DataStreamWriter

from matinee.sources.delimited import OK

_LINE_SCHEMA = "line_no bigint, delivered_at timestamp_ntz, line string, status string, accepted boolean"


@dataclass(frozen=True)
class LineTable:
    """A table storing accepted lines as typed ``schema`` columns and rejected lines as raw text.

    Both are partitions of the same Parquet sink, so a single query reads, parses and
    deduplicates each line once and commits both partitions atomically.
    """

    path: str
    schema: str

    def writer(self, parsed_df: DataFrame) -> DataStreamWriter:
        """Build a writer for a stream of parsed lines with ``status`` and typed columns."""
        is_valid = col("status") == OK
        df = parsed_df.withColumns(
            {"accepted": is_valid, "line": when(~is_valid, col("line"))}
        )
        sink = (
            _deduplicate_lines(df).writeStream.format("parquet").partitionBy("accepted")
        )
        return sink.option("path", self.path)

    def accepted(self, spark: SparkSession) -> DataFrame:
        """Read the valid, typed rows committed so far."""
        return self._scan(spark).where("accepted").drop("line", "status", "accepted")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Read the rejected lines committed so far, with the rejection reason in ``status``."""
        rejected_df = self._scan(spark).where("NOT accepted")
        return rejected_df.select("line_no", "delivered_at", "line", "status")

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{_LINE_SCHEMA}, {self.schema}").parquet(self.path)


def _deduplicate_lines(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on ``line_no``, no matter how late the duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state, with no map-side
    deduplication. To stop a hot key from stalling that task, an Arrow UDF that receives
    only the line numbers first filters out duplicates within each Arrow batch.
    """

    def is_first_occurrence(line_numbers: pa.Array) -> pa.Array:
        return pa.array(~line_numbers.to_pandas().duplicated())

    is_first_in_batch = arrow_udf(is_first_occurrence, "boolean").asNondeterministic()
    return df.where(is_first_in_batch("line_no")).dropDuplicates(["line_no"])
