"""Size limits that bound per-task memory use. Each can be overridden in the session config."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum uncompressed size of a broadcast lookup table.
BROADCAST_BYTES = Limit("spark.matinee.broadcastBytes", 192 * 2**20)

# Bytes of each table held per task when two large lookup tables are joined at once.
TILE_BYTES = Limit("spark.matinee.tileBytes", 96 * 2**20)

# Rows sorted per task when computing row numbers or running totals.
SLICE_ROWS = Limit("spark.matinee.sliceRows", 2_000_000)

# Vectors on each side of a tile in a tiled matrix multiplication.
TILE_VECTORS = Limit("spark.matinee.tileVectors", 65_536)

# Ratings per solver task. The task may also hold one vector per rating.
BLOCK_RATINGS = Limit("spark.matinee.blockRatings", 2_000_000)

# If each training iteration would shuffle more vector bytes than this, try storing them instead.
SHUFFLED_VECTOR_BYTES = Limit("spark.matinee.shuffledVectorBytes", 128 * 2**20)

# In that case, the bytes of stored vectors each task holds while solving its blocks sequentially.
TASK_VECTOR_BYTES = Limit("spark.matinee.taskVectorBytes", 640 * 2**20)

# Building a broadcast makes several copies of the table, and a plan may have several broadcasts.
_HEAP_TO_BROADCAST_RATIO = 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, capped at a fraction of the driver's heap."""
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(BROADCAST_BYTES.of(spark), max_heap_bytes // _HEAP_TO_BROADCAST_RATIO)
