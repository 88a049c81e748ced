"""SparkSession setup and tuning helpers shared by the CLI and the tests."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when one side is small at runtime, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and streams reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of narrow rows that one task can sort or group in about 100 MB of memory.
_DEFAULT_ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillsight")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions for this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input splits at the advisory shuffle partition size, for scans that sort.

    Parquet files written in this context use the same row group size, so they split just as finely.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_key = "spark.sql.files.maxPartitionBytes"
    row_group_key = "parquet.block.size"
    limits = map(
        spark.conf.get, [split_key, "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    )
    split_bytes = min(map(parse_bytes, limits))
    previous_conf = {
        key: spark.conf.get(key, None) for key in (split_key, row_group_key)
    }
    try:
        for key in previous_conf:
            spark.conf.set(key, split_bytes)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Enough tasks to use every core, and to give each `spark.tillsight.taskRows` rows at most.

    Spark sizes tasks by compressed bytes, which says little about the memory that their rows take
    once they are expanded, grouped or sorted.
    """
    rows_per_task = int(
        spark.conf.get("spark.tillsight.taskRows", str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
