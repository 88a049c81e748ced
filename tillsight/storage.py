"""Helpers for intermediate tables and default outputs on the cluster's shared storage.

Only `cached` data is stored on executors, and Spark can recompute it, so an executor failure never
loses a result.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)

# Maps each DataFrame returned by `materialize` to its storage path.
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return the fully qualified `output_dir`, defaulting to a new path in shared storage."""
    if output_dir:
        fs, path = _get_fs_and_path(spark.sparkContext, str(output_dir))
        return fs.makeQualified(path).toString()
    default_dir = f"{get_shared_root(spark)}/tillsight-output-{uuid.uuid4().hex}"
    log.info("writing outputs to %s", default_dir)
    return default_dir


def save(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet, overwriting any existing data, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_if_absent(df: DataFrame, path: str) -> None:
    """Write `df` to `path` as Parquet, unless a `_SUCCESS` marker already exists there."""
    if not matching_paths(df.sparkSession, f"{path}/_SUCCESS"):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table, retained until `drop_scratch_tables` or application exit.

    This truncates the lineage and gives downstream joins accurate size statistics. The table is
    read back using `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or df.sparkSession
    path = _new_scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if location := _scratch_paths.pop(df, None):
            fs, path = _get_fs_and_path(df.sparkSession.sparkContext, location)
            fs.delete(path, True)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_with_metrics(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize `df` and return it, followed by the SQL aggregates observed during the write."""
    observation = Observation()
    exprs_by_alias = {f"value_{index}": expr for index, expr in enumerate(agg_exprs)}
    metric_cols = [
        F.expr(f"{expr} AS {alias}") for alias, expr in exprs_by_alias.items()
    ]
    materialized_df = materialize(df.observe(observation, *metric_cols))
    metrics = observation.get
    return materialized_df, *[metrics[alias] for alias in exprs_by_alias]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` to executor disk for reuse by all query plans within the `with` block.

    Unlike a scratch table, the cache preserves partitioning and is also used by stored views and
    functions.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly so that concurrent readers don't each compute it.
        df.count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory and delete it on exit, so long-running jobs don't leak files."""
    scratch_dir = _new_scratch_path(spark)
    fs, path = _get_fs_and_path(spark.sparkContext, scratch_dir)
    fs.mkdirs(path)
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs.delete(path, True)


def ensure_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist, on any Hadoop-compatible file system."""
    fs, path = _get_fs_and_path(spark.sparkContext, directory)
    fs.mkdirs(path)


def is_dir(spark: SparkSession, location: str) -> bool:
    """Return whether a path is a directory, on any Hadoop-compatible file system."""
    fs, path = _get_fs_and_path(spark.sparkContext, location)
    return fs.isDirectory(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, on any Hadoop-compatible file system."""
    fs, path = _get_fs_and_path(spark.sparkContext, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the active scratch directory. Tables written there are deleted along with it."""
    return _scoped_scratch_dir.get() or _create_app_scratch_dir(
        spark.sparkContext, get_shared_root(spark)
    )


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{get_scratch_dir(spark)}/{uuid.uuid4().hex}"


@cache
def _create_app_scratch_dir(context: SparkContext, root: str) -> str:
    """Create a per-application scratch directory that is deleted when the application exits."""
    scratch_dir = f"{root}/tillsight-scratch-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(context, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def _get_fs_and_path(context: SparkContext, location: str) -> tuple[Any, Any]:
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
