"""A Parquet table written in numbered batches, for jobs that must recover after a restart."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators.joins import join_null_safe, lookup
from tillsight.operators.ordering import top_per_group
from tillsight.storage import (
    matching_paths,
    materialize_with_metrics,
    drop_scratch_tables,
)

# Merges the base (a snapshot or the first batch) with subsequent batches, identified by their
# `batch` column, to produce the current rows.
MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the row from the latest batch for each key.

    The base is not shuffled as long as the subsequent batches are small enough to broadcast.
    """

    def merge(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = top_per_group(changes_df, keys, [F.desc("batch")], 1).drop(
            "position"
        )
        return join_null_safe(
            base_df, changes_df.select(*keys), keys, "left_anti"
        ).union(latest_df)

    return merge


def sum_deltas_by(*keys: str, count: str) -> MergeStrategy:
    """Return a merge strategy that sums `count` deltas per key and drops keys that total 0."""

    def merge(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        totals_df = (
            base_df.union(changes_df).groupBy(*keys).agg(F.sum(count).alias(count))
        )
        return totals_df.filter(f"{count} != 0")

    return merge


@dataclass(frozen=True)
class BatchTable:
    """A table under `path` with one partition per batch, visible only once committed.

    Each batch stores only its changes and overwrites its own partition, so replays are idempotent.
    Without `merge`, the table is append-only. With it, batches are merged on read and compacted
    into a snapshot every `snapshot_every` batches, which later reads use as their base.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeStrategy | None = None
    snapshot_every: int = 16

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._complete("changes"))

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return next(self._complete("changes"), -1)

    def append(self, df: DataFrame) -> None:
        """Write `df` as the next batch, unless it is empty."""
        df, row_count = materialize_with_metrics(df, "count(*)")
        if row_count:
            self.write(self.last_batch() + 1, df)
        drop_scratch_tables(df)

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Append rows whose key is not already in the table. `df` must be unique on `key`."""
        self.append(df.join(self.read().select(key), key, "left_anti"))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch. If `merge` is set, keys must be unique within the batch."""
        self._write("changes", batch_id, df)
        if self.merge and sum(map(len, self._parts(batch_id))) > self.snapshot_every:
            self._write("snapshots", batch_id, self.read(batch_id))

    def read(
        self, as_of_batch: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of `as_of_batch` (inclusive).

        `only` is a single-column DataFrame of IDs used to filter the rows before merging.
        """
        snapshot_ids, batch_ids = self._parts(as_of_batch)
        base = self._read(
            "snapshots" if snapshot_ids else "changes", snapshot_ids or batch_ids[:1]
        )
        later_batch_ids = (snapshot_ids + batch_ids)[1:]
        dfs = (
            [base, self._read("changes", later_batch_ids)]
            if later_batch_ids
            else [base]
        )
        if only is not None and snapshot_ids + batch_ids:
            dfs = _filter_by_ids(dfs, only)
        return self._conform(reduce(self.merge or DataFrame.union, dfs))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._conform(self._read("changes", [batch_id]))

    def _parts(self, as_of_batch: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the batches after it."""
        max_id = math.inf if as_of_batch is None else as_of_batch
        snapshot = list(islice(self._complete("snapshots", max_id), 1))
        return snapshot, sorted(
            self._complete("changes", max_id, after=max(snapshot, default=-1))
        )

    def _complete(
        self, subdir: str, max_id: float = math.inf, after: int = -1
    ) -> Iterator[int]:
        """Yield committed batch IDs in the range (`after`, `max_id`], newest first.

        A single listing finds all batches. `_SUCCESS` markers cost one request each, so they are
        checked lazily.
        """
        prefix = f"{self.path}/{subdir}/batch="
        ids = [
            int(path.rpartition("=")[2])
            for path in matching_paths(self.spark, f"{prefix}*")
        ]
        for batch in sorted(ids, reverse=True):
            if after < batch <= max_id and matching_paths(
                self.spark, f"{prefix}{batch}/_SUCCESS"
            ):
                yield batch

    def _read(self, subdir: str, batch_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        base_path = f"{self.path}/{subdir}"
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/batch={batch_id}" for batch_id in batch_ids]
        )

    def _write(self, subdir: str, batch_id: int, df: DataFrame) -> None:
        writer = self._conform(df).write.mode("overwrite")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{subdir}/batch={batch_id}")

    def _conform(self, df: DataFrame) -> DataFrame:
        types = {
            field.name: field.dataType for field in StructType.fromDDL(self.schema)
        }
        casts = [
            f"CAST({col} AS {dtype.simpleString()}) AS {col}"
            for col, dtype in types.items()
        ]
        return df.selectExpr(*casts)


def _filter_by_ids(dfs: list[DataFrame], ids_df: DataFrame) -> list[DataFrame]:
    # IDs mostly increase over time, so a min/max filter prunes most history before the join.
    (id_col,) = ids_df.columns
    in_range = F.col(id_col).between(*ids_df.agg(F.min(id_col), F.max(id_col)).first())
    return [
        lookup(df.filter(in_range), ids_df.distinct(), id_col, "left_semi")
        for df in dfs
    ]
