"""Base class for live tables, covering sources, checkpointing and query execution."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.sources.batch_table import BatchTable, MergeStrategy
from tillsight.sources.schema import Table
from tillsight.sources.star import Star
from tillsight.storage import is_dir, materialize, short_lived_scratch

# Use RocksDB so state can exceed memory, and checkpoint only each batch's changes.
_STATE_STORE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


class LiveTable(ABC):
    """A table under `<output_dir>/<name>`, updated incrementally as files arrive in `data_dir`.

    Spark tracks micro-batch IDs in its checkpoint and replays any uncommitted batch. All writes
    are keyed by batch ID, so a replay overwrites the previous attempt's output.

    Sales may arrive years late, so no watermarks are used and late data is never dropped.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        files_per_batch: int = 1000,
    ):
        self.spark = spark
        self.star = Star.from_folder(spark, data_dir)
        self.folder = f"{output_dir}/{self.name}"
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return a streaming DataFrame of new and updated rows."""

    @abstractmethod
    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `updates` to the output tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Read the table as of the last written micro-batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.updates()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with _state_store_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def stream(self, table: Table) -> DataFrame:
        """Read a table as a stream with its declared schema, regardless of partition layout."""
        # By default Spark would skip a file that arrives with a timestamp over a week old.
        options = {"maxFilesPerTrigger": self._files_per_batch, "maxFileAge": "36500d"}
        path = table.path(self._data_dir)
        if not is_dir(self.spark, path):
            # Streaming a single file requires a glob, but partition discovery needs a plain path.
            path = f"{self._data_dir}/{{{table.name}}}.parquet"
        reader = self.spark.readStream.schema(table.ddl).options(**options)
        return reader.parquet(path).select(*table.columns)

    def table(
        self, name: str, schema: str, merge: MergeStrategy | None = None
    ) -> BatchTable:
        """Return an output table under this stream's directory."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def _on_batch(self, updates: DataFrame, batch_id: int) -> None:
        # Materialize so stateful operators run to completion exactly once, however `apply` uses
        # their output. Reading it back in the caller's session also restores adaptive execution.
        with short_lived_scratch(self.spark):
            self.apply(materialize(updates, self.spark), batch_id)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs while a query starts."""
    configs = {
        f"spark.sql.streaming.stateStore.{key}": val
        for key, val in _STATE_STORE.items()
    }
    with _SETTINGS_LOCK:
        unset_keys = [key for key in configs if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, configs[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
