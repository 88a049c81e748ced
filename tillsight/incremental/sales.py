"""Append-only sales fact table, loaded from the point-of-sale feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.batch_table import BatchTable
from tillsight.sources.schema import SALES, SALES_FEED
from tillsight.storage import (
    materialize_with_metrics,
    drop_scratch_tables,
    write_if_absent,
)
from tillsight.warehouse.feeds import parse_order_lines, with_load_status


class SalesTable:
    """A plain Parquet table of order lines, plus a quarantine for rejected messages.

    Each appended line keeps its message's `feed_id`, so the table itself tracks what is loaded.
    Appends are idempotent: a replay adds nothing, and the next run completes an interrupted append.
    """

    schema = f"{SALES.ddl}, feed_id bigint"

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._path = f"{base_dir}/{SALES.name}"
        self.quarantine = BatchTable(
            spark, f"{base_dir}/feed_quarantine", f"{SALES_FEED.ddl}, status string"
        )

    def initialize(self, sales: DataFrame) -> None:
        """Write the initial order lines if the table does not already exist."""
        write_if_absent(sales.selectExpr("*", "bigint(NULL) AS feed_id"), self._path)

    def append(self, feed: DataFrame) -> None:
        """Append an order line for each new valid message and quarantine unparseable messages."""
        rejected = with_load_status(feed).filter("status != 'loaded'").distinct()
        self.quarantine.append_unseen(rejected, "feed_id")

        parsed = parse_order_lines(feed).drop("sent_at").distinct()
        new_lines = parsed.join(self._read(), "feed_id", "left_anti").select(
            *SALES.columns, "feed_id"
        )
        new_lines, new_count = materialize_with_metrics(new_lines, "count(*)")
        if new_count:
            new_lines.write.mode("append").parquet(self._path)
        drop_scratch_tables(new_lines)

    def current(self) -> DataFrame:
        """Return all order lines."""
        return self._read().drop("feed_id")

    def original(self) -> DataFrame:
        """Return the order lines from the initial load."""
        return self._read().filter("feed_id IS NULL").drop("feed_id")

    def appended(self) -> DataFrame:
        """Return the order lines appended from the feed."""
        return self._read().filter("feed_id IS NOT NULL").drop("feed_id")

    def _read(self) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(self._path)
