"""Parse and load raw order lines from the point-of-sale feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.text import (
    is_not_blank,
    strict_amount,
    strict_date,
    strict_int,
)
from tillsight.sources.batch_table import BatchTable
from tillsight.sources.schema import SALES, SALES_FEED
from tillsight.storage import run_concurrently, materialize

# Parser and failure status for each string column, in order of precedence.
_CONVERSIONS = {
    "order_date": (strict_date, "bad_date"),
    "quantity": (strict_int, "bad_quantity"),
    "total_amount": (strict_amount, "bad_amount"),
}


def with_load_status(feed_df: DataFrame) -> DataFrame:
    """Add `status`: 'loaded' or the first validation failure. Blank strings count as null."""
    status = F.when(F.col("order_id").isNull(), "missing_order_id")
    for column, (parse, failure_status) in _CONVERSIONS.items():
        status = status.when(
            is_not_blank(column) & parse(column).isNull(), failure_status
        )
    return feed_df.withColumn("status", status.otherwise("loaded"))


def cast_feed_columns(feed_df: DataFrame) -> DataFrame:
    """Cast the raw string columns to their `fact_sales` types."""
    return feed_df.withColumns(
        {name: parse(name) for name, (parse, _) in _CONVERSIONS.items()}
    )


def parse_order_lines(feed_df: DataFrame) -> DataFrame:
    """Return valid messages as typed order lines, without deduplicating them."""
    return cast_feed_columns(
        with_load_status(feed_df).filter("status = 'loaded'")
    ).drop("status")


class FeedLoader:
    """Loads the sales feed into a typed table and a quarantine table under one directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.lines = BatchTable(
            spark, f"{output_dir}/feed_lines", f"{SALES.ddl}, feed_id bigint"
        )
        self.quarantine = BatchTable(
            spark, f"{output_dir}/feed_quarantine", f"{SALES_FEED.ddl}, status string"
        )

    def load(self, feed_df: DataFrame) -> None:
        """Append messages not already stored. Quarantined messages keep their raw values."""
        messages_df = materialize(with_load_status(feed_df.distinct()))
        is_valid = F.col("status") == "loaded"
        append_tasks = [
            partial(
                self.lines.append_unseen,
                cast_feed_columns(messages_df.filter(is_valid)),
                "feed_id",
            ),
            partial(
                self.quarantine.append_unseen, messages_df.filter(~is_valid), "feed_id"
            ),
        ]
        run_concurrently(feed_df.sparkSession, append_tasks)

    def outcomes(self) -> DataFrame:
        """Return every stored message with its status, plus typed values if it was loaded."""
        loaded_df = self.lines.read().selectExpr(
            "feed_id", "'loaded' AS status", *SALES.columns
        )
        quarantined_df = self.quarantine.read().drop("sent_at", *_CONVERSIONS)
        return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
