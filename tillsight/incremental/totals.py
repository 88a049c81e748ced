"""Incremental aggregation of each customer's last purchase date, order count and spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import days_since, month_start, utc_date
from tillsight.functions.numbers import MONEY
from tillsight.operators.joins import join_null_safe
from tillsight.sources.batch_table import BatchTable
from tillsight.storage import materialize_with_metrics

_ORDER_KEYS = ("customer_id", "order_id")


class CustomerTotals:
    """Stored customer totals and a ledger of the messages and orders already processed.

    A batch is written to the ledger first and is committed once its totals are fully written. If a
    run is interrupted between the two writes, the next run rewrites the batch.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.ledger = BatchTable(
            spark,
            f"{base_dir}/ledger",
            f"customer_id bigint, order_id bigint, order_date date, total_amount {MONEY},"
            " feed_id bigint",
        )
        self.totals = BatchTable(
            spark,
            f"{base_dir}/customer_totals",
            f"customer_id bigint, last_purchase date, frequency bigint, monetary {MONEY},"
            " added_lines bigint",
            lambda oldest, later: _aggregate_totals(oldest.union(later)),
        )

    def initialize(self, sales: DataFrame) -> None:
        """Build the totals from the full sales history if they do not already exist."""
        if not self.totals.batches():
            self.ledger.write(
                0, _aggregate_orders(sales).selectExpr("*", "NULL AS feed_id")
            )
            orders = self.ledger.read_batch(0).selectExpr(
                "*", "1 AS frequency", "0 AS added_lines"
            )
            self.totals.write(0, _totals_from_orders(orders))

    def merge(self, lines: DataFrame) -> None:
        """Merge parsed feed lines not yet processed, in one batch per UTC month of `sent_at`."""
        processed = self.ledger.read(self.totals.last_batch()).filter(
            "feed_id IS NOT NULL"
        )
        new_lines, months = materialize_with_metrics(
            lines.join(processed.select("feed_id"), "feed_id", "left_anti").withColumn(
                "sent_in", F.unix_date(month_start(utc_date("sent_at")))
            ),
            "collect_set(sent_in)",
        )
        for month in sorted(months):
            self._merge_batch(new_lines.filter(F.col("sent_in") == month))

    def current(self, as_of: date) -> DataFrame:
        """Return one row of totals per customer, with recency relative to `as_of`."""
        return self.totals.read().select(
            "customer_id",
            "last_purchase",
            days_since("last_purchase", as_of).alias("recency"),
            "frequency",
            "monetary",
            "added_lines",
        )

    def _merge_batch(self, lines: DataFrame) -> None:
        last_batch = self.totals.last_batch()
        prior_entries = self.ledger.read(last_batch, only=lines.select("order_id"))
        # Orders counted in earlier batches must not increment the frequency again.
        existing = prior_entries.selectExpr(*_ORDER_KEYS, "0 AS frequency").distinct()
        orders = join_null_safe(
            _aggregate_orders(lines), existing, _ORDER_KEYS, "left"
        ).fillna({"frequency": 1})
        self.ledger.write(last_batch + 1, lines)
        self.totals.write(last_batch + 1, _totals_from_orders(orders))


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_ORDER_KEYS).agg(
        F.max("order_date").alias("order_date"),
        F.sum("total_amount").alias("total_amount"),
        F.count("*").alias("added_lines"),
    )


def _totals_from_orders(orders: DataFrame) -> DataFrame:
    column_mapping = {"order_date": "last_purchase", "total_amount": "monetary"}
    return _aggregate_totals(orders.withColumnsRenamed(column_mapping))


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("frequency", "monetary", "added_lines")
    ]
    return totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"), *sums
    )
