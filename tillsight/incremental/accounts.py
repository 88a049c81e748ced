"""Incremental upserts to the customer dimension from the account change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.ordering import top_per_group
from tillsight.sources.batch_table import BatchTable, upsert_by
from tillsight.sources.schema import CUSTOMER_FEED, CUSTOMERS


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Add a `reason` column explaining why a change is rejected, or null if it is valid."""
    missing_id = F.when(F.col("customer_id").isNull(), "missing_customer_id")
    return feed.withColumn("reason", missing_id.otherwise(CUSTOMER_FEED.text_problem()))


class CustomerDimension:
    """Stored accounts with their last applied change, plus a quarantine for rejected changes.

    A change is applied only if it is newer than the stored one, so feeds can be replayed or arrive
    out of order. A merge writes only the changed accounts, and a replay writes nothing.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.accounts = BatchTable(
            spark,
            f"{base_dir}/customers",
            f"{CUSTOMERS.ddl}, outcome string, change_id bigint, changed_at timestamp",
            upsert_by("customer_id"),
        )
        self.quarantine = BatchTable(
            spark,
            f"{base_dir}/customer_quarantine",
            f"{CUSTOMER_FEED.ddl}, reason string",
        )

    def initialize(self, customers: DataFrame) -> None:
        """Write the initial account snapshot if it does not already exist."""
        if not self.accounts.batches():
            audit_defaults = (
                "'kept' AS outcome",
                "NULL AS change_id",
                "NULL AS changed_at",
            )
            self.accounts.write(0, customers.selectExpr("*", *audit_defaults))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest valid change for each account and quarantine invalid changes."""
        changes = with_rejection_reason(feed)
        self.quarantine.append_unseen(
            changes.filter("reason IS NOT NULL").distinct(), "change_id"
        )

        newest_first = [F.desc("changed_at"), F.desc("change_id")]
        latest = top_per_group(
            changes.filter("reason IS NULL"), ["customer_id"], newest_first, 1
        )
        existing = self.accounts.read(only=feed.select("customer_id")).selectExpr(
            "customer_id", "outcome AS was", "struct(changed_at, change_id) AS version"
        )
        upserts = (
            latest.join(existing, "customer_id", "left")
            .filter(
                "version.change_id IS NULL OR struct(changed_at, change_id) > version"
            )
            .selectExpr(
                "*", "if(was IN ('kept', 'updated'), 'updated', 'inserted') AS outcome"
            )
        )
        self.accounts.append(upserts)

    def current(self) -> DataFrame:
        """Return all accounts with `change_id` and `outcome` relative to the initial snapshot."""
        return self.accounts.read().drop("changed_at")
