"""Account versions and their validity periods, as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import money_or_zero
from tillsight.incremental.accounts import with_rejection_reason
from tillsight.operators.joins import lookup
from tillsight.operators.ordering import (
    top_per_group,
    with_lag_lead,
    with_row_number,
    with_running_totals,
)
from tillsight.sources.batch_table import BatchTable
from tillsight.sources.schema import CUSTOMER_FEED, CUSTOMERS
from tillsight.storage import materialize, materialize_with_metrics

_ATTRIBUTE_COLUMNS = list(CUSTOMERS.columns)[1:]


class AccountHistory:
    """Stored account versions and the log of valid changes they are derived from.

    Changes can arrive out of order, so a merge rebuilds the full history of affected accounts only.
    The merge is committed once those versions are fully written. If it is interrupted before then,
    the next run repeats it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.changes = BatchTable(
            spark, f"{base_dir}/account_changes", CUSTOMER_FEED.ddl
        )
        self.versions = BatchTable(
            spark,
            f"{base_dir}/account_versions",
            f"{CUSTOMERS.ddl}, version int, valid_from timestamp, valid_to timestamp",
            _merge_latest_per_account,
        )

    def initialize(self, customers: DataFrame) -> None:
        """Write the initial account snapshot as version 1 if it does not already exist."""
        if not self.versions.batches():
            version_defaults = (
                "1 AS version",
                "NULL AS valid_from",
                "NULL AS valid_to",
            )
            self.versions.write(0, customers.selectExpr("*", *version_defaults))

    def merge(self, feed: DataFrame) -> None:
        """Apply valid changes that have not been processed yet."""
        last_batch = self.versions.last_batch()
        valid_changes = with_rejection_reason(feed).filter("reason IS NULL").distinct()
        new_changes = valid_changes.join(
            self.changes.read(last_batch), "change_id", "left_anti"
        )
        new_changes, new_count = materialize_with_metrics(new_changes, "count(*)")
        if new_count:
            self.changes.write(last_batch + 1, new_changes)
            affected_ids = new_changes.select("customer_id")
            initial_states = self.versions.read(0, only=affected_ids).select(
                *CUSTOMERS.columns
            )
            changes = self.changes.read(last_batch + 1, only=affected_ids)
            states = changes.unionByName(initial_states, allowMissingColumns=True)
            self.versions.write(last_batch + 1, _build_versions(states))

    def with_sales(self, lines: DataFrame) -> DataFrame:
        """Return each version with the `line_count` and `revenue` of lines sent while it was valid.

        Lines and versions are unioned into one timeline instead of range-joined, so the cost per
        account scales with the sum of their row counts rather than the product.
        """
        versions = materialize(self.versions.read())
        version_starts = versions.selectExpr(
            "customer_id", "valid_from AS sent_at", "1 AS opens"
        )
        sales = lines.selectExpr(
            "customer_id", "sent_at", "0 AS opens", "feed_id", "total_amount"
        )
        timeline = with_running_totals(
            sales.unionByName(version_starts, allowMissingColumns=True),
            ["sent_at", F.desc("opens"), "feed_id"],
            {"version": F.col("opens")},
            by=["customer_id"],
        )
        sales_by_version = (
            timeline.filter("opens = 0")
            .groupBy("customer_id", "version")
            .agg(
                F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue")
            )
        )
        return versions.join(
            sales_by_version, ["customer_id", "version"], "left"
        ).select(
            *["customer_id", "version", *_ATTRIBUTE_COLUMNS, "valid_from", "valid_to"],
            F.zeroifnull("line_count").alias("line_count"),
            money_or_zero("revenue").alias("revenue"),
        )


def _build_versions(states: DataFrame) -> DataFrame:
    """Build versions from account states. Initial states have a null timestamp and sort first."""
    time_cols = ["changed_at"]
    deduped = top_per_group(
        states, ["customer_id", *time_cols], [F.desc("change_id")], 1
    )
    lagged = with_lag_lead(
        materialize(deduped), "customer_id", time_cols, _ATTRIBUTE_COLUMNS
    )
    is_unchanged = F.col("previous").eqNullSafe(F.struct(*_ATTRIBUTE_COLUMNS))
    changed = lagged.filter(~is_unchanged).drop("previous", "next")
    versions = with_row_number(
        materialize(changed), time_cols, "version", by=["customer_id"]
    )
    return with_lag_lead(
        materialize(versions), "customer_id", time_cols, time_cols
    ).selectExpr("*", "changed_at AS valid_from", "next.changed_at AS valid_to")


def _merge_latest_per_account(oldest: DataFrame, later: DataFrame) -> DataFrame:
    latest_batch = later.groupBy("customer_id").agg(F.max("batch").alias("batch"))
    unchanged = lookup(oldest, latest_batch.drop("batch"), "customer_id", "left_anti")
    return unchanged.unionByName(
        lookup(later, latest_batch, ["customer_id", "batch"], "left_semi")
    )
