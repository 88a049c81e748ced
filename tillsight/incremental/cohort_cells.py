"""Incremental updates to cohort counts from new and backdated sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.cohorts.retention import CELL_KEYS, cell_count_deltas
from tillsight.sources.batch_table import BatchTable, sum_deltas_by


def cohort_counts_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of buyers per cohort cell. It is small, so it is snapshotted every batch."""
    schema = "cohort_month string, months_since_join int, num_customers bigint"
    merge_fn = sum_deltas_by(*CELL_KEYS, count="num_customers")
    return BatchTable(spark, path, schema, merge_fn, snapshot_every=1)


class CohortCells:
    """Stored cohort counts and the active months already counted for each customer.

    Only customers with a new active month are reprocessed. A batch is committed once its count
    deltas are fully written. Replayed activity does not change the counts.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.activity = BatchTable(
            spark, f"{base_dir}/activity", "customer_id bigint, month date"
        )
        self.cells = cohort_counts_table(spark, f"{base_dir}/cohort_counts")

    def merge(self, activity: DataFrame) -> None:
        """Update the counts from `activity`, given as distinct (`customer_id`, `month`) rows."""
        last_batch = self.cells.last_batch()
        existing = self.activity.read(last_batch)
        self.activity.write(
            last_batch + 1,
            activity.join(existing, ["customer_id", "month"], "left_anti"),
        )

        new_activity = self.activity.read_batch(last_batch + 1)
        prior_activity = existing.join(new_activity, "customer_id", "left_semi")
        customer_months = (
            new_activity.selectExpr("*", "true AS is_new")
            .union(prior_activity.selectExpr("*", "false"))
            .groupBy("customer_id")
            .agg(
                F.expr("collect_list(month) FILTER (WHERE NOT is_new) AS known"),
                F.expr("collect_list(month) FILTER (WHERE is_new) AS added"),
            )
        )
        self.cells.write(last_batch + 1, cell_count_deltas(customer_months))

    def since_first_batch(self) -> DataFrame:
        """Return each cell's first-batch and current buyer counts, using 0 for missing cells."""
        before = self.cells.read_batch(0).toDF(*CELL_KEYS, "customers_before")
        after = self.cells.read().toDF(*CELL_KEYS, "customers_after")
        return before.join(after, list(CELL_KEYS), "full").fillna(0)
