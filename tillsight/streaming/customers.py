"""Live customer tables: RFM metrics, cohort retention and lapse alerts.

Each stream is aggregated to one row per customer before joining the customer dimension.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.cohorts.retention import CELL_KEYS, cell_count_deltas, with_cohort_size
from tillsight.defaults import RUN_DATE
from tillsight.functions.dates import days_since, month_start
from tillsight.functions.labels import LAPSED_DAYS, threshold_segment
from tillsight.functions.numbers import MONEY, money_sum
from tillsight.incremental.cohort_cells import cohort_counts_table
from tillsight.quality.cleaning import get_complete_customers, filter_valid_lines
from tillsight.sources.batch_table import BatchTable, upsert_by
from tillsight.sources.schema import SALES
from tillsight.streaming.live_table import LiveTable
from tillsight.streaming.state import deduplicate_stream, accumulate_sets


class CustomerRfm(LiveTable):
    """Last purchase date, order count and spend per known customer, from raw sales lines.

    Recency depends on the as-of date, not just the stream, so it and the segment are computed at
    read time.
    """

    name = "live_customer_rfm"

    @cached_property
    def totals(self) -> BatchTable:
        schema = f"customer_id bigint, last_purchase date, frequency bigint, monetary {MONEY}"
        return self.table("totals", schema, upsert_by("customer_id"))

    def updates(self) -> DataFrame:
        lines = self.stream(SALES).filter("customer_id IS NOT NULL")
        new_orders = deduplicate_stream(lines.select("customer_id", "order_id"))
        return (
            lines.select("customer_id", "order_date", "total_amount")
            .unionByName(new_orders, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.max("order_date").alias("last_purchase"),
                F.count("order_id").alias("frequency"),
                money_sum("total_amount").alias("monetary"),
            )
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        self.totals.write(
            batch_id, updates.join(self.star.customers, "customer_id", "left_semi")
        )

    def current(self, as_of: date = RUN_DATE) -> DataFrame:
        recency = days_since("last_purchase", as_of).alias("recency")
        rfm_df = self.totals.read().select(
            "customer_id", recency, "frequency", "monetary"
        )
        return rfm_df.withColumn("segment", threshold_segment())


class CohortRetention(LiveTable):
    """Active customer count and retention rate per cohort cell.

    A late-arriving first purchase reassigns all of a customer's activity to the earlier cohort.
    """

    name = "live_cohort_retention"

    @cached_property
    def cells(self) -> BatchTable:
        return cohort_counts_table(self.spark, f"{self.folder}/cells")

    def updates(self) -> DataFrame:
        lines = filter_valid_lines(self.star, self.stream(SALES))
        activity = lines.withColumn("month", month_start("order_date"))
        return accumulate_sets(activity, "customer_id", "month")

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        customers = updates.join(
            get_complete_customers(self.star), "customer_id", "left_semi"
        )
        self.cells.write(batch_id, cell_count_deltas(customers))

    def current(self) -> DataFrame:
        return with_cohort_size(self.cells.read()).selectExpr(
            *CELL_KEYS, "num_customers", "num_customers / cohort_size AS retention"
        )


class LapseAlerts(LiveTable):
    """An alert for each gap of more than `LAPSED_DAYS` in a customer's purchases.

    A customer's gaps are upserted as a single row, so a late-arriving line can retract or correct
    an alert. Alerts with a lapse date after the as-of date are filtered out at read time.
    """

    name = "live_lapse_alerts"

    @cached_property
    def gaps(self) -> BatchTable:
        schema = "customer_id bigint, gaps array<struct<last_purchase: date, came_back_on: date>>"
        return self.table("gaps", schema, upsert_by("customer_id"))

    def updates(self) -> DataFrame:
        # State per customer is bounded by the number of calendar days.
        lines = filter_valid_lines(self.star, self.stream(SALES))
        return lines.groupBy("customer_id").agg(
            F.expr("sort_array(collect_set(order_date)) days")
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        gaps_expr = f"""filter(
            transform(days, (day, i) -> struct(day AS bought, get(days, i + 1) AS back)),
            gap -> gap.back IS NULL OR gap.back > gap.bought + {LAPSED_DAYS + 1}) AS gaps"""
        customers = updates.join(
            get_complete_customers(self.star), "customer_id", "left_semi"
        )
        self.gaps.write(batch_id, customers.selectExpr("customer_id", gaps_expr))

    def current(self, as_of: date = RUN_DATE) -> DataFrame:
        lapse_date = F.date_add("last_purchase", LAPSED_DAYS + 1).alias("lapse_date")
        return (
            self.gaps.read()
            .selectExpr("customer_id", "inline(gaps)")
            .select("customer_id", "last_purchase", lapse_date, "came_back_on")
            .filter(F.col("lapse_date") <= as_of)
        )
