"""Cohorts by month of first purchase, and their activity in each later calendar month.

Sales lines are first aggregated to one row per customer and month, so window sizes are bounded by
the number of months regardless of a customer's purchase volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_label, month_start, calendar_months_between
from tillsight.functions.numbers import MONEY, money_sum
from tillsight.operators.joins import lookup
from tillsight.storage import materialize

CELL_KEYS = ("cohort_month", "months_since_join")


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Return each customer's `first_purchase_date` and `cohort_month`."""
    first_purchase = F.min("order_date")
    return lines.groupBy("customer_id").agg(
        first_purchase.alias("first_purchase_date"),
        month_label(first_purchase).alias("cohort_month"),
    )


def cohort_offsets(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Tag the lines of the customers in `cohorts` with their cohort and months since joining."""
    first_purchases = materialize(cohorts.select("customer_id", "first_purchase_date"))
    return lookup(lines, first_purchases, "customer_id").select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "first_purchase_date",
        month_label("first_purchase_date").alias("cohort_month"),
        month_label("order_date").alias("order_month"),
        calendar_months_between("order_date", "first_purchase_date").alias(
            "months_since_join"
        ),
    )


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines into `revenue` per customer and `month`."""
    return lines.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        money_sum("total_amount").alias("revenue")
    )


def with_cell_keys(activity: DataFrame) -> DataFrame:
    """Add the `CELL_KEYS` columns to monthly activity."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return _derive_cell_keys(activity.withColumn("joined", first_month))


def cohort_counts(activity: DataFrame) -> DataFrame:
    """Count each cell's distinct buyers as `num_customers` and add `cohort_size`."""
    buyer_counts = (
        with_cell_keys(activity)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("num_customers"))
    )
    return with_cohort_size(buyer_counts)


def with_cohort_size(cells: DataFrame) -> DataFrame:
    """Add `cohort_size`: the buyer count in month 0, when every cohort member is active."""
    return cells.selectExpr(
        "*", "max(num_customers) OVER (PARTITION BY cohort_month) cohort_size"
    )


def cell_count_deltas(customer_months: DataFrame) -> DataFrame:
    """Compute each cell's `num_customers` delta from merging `added` months into `known` months.

    Each customer's old cells are decremented and their new cells incremented, so an earlier first
    month reassigns all their activity to another cohort.
    """
    return (
        customer_months.selectExpr(
            "stack(2, known, -1, concat(known, added), 1) AS (months, change)"
        )
        .selectExpr("months", "change", "array_min(months) AS joined")
        .selectExpr("explode(months) AS month", "change", "joined")
        .transform(_derive_cell_keys)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("change").alias("num_customers"))
        .filter("num_customers != 0")
    )


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Compute each cell's `retention_pct`, rounded half to even to one decimal place."""
    retention_expr = "rint(num_customers / cohort_size * 1000) / 10 AS retention_pct"
    return counts.selectExpr(*CELL_KEYS, retention_expr)


def cohort_pivot(
    cells: DataFrame,
    value_column: str = "retention_pct",
    offsets: Sequence[int] | None = None,
) -> DataFrame:
    """Pivot to one row per cohort and one column per offset (default: all observed offsets)."""
    if offsets is None:
        cells = materialize(cells)
        offsets = sorted(
            row[0] for row in cells.select("months_since_join").distinct().collect()
        )
    matrix = cells.groupBy("cohort_month").pivot("months_since_join", list(offsets))
    return matrix.agg(F.max(value_column)).orderBy("cohort_month")


def retention_matrix(activity: DataFrame) -> DataFrame:
    """Return the pivoted retention percentages. Cells without buyers are null."""
    return cohort_pivot(cohort_retention(cohort_counts(activity)))


def unpivot_retention_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a retention matrix to one row per cell, including null cells."""
    array_type = "ARRAY<STRUCT<months_since_join: INT, retention_pct: DOUBLE>>"
    cell_structs = ", ".join(
        f"struct({offset} AS months, `{offset}` AS pct)"
        for offset in matrix.columns[1:]
    )
    return matrix.selectExpr(
        "cohort_month", f"inline(CAST(array({cell_structs}) AS {array_type}))"
    )


def revenue_curve(activity: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue and its running total, overall and per customer."""
    cells = with_cell_keys(activity).groupBy(*CELL_KEYS)
    totals = cells.agg(
        F.count("*").alias("num_customers"), money_sum("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since_join")
    return (
        with_cohort_size(totals)
        .select(*CELL_KEYS, "cohort_size", "revenue")
        .withColumn(
            "cumulative_revenue", F.sum("revenue").over(cohort_window).cast(MONEY)
        )
        .selectExpr(
            "*", "double(cumulative_revenue) / cohort_size AS value_per_customer"
        )
    )


def category_months(lines: DataFrame, as_of: date) -> DataFrame:
    """Return the `first_day` of purchase per customer, category and month, before `as_of`."""
    return (
        lines.filter(F.col("order_date") < as_of)
        .groupBy("customer_id", "category_id", month_start("order_date").alias("month"))
        .agg(F.min("order_date").alias("first_day"))
    )


def retention_by_entry_category(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute retention by the categories bought on each customer's first purchase date.

    `purchases` is the output of `category_months`. The denominator at each month offset includes
    only customers whose tenure is at least that many months.
    """
    first_purchase = F.min("first_day").over(Window.partitionBy("customer_id"))
    cells = (
        purchases.withColumn("is_entry", F.col("first_day") == first_purchase)
        .groupBy("customer_id")
        .agg(
            F.expr("collect_set(category_id) FILTER (WHERE is_entry) AS entries"),
            F.collect_set("month").alias("months"),
            F.min("month").alias("joined"),
        )
        .selectExpr("explode(entries) AS category_id", "months", "joined")
        .selectExpr("category_id", "explode(months) AS month", "joined")
        .groupBy("category_id", "month", "joined")
        .count()
    )

    # Customers are eligible at every offset up to their tenure, so accumulate in descending order.
    tenure = calendar_months_between(F.lit(as_of - timedelta(days=1)), "joined")
    eligibility_window = Window.partitionBy("category_id").orderBy(
        F.desc("months_since_join")
    )
    return (
        cells.select(
            "*",
            calendar_months_between("month", "joined").alias("offset"),
            tenure.alias("age"),
        )
        .selectExpr(
            "category_id",
            "stack(2, offset, count, 0L, age, 0L, if(offset = 0, count, 0L))"
            " AS (months_since_join, active, of_age)",
        )
        .groupBy("category_id", "months_since_join")
        .agg(F.sum("active").alias("active_customers"), F.sum("of_age").alias("of_age"))
        .withColumn("eligible_customers", F.sum("of_age").over(eligibility_window))
        .filter("active_customers > 0")
        .drop("of_age")
        .selectExpr("*", "active_customers / eligible_customers AS retention")
    )


def _derive_cell_keys(activity: DataFrame) -> DataFrame:
    key_exprs = (month_label("joined"), calendar_months_between("month", "joined"))
    return activity.withColumns(dict(zip(CELL_KEYS, key_exprs))).drop("joined")
