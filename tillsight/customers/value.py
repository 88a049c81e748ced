"""Customer value metrics: revenue concentration, lifetime value, churn risk and returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.customers.rfm import segment_customers
from tillsight.functions.dates import days_since, month_label, calendar_months_between
from tillsight.functions.numbers import MONEY, money_or_zero, money_sum
from tillsight.operators.grouping import repartition_and_group
from tillsight.operators.joins import lookup
from tillsight.operators.ordering import with_row_number, with_running_totals
from tillsight.quality.cleaning import get_complete_customers, filter_valid_lines
from tillsight.session import compute_task_count
from tillsight.sources.star import Star
from tillsight.storage import materialize


def customer_spend(lines: DataFrame) -> DataFrame:
    """Return each customer's total spend as `monetary`."""
    return lines.groupBy("customer_id").agg(money_sum("total_amount").alias("monetary"))


def revenue_concentration(
    spend: DataFrame, tier_a_pct: int = 80, tier_b_pct: int = 95
) -> DataFrame:
    """Rank customers by spend and assign ABC tiers by the revenue share of those ranked higher."""
    running_totals = with_running_totals(
        spend,
        [F.desc("monetary"), "customer_id"],
        {"position": F.lit(1), "through": F.col("monetary")},
        grand_totals={"total": "through"},
    )
    return running_totals.selectExpr(
        "customer_id",
        "monetary",
        "position",
        f"CAST(through AS {MONEY}) AS cumulative_revenue",
        "double(through) / double(total) AS cumulative_share",
        f"""CASE WHEN (through - monetary) * 100 < total * {tier_a_pct:d} THEN 'A'
                 WHEN (through - monetary) * 100 < total * {tier_b_pct:d} THEN 'B'
                 ELSE 'C' END AS tier""",
    )


def tenure_adjusted_clv(lines: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Project each customer's value over `months` from their monthly spend since first purchase."""
    tenure = F.greatest(
        calendar_months_between(F.lit(as_of), F.min("order_date")), F.lit(1)
    )
    return (
        lines.groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
            tenure.alias("tenure_months"),
        )
        .selectExpr(
            "customer_id",
            "frequency",
            "double(monetary) / frequency AS avg_order_value",
            "tenure_months",
            "frequency / tenure_months AS orders_per_month",
        )
        .selectExpr(
            "*", f"avg_order_value * orders_per_month * {months:d} AS clv_annual"
        )
    )


def churn_watchlist(
    daily_spend: DataFrame, as_of: date, min_days: int = 3, overdue_factor: float = 2
) -> DataFrame:
    """Rank overdue repeat customers by descending spend.

    A customer is overdue when their recency exceeds `overdue_factor` times their median gap
    between purchases. `daily_spend` has one row per customer and purchase day.
    """
    prev_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    overdue = (
        daily_spend.withColumn("gap", F.datediff("order_date", prev_date))
        .groupBy("customer_id")
        .agg(
            F.expr("int(count(*)) AS purchase_days"),
            F.median("gap").alias("median_gap"),
            days_since(F.max("order_date"), as_of).alias("recency"),
            money_sum("total_amount").alias("monetary"),
        )
        .filter(F.col("purchase_days") >= min_days)
        .filter(F.col("recency") > F.col("median_gap") * overdue_factor)
    )
    return with_row_number(overdue, [F.desc("monetary"), "customer_id"], "priority")


def orders_with_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Return one row per customer and order, with its dates, amount and a `returned` flag."""
    orders = lines.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        money_sum("total_amount").alias("amount"),
    )
    returned_ids = returns.filter("order_id IS NOT NULL").selectExpr(
        "order_id", "true AS returned"
    )
    flagged = lookup(
        orders, returned_ids.distinct(), "order_id", "left", skewed_like=lines
    )
    return flagged.fillna({"returned": False})


def rfm_net_of_returns(lines: DataFrame, returns: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's return totals and their RFM metrics excluding returned orders."""
    returned = F.col("returned")
    amount = F.col("amount")
    return (
        orders_with_returns(lines, returns)
        .groupBy("customer_id")
        .agg(
            F.count_if(returned).alias("returned_orders"),
            money_or_zero(F.sum(F.when(returned, amount))).alias("returned_amount"),
            days_since(F.max(F.when(~returned, F.col("last_date"))), as_of).alias(
                "net_recency"
            ),
            F.count_if(~returned).alias("net_frequency"),
            money_or_zero(F.sum(F.when(~returned, amount))).alias("net_monetary"),
        )
    )


def master_table(star: Star, as_of: date) -> DataFrame:
    """Build one wide row per account: segment, value, cohort, favourite category and returns.

    Sales are aggregated by order and by product in a single scan. The result has nearly as many
    rows as the input, so the partition count scales with the sales to keep task size bounded.
    """
    num_tasks = compute_task_count(star.sales.sparkSession, star.sales.count())
    keys = ("order_id", "order_date", "category_id", "product_name")
    by_order = "order_id, order_date, NULL, NULL"
    by_product = "NULL, NULL, category_id, product_name"
    amounts = filter_valid_lines(star).selectExpr(
        "customer_id",
        "total_amount",
        f"stack(2, {by_order}, {by_product}) AS ({', '.join(keys)})",
    )
    spend = money_sum("total_amount").alias("total_amount")
    totals = materialize(
        repartition_and_group(amounts, num_tasks, "customer_id", *keys).agg(spend)
    )
    order_metrics = (
        orders_with_returns(totals.filter("order_id IS NOT NULL"), star.returns)
        .groupBy("customer_id")
        .agg(
            days_since(F.max("last_date"), as_of).alias("recency"),
            F.count("*").alias("frequency"),
            money_sum("amount").alias("monetary"),
            month_label(F.min("first_date")).alias("cohort_month"),
            F.count_if("returned").alias("returned_orders"),
        )
        .join(get_complete_customers(star), "customer_id", "left_semi")
    )
    product_metrics = (
        totals.filter("order_id IS NULL")
        .repartition(num_tasks, "customer_id")
        .groupBy("customer_id", "category_id")
        .agg(
            F.sum("total_amount").alias("spend"),
            F.collect_list("product_name").alias("names"),
        )
        .groupBy("customer_id")
        .agg(
            F.expr(
                "min(struct(-spend, category_id)).category_id AS favourite_category_id"
            ),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_list(names))))) AS products"
            ),
        )
    )
    buyers = segment_customers(order_metrics).join(product_metrics, "customer_id")
    return star.customers.join(buyers, "customer_id", "left").selectExpr(
        "customer_id",
        "customer_name",
        "segment",
        "rfm_score",
        "monetary",
        "clv_projected",
        "cohort_month",
        "favourite_category_id",
        "coalesce(products, 0) AS distinct_products",
        "coalesce(returned_orders, 0) AS returned_orders",
    )
