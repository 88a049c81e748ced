"""Customer lifecycle metrics: conversion, repeat purchases, activity and churn.

Inputs have one row per customer and day or month. Unpartitioned windows run over aggregates with at
most one row per calendar day, so their size does not grow with the number of customers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_label
from tillsight.functions.labels import LAPSED_DAYS, RECENT_DAYS


def signup_conversion(customers: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute conversion counts and median days to first purchase per signup month."""
    return (
        customers.filter("signup_date IS NOT NULL")
        .join(cohorts, "customer_id", "left")
        .withColumn("delay", F.datediff("first_purchase_date", "signup_date"))
        .groupBy(month_label("signup_date").alias("signup_month"))
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count(delay) AS buyers"),
            F.expr("count_if(delay < 0) AS bought_before_signup"),
            F.expr("count_if(delay BETWEEN 0 AND 30) AS within_30_days"),
            # The median's aggregation buffer holds one counter per distinct delay.
            F.expr("median(delay) FILTER (WHERE delay >= 0) AS median_delay"),
        )
    )


def repeat_purchase_curve(purchase_days: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days from first to second purchase.

    Customers with a single purchase day are right-censored on the day before `as_of`.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    observed_until = F.coalesce("second", F.lit(as_of - timedelta(days=1)))
    duration_counts = (
        purchase_days.filter(F.col("order_date") < as_of)
        .withColumns(
            {
                "visit": F.row_number().over(customer_window),
                "second": F.lead("order_date").over(customer_window),
            }
        )
        .filter("visit = 1")
        .groupBy(F.datediff(observed_until, "order_date").alias("days"))
        .agg(
            F.expr("count(second) AS repeated"),
            F.expr("count_if(second IS NULL) AS censored"),
        )
    )
    survival_probability = F.product(F.expr("1 - repeated / at_risk")).over(
        Window.orderBy("days")
    )
    return duration_counts.selectExpr(
        "days",
        "sum(repeated + censored) OVER (ORDER BY days DESC) AS at_risk",
        "repeated",
        "censored",
    ).withColumn("not_yet_repeated", survival_probability)


def monthly_flows(activity: DataFrame) -> DataFrame:
    """Count active, new, retained, reactivated and lost customers per month."""
    previous_month = F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_counts = (
        activity.withColumn("previous", previous_month)
        .groupBy("month")
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("count_if(previous IS NULL) AS new_customers"),
            F.expr("count_if(previous = add_months(month, -1)) AS retained_customers"),
            F.expr(
                "count_if(previous < add_months(month, -1)) AS reactivated_customers"
            ),
        )
    )
    month_window = Window.orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    prior_active = F.when(
        is_consecutive, F.lag("active_customers").over(month_window)
    ).otherwise(0)
    return monthly_counts.select(
        month_label("month").alias("order_month"),
        *monthly_counts.columns[1:],
        (prior_active - F.col("retained_customers")).alias("lost_customers"),
    )


def rolling_activity(
    purchase_days: DataFrame,
    recent_days: int = RECENT_DAYS,
    lapsed_days: int = LAPSED_DAYS,
) -> DataFrame:
    """Count the customers in each recency band for every day with a sale.

    Each purchase generates one interval per band, ending at the next band or the next purchase.
    Interval starts and ends are aggregated into daily deltas, whose running sum gives the counts.
    """
    next_purchase = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    intervals = (
        purchase_days.withColumn("following", next_purchase)
        .groupBy("order_date", "following")
        .count()
        .selectExpr(
            "count",
            "following",
            f"""stack(4,
                'buying', order_date, order_date + 1,
                'recent', order_date, order_date + {recent_days + 1:d},
                'moderate', order_date + {recent_days + 1:d}, order_date + {lapsed_days + 1:d},
                'lapsed', order_date + {lapsed_days + 1:d}, date(NULL)) AS (band, starts, expires)""",
        )
        .filter("following IS NULL OR starts < following")
    )
    band_columns = {
        "buying": "buyers_that_day",
        "recent": "recent_customers",
        "moderate": "moderate_customers",
        "lapsed": "lapsed_customers",
    }
    daily_deltas = (
        intervals.selectExpr(
            "band",
            "stack(2, starts, count, least(expires, following), -count) AS (as_of_date, change)",
        )
        .filter("as_of_date IS NOT NULL")
        .groupBy("as_of_date")
        .agg(
            *[
                F.expr(f"sum(if(band = '{band}', change, 0)) AS {band}")
                for band in band_columns
            ]
        )
    )
    running_totals = [
        f"sum({band}) OVER (ORDER BY as_of_date) AS {name}"
        for band, name in band_columns.items()
    ]
    return daily_deltas.selectExpr("as_of_date", *running_totals).filter(
        "buyers_that_day > 0"
    )
