"""Cohort and customer lifecycle jobs, computed from clean sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.cohorts import lifecycle, retention
from tillsight.defaults import RUN_DATE
from tillsight.quality.cleaning import (
    summarize_clean_sales,
    purchase_days,
    filter_valid_lines,
)
from tillsight.revenue.buyers import buyer_summaries, estimate_buyers
from tillsight.sources.csv_files import export_csv
from tillsight.sources.star import Star
from tillsight.storage import resolve_output_dir


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase date and cohort month."""
    return summarize_clean_sales(
        Star.from_folder(spark, data_dir), retention.customer_cohorts
    )


def cohort_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every sale with its customer's cohort and the months since joining, for drill-down.

    One row per clean line. Offsets are based on calendar months, not elapsed days.
    """
    star = Star.from_folder(spark, data_dir)
    cohorts = summarize_clean_sales(star, retention.customer_cohorts)
    return retention.cohort_offsets(filter_valid_lines(star), cohorts)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers by cohort and months since joining.

    One row per cohort and month that has buyers.
    """
    return retention.cohort_counts(_load_monthly_activity(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention percentage for every month that has buyers."""
    return retention.cohort_retention(cohort_counts(spark, data_dir))


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot buyer counts to one row per cohort and one column per month since joining."""
    return retention.cohort_pivot(cohort_counts(spark, data_dir), "num_customers")


def retention_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cohort retention matrix as CSV and return it in long format.

    One row per cohort for each month offset observed in any cohort. Cells without buyers are null,
    and retention can increase from one month to the next.
    """
    matrix = retention.retention_matrix(_load_monthly_activity(spark, data_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/retention_matrix"
    return retention.unpivot_retention_matrix(export_csv(matrix, path))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative revenue per acquired customer.

    One row per cohort and month that has sales.
    """
    return retention.revenue_curve(_load_monthly_activity(spark, data_dir))


def approx_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's monthly buyers per state using cardinality sketches.

    One row per state, cohort and month. Revenue is exact; buyer counts are typically accurate to
    about 1%.
    """
    activity = retention.with_cell_keys(
        _load_monthly_activity(spark, data_dir, "state")
    )
    return estimate_buyers(
        buyer_summaries(activity, ["state", *retention.CELL_KEYS], "revenue")
    )


def retention_by_entry_category(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare retention by first-purchase category, to see which ones lead to repeat purchases.

    One row per category and month since joining. A customer counts towards every category they
    bought on their first purchase date.
    """
    star = Star.from_folder(spark, data_dir)
    purchases = summarize_clean_sales(
        star, lambda lines: retention.category_months(lines, as_of)
    )
    return retention.retention_by_entry_category(purchases, as_of)


def repeat_purchase_curve(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate time to second purchase, treating one-time buyers as right-censored.

    One row per observed duration in days, with the share yet to make a second purchase.
    """
    return lifecycle.repeat_purchase_curve(
        purchase_days(Star.from_folder(spark, data_dir)), as_of
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure signup-to-purchase conversion and time to first purchase by signup month.

    One row per month. Accounts that bought before signing up are counted separately and excluded
    from the median.
    """
    star = Star.from_folder(spark, data_dir)
    cohorts = summarize_clean_sales(star, retention.customer_cohorts)
    return lifecycle.signup_conversion(star.customers, cohorts)


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, reactivated and lost customers per month.

    One row per month with a buyer. Lost customers bought in the previous month but not in this one.
    """
    return lifecycle.monthly_flows(_load_monthly_activity(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per day in the recent, moderate and lapsed recency bands.

    One row per day with a sale. Band cutoffs are 30 and 90 days after a customer's latest purchase.
    """
    return lifecycle.rolling_activity(purchase_days(Star.from_folder(spark, data_dir)))


def _load_monthly_activity(
    spark: SparkSession, data_dir: str, *detail_columns: str
) -> DataFrame:
    return summarize_clean_sales(
        Star.from_folder(spark, data_dir), retention.monthly_activity, *detail_columns
    )
