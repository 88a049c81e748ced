"""Jobs for customer scoring, segmentation, lifetime value and matching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.baskets.encoding import item_sets
from tillsight.customers import matching, rfm, segments, value
from tillsight.defaults import RUN_DATE
from tillsight.functions.dates import month_start, shift_month
from tillsight.operators import binning
from tillsight.quality.cleaning import (
    CUSTOMER_DETAILS,
    summarize_clean_sales,
    get_complete_customers,
    purchase_days,
    filter_valid_lines,
)
from tillsight.sources.csv_files import write_csv
from tillsight.sources.star import Star
from tillsight.storage import materialize, resolve_output_dir, save


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Compute RFM scores, segments and lifetime values across all customers and export as CSV.

    One row per customer with a clean line. Scores range from 1 to 5, with 5 for the most recent,
    most frequent and highest spending.
    """
    star = Star.from_folder(spark, data_dir)
    segmented = rfm.segment_customers(rfm.clean_rfm(star, as_of, *CUSTOMER_DETAILS))
    write_csv(segmented, f"{resolve_output_dir(spark, output_dir)}/customer_segments")
    return segmented


def rfm_metrics(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute each customer's unscored recency, frequency and monetary value from clean sales."""
    return rfm.clean_rfm(Star.from_folder(spark, data_dir), as_of)


def customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who have a clean line, with name, city and state."""
    star = Star.from_folder(spark, data_dir)
    buyers = filter_valid_lines(star).select("customer_id").distinct()
    return get_complete_customers(star).join(buyers, "customer_id", "left_semi")


def store_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Score and segment customers within each store, for local campaigns.

    One row per store and customer. Each store is scored independently.
    """
    group_keys = ["store_id"]
    return rfm.rfm_scores(
        rfm.clean_rfm(Star.from_folder(spark, data_dir), as_of, by=group_keys),
        group_keys,
    )


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Score customers using approximate quintiles to avoid the cost of an exact sort.

    One row per customer. The metrics are exact, and each quintile boundary has a rank error of at
    most 0.1% of the customer count.
    """
    return rfm.approximate_rfm_scores(rfm_metrics(spark, data_dir, as_of))


def recency_equal_width_bins(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, bins: int = 5
) -> DataFrame:
    """Assign customers to equal-width bins by days since their last purchase."""
    recency = materialize(
        rfm_metrics(spark, data_dir, as_of).select("customer_id", "recency")
    )
    return binning.equal_width_bins(recency, "recency", bins)


def active_months_adaptive_bins(
    spark: SparkSession, data_dir: str, bins: int = 5
) -> DataFrame:
    """Bin customers by their number of months with a purchase.

    Falls back to equal-width bins if ties prevent quantile binning. One row per customer, including
    the binning method, which is the same for all rows.
    """
    active_months = (
        F.count_distinct(month_start("order_date")).cast("int").alias("active_months")
    )
    activity = summarize_clean_sales(
        Star.from_folder(spark, data_dir),
        lambda lines: lines.groupBy("customer_id").agg(active_months),
    )
    return binning.with_adaptive_bins(
        materialize(activity), ["active_months"], bins=bins
    ).selectExpr(
        *activity.columns, "active_months_method AS method", "active_months_bin AS bin"
    )


def segment_revenue(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Summarize customer count and revenue per segment."""
    return segments.segment_revenue(rfm.rfm_scores(rfm_metrics(spark, data_dir, as_of)))


def segment_rule_agreement(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Cross-tabulate threshold segments from raw sales against score segments from clean sales.

    One row per pair of segments, with its share of the threshold segment. Buyers without a clean
    line are 'Unscored'.
    """
    star = Star.from_folder(spark, data_dir)
    raw_rfm = rfm.rfm_with_customer(rfm.rfm_metrics(star.sales, as_of), star.customers)
    return segments.compare_segmentations(
        raw_rfm, rfm.rfm_scores(rfm.clean_rfm(star, as_of))
    )


def segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, months: int = 3
) -> DataFrame:
    """Count customer transitions between score segments since the start of an earlier month.

    One row per source and target segment, with those customers' spend between the two dates. Scores
    for each date use only the sales before that date.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    start_date = shift_month(as_of, -months)
    star = Star.from_folder(spark, data_dir)
    rfm_snapshots = summarize_clean_sales(
        star, lambda lines: segments.point_in_time_rfm(lines, (start_date, as_of))
    )
    return segments.migration(rfm_snapshots, start_date)


def monthly_segment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
    months: int = 24,
) -> DataFrame:
    """Backfill month-start snapshots of each customer's threshold segment and return segment sizes.

    Existing snapshot partitions outside the backfill range are preserved.
    """
    snapshot_dates = [shift_month(as_of, offset) for offset in range(1 - months, 1)]
    star = Star.from_folder(spark, data_dir)
    snapshots = segments.monthly_snapshots(
        star.sales, star.customers, snapshot_dates[0], snapshot_dates[-1]
    )
    path = f"{resolve_output_dir(spark, output_dir)}/segment_snapshots"
    return segments.segment_sizes(
        segments.write_snapshots(snapshots, snapshot_dates, path)
    )


def segment_mix_projection(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, months: int = 24
) -> DataFrame:
    """Forecast threshold segment sizes a year ahead from historical monthly transition rates.

    One row per forecast month and segment. Assumes a fixed customer base.
    """
    start_date = shift_month(as_of, 1 - months)
    end_date = shift_month(as_of, 0)
    star = Star.from_folder(spark, data_dir)
    return segments.forecast_segment_sizes(
        segments.monthly_snapshots(star.sales, star.customers, start_date, end_date)
    )


def tenure_adjusted_clv(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Project annual customer value, adjusted for tenure so new and old customers are comparable.

    One row per customer. The purchase rate is orders per calendar month since their first purchase.
    """
    star = Star.from_folder(spark, data_dir)
    return summarize_clean_sales(
        star, lambda lines: value.tenure_adjusted_clv(lines, as_of)
    )


def churn_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """List repeat customers at risk of churn, highest value first.

    One row per customer with three or more purchase days who has been inactive for more than twice
    their median interval between purchases.
    """
    return value.churn_watchlist(
        purchase_days(Star.from_folder(spark, data_dir)), as_of
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and assign ABC tiers at 80% and 95% of cumulative revenue.

    One row per customer, with the running total and the tier A, B or C.
    """
    star = Star.from_folder(spark, data_dir)
    return value.revenue_concentration(
        summarize_clean_sales(star, value.customer_spend)
    )


def rfm_net_of_returns(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute each customer's RFM metrics excluding returned orders.

    One row per customer. Return records have no amount, so each returned order is deducted in full,
    exactly once.
    """
    star = Star.from_folder(spark, data_dir)
    return summarize_clean_sales(
        star, lambda lines: value.rfm_net_of_returns(lines, star.returns, as_of)
    )


def customer_master_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Write a denormalized table with one row per account, for campaigns and dashboards.

    Columns cover segment, lifetime value, cohort, favourite category, product variety and returned
    orders. Accounts without clean sales are included.
    """
    customer_master = value.master_table(Star.from_folder(spark, data_dir), as_of)
    return save(
        customer_master, f"{resolve_output_dir(spark, output_dir)}/customer_master"
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts so they can be merged.

    One row per account, with the lowest id in its group. Accounts match if they share a location
    and their names differ by at most one character.
    """
    return matching.duplicate_groups(Star.from_folder(spark, data_dir).customers)


def merged_customer_scores(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Score and segment customers after merging the sales of likely duplicate accounts.

    One row per group of accounts with a clean line, keyed by the group's lowest id.
    """
    star = Star.from_folder(spark, data_dir)
    groups = matching.duplicate_groups(star.customers)
    return rfm.rfm_scores(matching.pooled_rfm(star, groups, as_of))


def lookalike_customers(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, threshold: float = 0.5
) -> DataFrame:
    """Build a lookalike audience of customers whose purchases resemble a champion's.

    One row per non-champion whose product set has a Jaccard similarity of at least `threshold` with
    any champion's. The false negative rate at the threshold is about 1%.
    """
    star = Star.from_folder(spark, data_dir)
    scores = rfm.rfm_scores(rfm.clean_rfm(star, as_of))
    return matching.lookalikes(
        item_sets(filter_valid_lines(star), "customer_id"), scores, threshold
    )
