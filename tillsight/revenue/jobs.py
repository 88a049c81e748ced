"""Jobs that compute dashboard revenue metrics from clean sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.baskets.encoding import Baskets
from tillsight.customers.rfm import (
    RFM_COLUMNS,
    clean_rfm,
    with_lifetime_values,
    order_totals,
    rfm_metrics,
    rfm_scores,
    segment_customers,
)
from tillsight.customers.value import customer_spend
from tillsight.defaults import RUN_DATE
from tillsight.functions.dates import month_start, quarter_label
from tillsight.functions.numbers import money_sum
from tillsight.operators.binning import quantile_bins
from tillsight.operators.joins import lookup
from tillsight.quality.cleaning import (
    get_clean_amounts,
    summarize_clean_sales,
    get_complete_customers,
    filter_valid_lines,
)
from tillsight.revenue import buyers, dashboard, returns, slices
from tillsight.sources.star import Star
from tillsight.storage import run_concurrently, materialize, resolve_output_dir, save


def dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Write the datasets for the dashboard's six charts.

    Returns one row per chart and item: segment sizes, score distribution, city revenue, top
    spenders, top lifetime values, and every customer's recency and spend.
    """
    segments = _build_segments(Star.from_folder(spark, data_dir), as_of)
    return dashboard.write_charts(segments, resolve_output_dir(spark, output_dir))


def summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Report customer and order counts, revenue, top customers and each segment's share.

    Returns one row of totals. The segment shares are logged and written alongside it.
    """
    star = Star.from_folder(spark, data_dir)
    customers = get_complete_customers(star).select("customer_id", "customer_name")
    orders = materialize(order_totals(filter_valid_lines(star)))
    rfm = rfm_metrics(orders, as_of).join(customers, "customer_id")
    clean_orders = lookup(
        orders, customers.select("customer_id"), "customer_id", "left_semi"
    )
    output_path = resolve_output_dir(spark, output_dir)
    writes = [
        lambda: dashboard.write_kpis(
            clean_orders, with_lifetime_values(rfm), output_path
        ),
        lambda: dashboard.write_shares(
            rfm_scores(rfm.select("customer_id", *RFM_COLUMNS)), output_path
        ),
    ]
    return run_concurrently(spark, writes)[0]


def segment_counts(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count the customers in each segment, largest first."""
    return dashboard.segment_counts(
        _build_segments(Star.from_folder(spark, data_dir), as_of)
    )


def segment_shares(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each segment's customer count and percentage of all customers."""
    return dashboard.segment_shares(
        _build_segments(Star.from_folder(spark, data_dir), as_of)
    )


def score_distribution(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count the customers by total RFM score."""
    return dashboard.score_distribution(
        _build_segments(Star.from_folder(spark, data_dir), as_of)
    )


def recency_spend_points(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each customer's recency, spend and segment, to identify churn risks."""
    return dashboard.recency_spend_points(
        _build_segments(Star.from_folder(spark, data_dir), as_of)
    )


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by customer city, highest first."""
    spend = summarize_clean_sales(
        Star.from_folder(spark, data_dir), customer_spend, "city"
    )
    return dashboard.city_revenue(spend)


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, limit: int = 7
) -> DataFrame:
    """List the customers with the highest total spend."""
    spend = summarize_clean_sales(
        Star.from_folder(spark, data_dir), customer_spend, "customer_name"
    )
    return dashboard.top_customers(spend, "monetary", limit)


def top_customers_by_clv(
    spark: SparkSession, data_dir: str, limit: int = 7
) -> DataFrame:
    """List the customers with the highest projected lifetime value."""
    rfm = clean_rfm(Star.from_folder(spark, data_dir), RUN_DATE, "customer_name")
    return dashboard.top_customers(with_lifetime_values(rfm), "clv_projected", limit)


def segment_scatter_sample(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, size: int = 200
) -> DataFrame:
    """Draw a deterministic sample, stratified by segment, for a recency vs. spend scatter plot.

    Returns one row per sampled customer, weighted by how many of their segment they represent.
    """
    return dashboard.scatter_sample(
        _build_segments(Star.from_folder(spark, data_dir), as_of), size
    )


def order_value_quantile_bins(
    spark: SparkSession, data_dir: str, bins: int = 5
) -> DataFrame:
    """Bin all orders by value using exact quantiles.

    Returns one row per order, with its bin and the bin edges.
    """
    lines = get_clean_amounts(Star.from_folder(spark, data_dir), "order_id")
    orders = lines.groupBy("order_id").agg(
        money_sum("total_amount").alias("order_value")
    )
    return quantile_bins(materialize(orders), "order_value", bins)


def revenue_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of revenue, units, orders and customers by month, city and category.

    Returns one row per cube cell, where null marks a rolled-up dimension. Order and customer counts
    are distinct within a cell, so they are not additive across cells.
    """
    cube = slices.revenue_cube(Star.from_folder(spark, data_dir))
    return save(cube, f"{resolve_output_dir(spark, output_dir)}/revenue_cube")


def store_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly revenue with prior periods and with the other stores.

    Returns one row per store and month with sales. Comparisons to a month without sales are null.
    """
    star = Star.from_folder(spark, data_dir)
    return slices.store_monthly_trend(
        get_clean_amounts(star, "store_id", "store_city", "order_date")
    )


def approx_buyer_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per store and month, and roll them up by store city and quarter.

    Returns one row per city and quarter, where null marks a rolled-up dimension. Revenue is exact;
    buyer counts are typically accurate to about 1%.
    """
    lines = get_clean_amounts(
        Star.from_folder(spark, data_dir), "store_id", "store_city", "order_date"
    )
    group_cols = ["store_id", "store_city", month_start("order_date").alias("month")]
    monthly = save(
        buyers.buyer_summaries(lines, group_cols, "total_amount"),
        f"{resolve_output_dir(spark, output_dir)}/buyer_summaries",
    )
    quarterly = monthly.withColumn("order_quarter", quarter_label("month"))
    return buyers.estimate_buyers(
        buyers.roll_up(quarterly, ["store_city", "order_quarter"])
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's order return rate and most common return reason.

    Returns one row per product name with sales.
    """
    star = Star.from_folder(spark, data_dir)
    return returns.product_return_rates(Baskets.of_orders(star), star.returns)


def _build_segments(star: Star, as_of: date) -> DataFrame:
    return segment_customers(clean_rfm(star, as_of, "customer_name", "city"))
