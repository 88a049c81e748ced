"""Jobs that load the warehouse and produce its standard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.customers.rfm import rfm_metrics
from tillsight.defaults import RUN_DATE
from tillsight.sources.schema import SALES, SALES_FEED
from tillsight.sources.star import Star
from tillsight.storage import materialize, resolve_output_dir
from tillsight.warehouse import reports
from tillsight.warehouse.catalog import Warehouse
from tillsight.warehouse.feeds import FeedLoader
from tillsight.warehouse.published import ReportPublisher


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "star_schema",
) -> DataFrame:
    """Create and load the six typed tables in a database and return their load counts.

    One row per table. Rows that violate a key or length constraint are rejected, never truncated.
    """
    warehouse = Warehouse.open(spark, database, output_dir)
    return materialize(warehouse.rebuild(Star.from_folder(spark, data_dir)))


def sales_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw sales feed into a typed table, quarantining invalid messages.

    One row per message, with the status 'loaded' or its first validation failure. A rerun with the
    same output directory appends only new messages.
    """
    loader = FeedLoader(spark, resolve_output_dir(spark, output_dir))
    loader.load(SALES_FEED.read(spark, data_dir))
    return loader.outcomes()


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order line with its customer name, product name and store city.

    One row per line with a matching customer, product and store. No cleaning is applied.
    """
    return reports.order_details(Star.from_folder(spark, data_dir))


def rfm_raw(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Compute each customer's last purchase, recency, frequency and spend from raw order lines.

    One row per customer id in sales, including ids missing from the customer dimension. Lines with
    a null id are grouped into one row.
    """
    return rfm_metrics(SALES.read(spark, data_dir), as_of)


def customer_profile_view(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Publish the `customer_profile` view of each customer's orders, spend and last purchase.

    One row per customer. Customers with no purchases have zero orders and null metrics.
    """
    return ReportPublisher.in_session(Star.from_folder(spark, data_dir)).profile_view(
        as_of
    )


def rfm_report(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Publish and call the SQL function `rfm_report`, which segments buyers by fixed thresholds.

    One row per known buyer, highest spend first. The function takes the run date.
    """
    return ReportPublisher.in_session(Star.from_folder(spark, data_dir)).rfm_report(
        as_of
    )


def spend_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and order count by customer name, merging customers who share a name."""
    return reports.spend_by_name(Star.from_folder(spark, data_dir))


def customer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer names by total spend and by order count.

    One row per name, so customers who share a name are merged. Ties share a rank, and null spend
    ranks last.
    """
    return reports.customer_rankings(Star.from_folder(spark, data_dir))


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order with the customer's previous and next orders.

    One row per known customer, order and date, sorted by customer, date and order id. Null dates
    sort first.
    """
    return reports.order_sequence(Star.from_folder(spark, data_dir))


def labelled_rfm(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Label each buyer with a recency band and a spend band.

    One row per known buyer, highest spend first.
    """
    star = Star.from_folder(spark, data_dir)
    return reports.labelled_rfm(rfm_metrics(star.sales, as_of), star.customers)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and order line count by category and product name."""
    return reports.product_revenue(Star.from_folder(spark, data_dir))


def product_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each category.

    One row per category and product name with sales. Ties share a rank.
    """
    return reports.product_revenue_ranks(Star.from_folder(spark, data_dir))


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product with the highest revenue in each category, keeping ties."""
    return reports.top_product_per_category(Star.from_folder(spark, data_dir))
