"""Standard reports on the raw tables. Order lines are included regardless of amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.customers.rfm import rfm_with_customer
from tillsight.functions.labels import monetary_label, recency_label
from tillsight.functions.numbers import money_sum
from tillsight.operators.joins import lookup
from tillsight.operators.ordering import with_lag_lead, with_ranks
from tillsight.quality.cleaning import enrich_sales
from tillsight.sources.star import Star
from tillsight.storage import materialize


def order_details(star: Star) -> DataFrame:
    """Return order lines with customer name, product name and store city, dropping unmatched ones."""
    return enrich_sales(star).select(
        "order_id", "customer_name", "product_name", "store_city", "total_amount"
    )


def labelled_rfm(rfm_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each buyer's `rfm_metrics` with recency and spend bands, highest spend first."""
    label_columns = {
        "recency_label": recency_label(),
        "monetary_label": monetary_label(),
    }
    labelled_df = rfm_df.drop("last_purchase").withColumns(label_columns)
    return rfm_with_customer(labelled_df, customers).orderBy(
        F.desc("monetary"), "customer_id"
    )


def join_customer_name(df: DataFrame, star: Star) -> DataFrame:
    """Add `customer_name` to order lines or orders, dropping rows with no matching customer."""
    names_df = star.customers.select("customer_id", "customer_name")
    return lookup(df, names_df, "customer_id", skewed_like=star.sales)


def spend_by_name(star: Star, enriched_orders_df: DataFrame | None = None) -> DataFrame:
    """Aggregate `total_spent` and `total_orders` by name, merging customers who share a name.

    Pass a materialized `order_sequence(star)` as `enriched_orders_df` to avoid repeating the
    order-level aggregation and join.
    """
    if enriched_orders_df is None:
        orders_df = star.sales.groupBy("customer_id", "order_id").agg(
            money_sum("total_amount").alias("total_amount")
        )
        enriched_orders_df = join_customer_name(orders_df, star)
    return enriched_orders_df.groupBy("customer_name").agg(
        money_sum("total_amount").alias("total_spent"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def customer_rankings(
    star: Star, enriched_orders_df: DataFrame | None = None
) -> DataFrame:
    """Rank customer names by spend (rank and dense rank) and by order count."""
    totals_df = materialize(spend_by_name(star, enriched_orders_df))
    return with_ranks(
        totals_df,
        ranks={"spend_rank": "total_spent", "frequency_rank": "total_orders"},
        dense_ranks={"spend_dense_rank": "total_spent"},
    ).select(*totals_df.columns, "spend_rank", "spend_dense_rank", "frequency_rank")


def order_sequence(star: Star) -> DataFrame:
    """Compare each order with the customer's previous and next ones, sorted by customer and date."""
    sort_columns = ["order_date", "order_id"]
    orders_df = star.sales.groupBy("customer_id", *sort_columns).agg(
        money_sum("total_amount").alias("total_amount")
    )
    enriched_orders_df = join_customer_name(orders_df, star)
    # `with_lag_lead` already sorts the rows, so no second sort is needed.
    sequenced_df = with_lag_lead(
        enriched_orders_df, "customer_id", sort_columns, ["order_date", "total_amount"]
    )
    return sequenced_df.selectExpr(
        "customer_id",
        "order_id",
        "customer_name",
        "order_date",
        "total_amount",
        "previous.total_amount AS previous_order_amount",
        "next.total_amount AS next_order_amount",
        "datediff(order_date, previous.order_date) AS days_since_last_order",
    )


def product_revenue(star: Star) -> DataFrame:
    """Aggregate revenue and line count by category and product name, merging same-named products."""
    product_totals_df = star.sales.groupBy("product_id").agg(
        money_sum("total_amount").alias("revenue"), F.count("*").alias("lines")
    )
    return (
        product_totals_df.join(star.products, "product_id")
        .groupBy("category_id", "product_name")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum("lines").alias("times_sold"),
        )
        .transform(lookup, star.categories, "category_id", skewed_like=star.products)
        .select(
            "category_id",
            "category_name",
            "product_name",
            "total_revenue",
            "times_sold",
        )
    )


def product_revenue_ranks(star: Star) -> DataFrame:
    """Return `product_revenue` with a `rank_in_category` column.

    Each window partition is bounded by the size of the product catalogue.
    """
    category_window = Window.partitionBy("category_id").orderBy(F.desc("total_revenue"))
    return product_revenue(star).withColumn(
        "rank_in_category", F.rank().over(category_window)
    )


def top_product_per_category(star: Star) -> DataFrame:
    """Return the highest-revenue products in each category, including ties."""
    return product_revenue_ranks(star).filter("rank_in_category = 1")
