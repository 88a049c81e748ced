"""Transform raw order lines into the clean sales used by downstream analyses.

A line is clean if its customer, product and store exist in the dimensions, its quantity and amount
are positive, and none of `SALES_COLUMNS` is null. Lines are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import money_sum
from tillsight.operators.joins import fits_broadcast, lookup
from tillsight.sources.star import Star

CUSTOMER_DETAILS = ("customer_name", "city", "state")

SALES_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "quantity",
    *CUSTOMER_DETAILS,
    "product_name",
    "category_id",
    "store_city",
)


def join_dimensions(star: Star, how: str = "inner") -> DataFrame:
    """Join the order lines to the customer, product and store dimensions."""
    lines = star.sales
    for dimension in (
        star.customers.select("customer_id", *CUSTOMER_DETAILS),
        star.products.select("product_id", "product_name", "category_id"),
        star.stores.select("store_id", "store_city"),
    ):
        lines = lookup(
            lines, dimension, dimension.columns[0], how, skewed_like=star.sales
        )
    return lines


def enrich_sales(star: Star) -> DataFrame:
    """Inner join the uncleaned lines to their dimensions and select `SALES_COLUMNS`."""
    return join_dimensions(star).select(*SALES_COLUMNS)


def normalize_dates(sales: DataFrame) -> DataFrame:
    """Cast a string or timestamp `order_date` to a date. Malformed strings raise an error."""
    return sales.withColumn("order_date", F.to_date("order_date"))


def filter_positive_sales(sales: DataFrame) -> DataFrame:
    """Drop lines whose amount or quantity is zero, negative or null."""
    return sales.filter("total_amount > 0 AND quantity > 0")


def drop_incomplete_sales(sales: DataFrame) -> DataFrame:
    """Drop lines with a null in any of `SALES_COLUMNS`. Empty strings don't count as null."""
    return sales.filter(is_complete())


def is_complete() -> Column:
    """Return a not-null check on all `SALES_COLUMNS` that supports predicate pushdown."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in SALES_COLUMNS))


def clean(enriched: DataFrame) -> DataFrame:
    """Normalize dates and drop non-positive or incomplete lines from the enriched sales."""
    return drop_incomplete_sales(filter_positive_sales(normalize_dates(enriched)))


def clean_lines(
    star: Star,
    *columns: str,
    lines: DataFrame | None = None,
    tasks: int | None = None,
    valid: DataFrame | None = None,
) -> DataFrame:
    """Return the given columns of the clean lines, which may include `fact_sales` columns.

    `lines` is a batch or streaming DataFrame to clean instead of `star.sales`. If the customer join
    requires a shuffle, `tasks` sets its number of tasks.

    If `valid`, a materialized aggregate of `filter_valid_lines`, is given, only the customer checks
    are applied to it.
    """
    customer_cols = [column for column in columns if column in CUSTOMER_DETAILS]
    customers = get_complete_customers(star).select("customer_id", *customer_cols)
    valid_df, skewed_like = (
        (filter_valid_lines(star, lines), star.sales)
        if valid is None
        else (valid, valid)
    )
    joined = lookup(
        valid_df, customers, "customer_id", skewed_like=skewed_like, tasks=tasks
    )
    return joined.select(*columns)


def summarize_clean_sales(
    star: Star,
    summarize: Callable[[DataFrame], DataFrame],
    *customer_cols: str,
    valid: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the clean lines with `summarize` and add the given customer columns.

    The customer checks keep or drop all of a customer's lines, so the large customer dimension is
    joined after aggregation. `summarize` must keep `customer_id` and return few rows per customer.

    `valid` is a materialized aggregate of `filter_valid_lines` to summarize instead of the lines.
    """
    customers = get_complete_customers(star).select("customer_id", *customer_cols)
    return summarize(filter_valid_lines(star) if valid is None else valid).join(
        customers, "customer_id"
    )


def get_clean_amounts(star: Star, *columns: str) -> DataFrame:
    """Select `customer_id`, `total_amount` and `columns` from the clean lines for aggregation.

    If the customer join requires a shuffle, amounts are pre-aggregated by the other columns.
    """
    customers = get_complete_customers(star).select("customer_id")
    amounts = filter_valid_lines(star).select("customer_id", *columns, "total_amount")
    if not fits_broadcast(customers):
        spend = money_sum("total_amount").alias("total_amount")
        amounts = amounts.groupBy("customer_id", *columns).agg(spend)
    return lookup(amounts, customers, "customer_id", skewed_like=star.sales)


def purchase_days(star: Star) -> DataFrame:
    """Sum clean sales by `customer_id` and `order_date`.

    Each customer has at most one row per day, so windows partitioned by customer are safe even for
    high-volume customers.
    """
    spend = money_sum("total_amount").alias("total_amount")
    return summarize_clean_sales(
        star, lambda lines: lines.groupBy("customer_id", "order_date").agg(spend)
    )


def filter_valid_lines(star: Star, lines: DataFrame | None = None) -> DataFrame:
    """Apply all cleaning rules except the customer checks, and add product and store attributes."""
    valid_df = filter_positive_sales(star.sales if lines is None else lines).filter(
        "order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL"
    )
    for dimension in (
        get_complete_products(star),
        _select_non_null(star.stores, "store_id", "store_city"),
    ):
        valid_df = lookup(
            valid_df, dimension, dimension.columns[0], skewed_like=star.sales
        )
    return valid_df


def get_complete_customers(star: Star) -> DataFrame:
    """Return the customers with no nulls in the required columns."""
    return _select_non_null(star.customers, "customer_id", *CUSTOMER_DETAILS)


def get_complete_products(star: Star) -> DataFrame:
    """Return the products with no nulls in the required columns."""
    return _select_non_null(star.products, "product_id", "product_name", "category_id")


def _select_non_null(dimension: DataFrame, *columns: str) -> DataFrame:
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return dimension.filter(all_not_null).selectExpr(*columns)
