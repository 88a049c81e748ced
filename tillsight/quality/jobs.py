"""Jobs that build the clean sales and audit the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillsight.quality import audits, cleaning
from tillsight.sources import schema
from tillsight.sources.star import Star
from tillsight.storage import resolve_output_dir

_CANDIDATE_KEYS = (
    (schema.SALES, ("order_id", "product_id")),
    (schema.CUSTOMER_FEED, ("customer_id",)),
    *[(table, (table.key,)) for table in schema.STAR_TABLES if table.unique_key],
)

# (child, parent) table pairs. Each foreign key column has the same name as the parent's key.
_FOREIGN_KEYS = (
    (schema.SALES, schema.CUSTOMERS),
    (schema.SALES, schema.PRODUCTS),
    (schema.SALES, schema.STORES),
    (schema.PRODUCTS, schema.CATEGORIES),
    (schema.RETURNS, schema.SALES),
)


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the cleaned, enriched sales lines used by downstream analyses.

    Returns one row per clean line. Also logs row counts and null counts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    return audits.store_clean_sales(enriched_sales(spark, data_dir), output_path)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every order line to its customer, product and store, without cleaning it."""
    return cleaning.enrich_sales(Star.from_folder(spark, data_dir))


def preview_sales(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first few enriched lines in a deterministic order."""
    return audits.preview(enriched_sales(spark, data_dir), rows)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales row counts across the join and cleaning stages.

    Returns one row with the counts remaining after the joins, the amount filter, the quantity
    filter and the null check.
    """
    star = Star.from_folder(spark, data_dir)
    return audits.cleaning_counts(star.sales, cleaning.enrich_sales(star))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the enriched sales, before cleaning."""
    return audits.null_profile(enriched_sales(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate values of each table's candidate key.

    Returns one row per offending key. Sales are checked on order and product, the customer feed on
    customer, and the other tables on their first column.
    """
    reports = [
        audits.key_violations(table.read(spark, data_dir), keys).selectExpr(
            f"'{table.name}' AS table_name",
            f"{keys[0]} AS key_1",
            f"{keys[1] if len(keys) > 1 else 'bigint(NULL)'} AS key_2",
            "row_count",
            "problem",
        )
        for table, keys in _CANDIDATE_KEYS
    ]
    return reduce(DataFrame.union, reports)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and unreferenced keys to show what inner joins drop.

    Returns one row per foreign key: from sales to customers, products and stores, from products to
    categories, and from returns to orders.
    """
    star = Star.from_folder(spark, data_dir)
    reports = [
        audits.orphan_counts(
            star.scan_table(child), star.scan_table(parent), parent.key
        ).selectExpr(
            f"'{child.name}' AS child_table", f"'{parent.key}' AS child_column", "*"
        )
        for child, parent in _FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, reports)


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with conflicting customers, stores or dates, which cause double counting."""
    return audits.inconsistent_orders(schema.SALES.read(spark, data_dir))


def overcharged_lines(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """List amounts far above the list price: likely data entry errors that cleaning misses."""
    star = Star.from_folder(spark, data_dir)
    return audits.overcharged_lines(star.sales, star.products, factor)
