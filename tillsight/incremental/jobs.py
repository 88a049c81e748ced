"""Jobs that merge the feeds into stored tables. Rerun with the same output directory to resume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.cohorts.retention import monthly_activity
from tillsight.defaults import REFRESH_DATE
from tillsight.incremental.accounts import CustomerDimension
from tillsight.incremental.cohort_cells import CohortCells
from tillsight.incremental.history import AccountHistory
from tillsight.incremental.sales import SalesTable
from tillsight.incremental.totals import CustomerTotals
from tillsight.quality.cleaning import summarize_clean_sales
from tillsight.sources.schema import CUSTOMER_FEED, CUSTOMERS, SALES, SALES_FEED
from tillsight.sources.star import Star
from tillsight.storage import resolve_output_dir, write_if_absent
from tillsight.warehouse.catalog import Warehouse
from tillsight.warehouse.feeds import parse_order_lines
from tillsight.warehouse.published import ReportPublisher


def customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed accounts into the stored customer dimension.

    Returns one row per account, marked as inserted, updated or kept. The latest change replaces the
    whole record. Changes with a missing ID or an overlong string are quarantined.
    """
    dimension = CustomerDimension(spark, resolve_output_dir(spark, output_dir))
    dimension.initialize(CUSTOMERS.read(spark, data_dir))
    dimension.merge(CUSTOMER_FEED.read(spark, data_dir))
    return dimension.current()


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain SCD2 account history and attribute feed sales to the version valid at the time.

    Returns one row per account and version, valid over [`valid_from`, `valid_to`). No-op changes
    do not create a version. Sales are attributed by `sent_at`.
    """
    history = AccountHistory(spark, resolve_output_dir(spark, output_dir))
    history.initialize(CUSTOMERS.read(spark, data_dir))
    history.merge(CUSTOMER_FEED.read(spark, data_dir))
    return history.with_sales(
        parse_order_lines(SALES_FEED.read(spark, data_dir)).distinct()
    )


def live_customer_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "live_shop",
) -> DataFrame:
    """Publish `live_customer_profile`, a view that reflects the current date and latest sales.

    The view has no hardcoded date and is not materialized. It is published before the sales feed
    is appended and queried afterwards. Returns one row per account, with the query date as
    `read_on`.
    """
    warehouse = Warehouse.open(spark, database, resolve_output_dir(spark, output_dir))
    sales = SalesTable(spark, warehouse.location)
    sales.initialize(SALES.read(spark, data_dir))
    write_if_absent(
        CUSTOMERS.read(spark, data_dir), f"{warehouse.location}/{CUSTOMERS.name}"
    )
    warehouse.declare(SALES.name, sales.schema)
    warehouse.declare(CUSTOMERS.name, CUSTOMERS.ddl)
    view = ReportPublisher.in_warehouse(warehouse).live_profile_view()

    sales.append(SALES_FEED.read(spark, data_dir))
    spark.catalog.refreshTable(warehouse.name_of(SALES.name))
    return spark.table(view)


def rfm_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REFRESH_DATE,
) -> DataFrame:
    """Incrementally refresh stored RFM metrics from the sales feed in monthly batches.

    Returns one row per customer ID, matching a full recompute over the sales and the feed. An order
    that spans batches is counted once.
    """
    totals = CustomerTotals(spark, resolve_output_dir(spark, output_dir))
    totals.initialize(SALES.read(spark, data_dir))
    totals.merge(parse_order_lines(SALES_FEED.read(spark, data_dir)).distinct())
    return totals.current(as_of)


def cohort_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored cohort counts from the sales feed and report the counts before and after.

    Returns one row per cell that has buyers at either point. A backdated first purchase moves all
    of the customer's activity to the earlier cohort.
    """
    star = Star.from_folder(spark, data_dir)
    cohorts = CohortCells(spark, resolve_output_dir(spark, output_dir))
    if not cohorts.cells.batches():
        cohorts.merge(summarize_clean_sales(star, monthly_activity))
    feed_star = star.with_sales(parse_order_lines(SALES_FEED.read(spark, data_dir)))
    cohorts.merge(summarize_clean_sales(feed_star, monthly_activity))
    return cohorts.since_first_batch()
