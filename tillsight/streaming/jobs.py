"""Jobs that refresh a live table from all available input files and return its contents.

Rerun a job with the same output directory to resume from its checkpoint.
"""

from __future__ import annotations

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillsight.defaults import RUN_DATE
from tillsight.storage import resolve_output_dir
from tillsight.streaming.customers import CohortRetention, CustomerRfm, LapseAlerts
from tillsight.streaming.live_table import LiveTable
from tillsight.streaming.sales import (
    BasketPairs,
    CleanSales,
    DailyCityRevenue,
    ReturnMatches,
)

Live = TypeVar("Live", bound=LiveTable)


def stream_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, validate and enrich the sales feed, processing each message exactly once.

    Returns one row per valid message. Invalid ones are quarantined with raw values and a reason.
    """
    return _refresh_live_table(CleanSales, spark, data_dir, output_dir).current()


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Update each customer's recency, frequency, spend and threshold-based segment.

    Returns one row per known customer with a purchase, computed from raw sales lines.
    """
    return _refresh_live_table(CustomerRfm, spark, data_dir, output_dir).current(as_of)


def stream_daily_city_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily revenue per customer city, restating past days for late-arriving sales."""
    return _refresh_live_table(DailyCityRevenue, spark, data_dir, output_dir).current()


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update cohort retention, reassigning a customer's cohort when an earlier purchase arrives."""
    return _refresh_live_table(CohortRetention, spark, data_dir, output_dir).current()


def stream_basket_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update product co-occurrence counts, even when an order's lines span micro-batches.

    Returns one row per pair that appears in at least five orders.
    """
    return _refresh_live_table(BasketPairs, spark, data_dir, output_dir).current()


def stream_lapse_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Flag customers who go over 90 days without a purchase, and record when they reactivate.

    Returns one row per lapse starting on or before `as_of`, so a customer may have several.
    """
    return _refresh_live_table(LapseAlerts, spark, data_dir, output_dir).current(as_of)


def stream_return_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match returns to orders as both arrive, flagging any that are unmatched or predate the order.

    Returns one row per return, with status matched, no_order, undated or before_order.
    """
    return _refresh_live_table(ReturnMatches, spark, data_dir, output_dir).current()


def _refresh_live_table(
    table_cls: type[Live], spark: SparkSession, data_dir: str, output_dir: str | None
) -> Live:
    table = table_cls(spark, data_dir, resolve_output_dir(spark, output_dir))
    table.catch_up()
    return table
