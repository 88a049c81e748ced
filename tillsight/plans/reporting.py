"""Warehouse pipeline: load the input files into tables and write the standard reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.customers.rfm import purchase_totals, rfm_metrics
from tillsight.defaults import RUN_DATE
from tillsight.functions.numbers import WIDE_MONEY
from tillsight.sources.schema import STAR_TABLES
from tillsight.sources.star import Star, validate_input_schemas
from tillsight.storage import cached, run_concurrently, save
from tillsight.warehouse import reports
from tillsight.warehouse.catalog import Warehouse
from tillsight.warehouse.published import ReportPublisher

# Maps each report to the amount column used to reconcile it with the others.
_AMOUNTS = {
    "order_details": "total_amount",
    "rfm_raw": "monetary",
    "customer_profile_view": "total_spent",
    "customer_rankings": "total_spent",
    "order_sequence": "total_amount",
    "labelled_rfm": "monetary",
    "top_product_per_category": "total_revenue",
    "rfm_report": "monetary",
}


def sql_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "tillsight",
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the star schema, then write all eight standard reports from the warehouse tables.

    Reports are written to `reports/<name>` under the database location. Every step overwrites its
    output, so an interrupted run is safe to rerun. Returns each report's row count and total amount.

    The `customer_profile` view is pinned to `as_of`; `live_customer_profile` uses the current date.
    """
    validate_input_schemas(spark, data_dir, STAR_TABLES)
    warehouse = Warehouse.open(spark, database, output_dir)
    warehouse.rebuild(Star.from_folder(spark, data_dir))
    star = warehouse.star()
    publisher = ReportPublisher.in_warehouse(warehouse)
    publisher.live_profile_view()
    observations = {name: Observation() for name in _AMOUNTS}

    def write_report(name: str, report: DataFrame) -> DataFrame:
        totals = F.count("*").alias("rows"), F.sum(_AMOUNTS[name]).alias("amount")
        return save(
            report.observe(observations[name], *totals),
            f"{warehouse.location}/reports/{name}",
        )

    def write_sequence_and_rankings() -> None:
        orders = write_report("order_sequence", reports.order_sequence(star))
        write_report("customer_rankings", reports.customer_rankings(star, orders))

    # Plan this join first so that skewed customer keys are detected once, not once per thread.
    order_details = reports.order_details(star)
    # Cache the totals shared by the RFM metrics, their bands, the view and the report function.
    with cached(purchase_totals(star.sales)):
        rfm = rfm_metrics(star.sales, as_of)
        steps = [
            write_sequence_and_rankings,
            lambda: write_report("order_details", order_details),
            lambda: write_report("rfm_raw", rfm),
            lambda: write_report(
                "customer_profile_view", publisher.profile_view(as_of)
            ),
            lambda: write_report(
                "labelled_rfm", reports.labelled_rfm(rfm, star.customers)
            ),
            lambda: write_report(
                "top_product_per_category", reports.top_product_per_category(star)
            ),
            lambda: write_report("rfm_report", publisher.rfm_report(as_of)),
        ]
        run_concurrently(spark, steps)
    totals = [
        _control_total(name, **observation.get)
        for name, observation in observations.items()
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*totals)))


def _control_total(report_name: str, rows: int, amount: Decimal | None) -> Column:
    return F.struct(
        F.lit(report_name).alias("report"),
        F.lit(rows).cast("bigint").alias("row_count"),
        F.lit(amount).cast(WIDE_MONEY).alias("amount_total"),
    )
