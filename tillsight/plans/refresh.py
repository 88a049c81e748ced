"""Periodic refresh pipeline: load both feeds into the star schema and regenerate the exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Baskets
from tillsight.baskets.rules import export_rules
from tillsight.cohorts.retention import monthly_activity, retention_matrix
from tillsight.customers.rfm import clean_rfm, rfm_scores, segment_customers
from tillsight.defaults import MIN_LIFT, MIN_SUPPORT, REFRESH_DATE, RUN_DATE
from tillsight.incremental.accounts import CustomerDimension
from tillsight.incremental.sales import SalesTable
from tillsight.quality.cleaning import (
    CUSTOMER_DETAILS,
    summarize_clean_sales,
    filter_valid_lines,
)
from tillsight.session import small_splits
from tillsight.sources.csv_files import write_csv
from tillsight.sources.schema import CUSTOMER_FEED, SALES_FEED, SALES_TABLES
from tillsight.sources.star import Star, validate_input_schemas
from tillsight.storage import run_concurrently, materialize, resolve_output_dir


def warehouse_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    as_of: date = REFRESH_DATE,
    compared_with: date = RUN_DATE,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Apply both feeds to the star schema, regenerate the three exports and list segment changes.

    The first run copies the customers and sales to the output directory. Each run then loads new
    feed records from `feed_dir`, which defaults to `data_dir`. An interrupted run is safe to rerun.
    Returns one row per customer scored either now or in the baseline (the initial tables as of
    `compared_with`), labelled 'entered', 'left', 'moved' or 'stayed'.
    """
    feed_dir = feed_dir or data_dir
    validate_input_schemas(spark, data_dir, SALES_TABLES)
    validate_input_schemas(spark, feed_dir, [SALES_FEED, CUSTOMER_FEED])
    source = Star.from_folder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    customer_dim = CustomerDimension(spark, output_path)
    sales_table = SalesTable(spark, output_path)

    def merge_customers() -> DataFrame:
        customer_dim.initialize(source.customers)
        customer_dim.merge(CUSTOMER_FEED.read(spark, feed_dir))
        return materialize(customer_dim.current())

    def append_sales() -> DataFrame:
        sales_table.initialize(source.sales)
        sales_table.append(SALES_FEED.read(spark, feed_dir))
        return sales_table.current()

    def build_star(customers: DataFrame, lines: DataFrame) -> Star:
        static_dims = {"dim_products": source.products, "dim_store": source.stores}
        return Star.from_frames(
            dim_customers=customers, fact_sales=lines, **static_dims
        )

    # Use small splits because aggregating by order sorts each input split of the stored sales.
    with small_splits(spark):
        star = build_star(*run_concurrently(spark, [merge_customers, append_sales]))
        baseline = build_star(
            customer_dim.accounts.read_batch(0), sales_table.original()
        )
        orders = materialize(
            _valid_orders(star, baseline.sales, sales_table.appended())
        )

    def score_baseline() -> DataFrame:
        totals = orders.filter("old_date IS NOT NULL").selectExpr(
            "customer_id",
            "order_id",
            "old_date AS order_date",
            "old_amount AS total_amount",
        )
        return rfm_scores(clean_rfm(baseline, compared_with, orders=totals))

    def export_segments() -> DataFrame:
        totals = orders.withColumn("order_date", F.array_max("days"))
        segments = segment_customers(
            clean_rfm(star, as_of, *CUSTOMER_DETAILS, orders=totals)
        )
        write_csv(segments, f"{output_path}/customer_segments")
        return segments

    def export_retention() -> None:
        # The retention matrix only counts buyers, so daily amounts aren't needed.
        order_dates = orders.selectExpr(
            "customer_id", "explode(days) order_date", "NULL total_amount"
        )
        matrix = retention_matrix(
            summarize_clean_sales(star, monthly_activity, valid=order_dates)
        )
        write_csv(matrix, f"{output_path}/retention_matrix")

    steps = [
        score_baseline,
        export_segments,
        export_retention,
        lambda: export_rules(
            Baskets.of_orders(star, orders), output_path, min_support, min_lift
        ),
    ]
    before, after, *_ = run_concurrently(spark, steps)
    return _segment_changes(before, after)


def _valid_orders(
    star: Star, baseline_lines: DataFrame, feed_lines: DataFrame
) -> DataFrame:
    """Aggregate valid lines by customer and order for RFM scoring, cohorts and basket analysis.

    `old_date` and `old_amount` exclude the feed lines. Customers aren't validated yet, since the
    merge may have changed which of them pass the cleaning rules.
    """
    lines = baseline_lines.selectExpr("*", "true AS is_old").union(
        feed_lines.selectExpr("*", "false")
    )
    return (
        filter_valid_lines(star, lines)
        .groupBy("customer_id", "order_id")
        .agg(
            F.expr("collect_set(product_id) AS product_ids"),
            F.expr("collect_set(order_date) AS days"),
            F.expr("sum(total_amount) AS total_amount"),
            F.expr("max(if(is_old, order_date, NULL)) AS old_date"),
            F.expr("sum(if(is_old, total_amount, NULL)) AS old_amount"),
        )
    )


def _segment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    previous = before.selectExpr(
        "customer_id", "segment AS previous_segment", "monetary AS previous_monetary"
    )
    output_cols = (
        "customer_name",
        "city",
        "recency",
        "frequency",
        "monetary",
        "rfm_score",
        "segment",
    )
    outcome_expr = """
        CASE
            WHEN previous_segment IS NULL THEN 'entered'
            WHEN segment IS NULL THEN 'left'
            WHEN segment != previous_segment THEN 'moved'
            ELSE 'stayed'
        END AS outcome"""
    joined = after.select("customer_id", *output_cols).join(
        previous, "customer_id", "full"
    )
    return joined.selectExpr("*", outcome_expr)
