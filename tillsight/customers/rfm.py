"""Recency, frequency and monetary (RFM) metrics, scoring and segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import days_since
from tillsight.functions.labels import score_segment
from tillsight.functions.numbers import WIDE_MONEY, money_sum
from tillsight.operators.binning import with_adaptive_bins, with_approximate_bins
from tillsight.quality.cleaning import CUSTOMER_DETAILS, summarize_clean_sales
from tillsight.sources.star import Star
from tillsight.storage import materialize

RFM_COLUMNS = ("recency", "frequency", "monetary")

# Lower recency is better, so its score reverses the bin order.
_SCORE_EXPRS = ("6 - recency_bin AS r", "frequency_bin AS f", "monetary_bin AS m")


def purchase_totals(
    lines: DataFrame, by: Sequence[str] = (), per_order: bool = False
) -> DataFrame:
    """Compute the `rfm_metrics` aggregates that don't depend on the run date."""
    count_fn = F.count if per_order else F.count_distinct
    return lines.groupBy(*by, "customer_id").agg(
        F.expr("max(order_date) AS last_purchase"),
        count_fn("order_id").alias("frequency"),
        money_sum("total_amount").alias("monetary"),
    )


def rfm_metrics(
    lines: DataFrame, as_of: date, by: Sequence[str] = (), per_order: bool = False
) -> DataFrame:
    """Compute each customer's `last_purchase` and `RFM_COLUMNS` within each `by` group.

    Frequency counts distinct orders. `as_of` does not filter the input, so recency may be negative.
    Set `per_order` when the input has one row per customer and order to save a shuffle.
    """
    recency = days_since("last_purchase", as_of)
    totals = purchase_totals(lines, by, per_order).withColumn("recency", recency)
    return totals.select(*by, "customer_id", "last_purchase", *RFM_COLUMNS)


def clean_rfm(
    star: Star,
    as_of: date,
    *detail_columns: str,
    by: Sequence[str] = (),
    orders: DataFrame | None = None,
) -> DataFrame:
    """Compute `RFM_COLUMNS` from clean sales and add the requested customer detail columns.

    Pass the stored `order_totals` of the valid lines as `orders` to avoid rereading the lines.
    """
    compute_rfm = partial(rfm_metrics, as_of=as_of, by=by, per_order=orders is not None)
    rfm = summarize_clean_sales(star, compute_rfm, *detail_columns, valid=orders)
    return rfm.select(*by, "customer_id", *RFM_COLUMNS, *detail_columns)


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per customer and order, which yields the same `rfm_metrics`."""
    return lines.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("order_date"),
        F.sum("total_amount").alias("total_amount"),
    )


def customer_attributes(sales: DataFrame) -> DataFrame:
    """Return the distinct customers and their details from enriched sales lines."""
    return sales.select("customer_id", *CUSTOMER_DETAILS).distinct()


def rfm_with_customer(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Join name, city and state onto per-customer RFM rows, dropping unknown customers."""
    return rfm.join(customers.select("customer_id", *CUSTOMER_DETAILS), "customer_id")


def rfm_scores(rfm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `r`, `f` and `m` scores (1 to 5 within each `by` group) and the resulting `segment`.

    Most customers are tied on a few low frequencies, so `f` is based on rank by frequency with
    customer id as the tiebreaker. This distributes customers evenly across the five scores.
    """
    binned = with_adaptive_bins(
        materialize(rfm), RFM_COLUMNS, {"frequency": "customer_id"}, by
    )
    return binned.selectExpr(*rfm.columns, *_SCORE_EXPRS).withColumn(
        "segment", score_segment()
    )


def approximate_rfm_scores(rfm: DataFrame) -> DataFrame:
    """Add `r`, `f` and `m` using approximate quintiles. Equal values always share a score."""
    return with_approximate_bins(materialize(rfm), RFM_COLUMNS).selectExpr(
        *rfm.columns, *_SCORE_EXPRS
    )


def with_rfm_code(scores: DataFrame) -> DataFrame:
    """Add `rfm_score` (the concatenated scores, e.g. '545') and `rfm_total` (their sum)."""
    return scores.selectExpr(
        "*", "concat(r, f, m) AS rfm_score", "r + f + m AS rfm_total"
    )


def with_lifetime_values(rfm: DataFrame, periods: int = 12) -> DataFrame:
    """Add `clv_basic`, `avg_order_value` and `clv_projected`.

    The projection is `avg_order_value * frequency * periods`, computed as `monetary * periods`
    to avoid rounding error.
    """
    return rfm.selectExpr(
        "*",
        f"CAST(monetary * frequency AS {WIDE_MONEY}) AS clv_basic",
        "double(monetary) / frequency AS avg_order_value",
        f"CAST(monetary * {periods:d} AS {WIDE_MONEY}) AS clv_projected",
    )


def segment_customers(rfm: DataFrame) -> DataFrame:
    """Add RFM scores, segment and lifetime values. Any extra input columns are placed last."""
    extra_columns = [
        column for column in rfm.columns if column not in ("customer_id", *RFM_COLUMNS)
    ]
    enriched = with_lifetime_values(with_rfm_code(rfm_scores(rfm)))
    score_columns = ("r", "f", "m", "rfm_score", "rfm_total", "segment")
    clv_columns = ("clv_basic", "avg_order_value", "clv_projected")
    return enriched.selectExpr(
        "customer_id", *RFM_COLUMNS, *score_columns, *clv_columns, *extra_columns
    )


def segment_customers_from_sales(sales: DataFrame, as_of: date) -> DataFrame:
    """Run `segment_customers` with metrics and customer details taken from stored clean sales."""
    rfm = rfm_metrics(sales, as_of).drop("last_purchase")
    return segment_customers(rfm_with_customer(rfm, customer_attributes(sales)))
