"""Product return rates and return reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Baskets
from tillsight.operators.cooccurrence import item_counts
from tillsight.operators.joins import lookup
from tillsight.storage import materialize


def product_return_rates(baskets: Baskets, returns: DataFrame) -> DataFrame:
    """Compute each product's order return rate and most common return reason.

    Returns are recorded per order, so each counts toward every product in that order. Reasons are
    trimmed, lowercased and deduplicated per order. The baskets must include `order_id`.
    """
    returns = returns.filter("order_id IS NOT NULL")
    # Each returned order gets a null-reason row for the overall count, besides its reason rows.
    return_markers = returns.selectExpr("order_id", "string(NULL) AS reason").distinct()
    returned_baskets = lookup(
        materialize(return_markers.union(_get_candidate_reasons(returns))),
        baskets.table,
        "order_id",
    )
    return_stats = (
        item_counts(returned_baskets, by=["reason"])
        .groupBy("item")
        .agg(
            F.expr("sum(count) FILTER (WHERE reason IS NULL) AS returned_orders"),
            F.expr(
                "min(struct(-count, reason)) FILTER (WHERE reason IS NOT NULL) AS usual"
            ),
        )
    )
    products = (
        baskets.item_counts()
        .join(return_stats, "item", "left")
        .fillna({"returned_orders": 0})
    )
    return products.join(baskets.catalogue.names, "item").selectExpr(
        "product_name",
        "count AS order_count",
        "returned_orders",
        "returned_orders / count AS return_rate",
        "usual.reason AS top_reason",
    )


def _get_candidate_reasons(returns: DataFrame) -> DataFrame:
    """Return each order's distinct reasons that could be a product's most common reason.

    Reasons are free text, so any number may be unique to one order. Only the alphabetically first
    of those can win a tie-break, so the rest are pruned before the join to the order's products.
    """
    reasons = returns.selectExpr("order_id", "lower(trim(reason)) AS reason").filter(
        "reason != ''"
    )
    reason_stats = reasons.groupBy("reason").agg(
        F.expr("min(order_id) AS only_order"),
        F.expr("min(order_id) < max(order_id) AS recurs"),
    )
    recurring_reasons = lookup(
        reasons, reason_stats.filter("recurs"), "reason", "left_semi"
    )
    single_order_reasons = (
        reason_stats.filter("NOT recurs").groupBy("only_order").agg(F.min("reason"))
    )
    return (
        recurring_reasons.select("order_id", "reason")
        .distinct()
        .union(single_order_reasons)
    )
