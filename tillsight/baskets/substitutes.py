"""Detect substitute products: pairs bought by the same customers but rarely in the same order.

Expected co-occurrence is computed per customer. A customer with n orders, a containing one product
and b containing the other, is expected to have both in a * b / n orders under independence. Summing
over customers gives the Mantel-Haenszel test. Products bought by disjoint sets of customers have
zero expected co-occurrence, so they provide no evidence of substitution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Baskets, item_sets
from tillsight.operators.cooccurrence import explode_pairs
from tillsight.operators.graph import symmetrize_edges
from tillsight.operators.joins import lookup
from tillsight.quality.cleaning import get_complete_customers, filter_valid_lines
from tillsight.sources.star import Star
from tillsight.storage import materialize, materialize_with_metrics, drop_scratch_tables


def find_substitutes(
    star: Star,
    min_customers: int = 3,
    min_expected: float = 5,
    max_lift: float = 0.5,
    min_z_score: float = 3,
) -> DataFrame:
    """Return one row per `product_name` and `substitute`, with the supporting statistics.

    A pair qualifies if at least `min_customers` repeat customers bought both products and its
    expected co-occurrence count is at least `min_expected`. The observed count must be at most
    `max_lift` times the expected count and at least `min_z_score` standard deviations below it.
    """
    baskets = _repeat_customers_baskets(star)
    observed_df = baskets.pair_counts().withColumnRenamed("count", "observed_orders")
    pair_stats_df = materialize(
        _expected_pairs(baskets)
        .filter(
            (F.col("customers") >= min_customers)
            & (F.col("expected_orders") >= min_expected)
        )
        .join(observed_df, ["item_a", "item_b"], "left")
        .fillna({"observed_orders": 0})
        .selectExpr(
            "* EXCEPT (variance)",
            "observed_orders / expected_orders AS lift",
            "round(try_divide(expected_orders - observed_orders, sqrt(variance)), 3) AS z_score",
        )
        .filter((F.col("lift") <= max_lift) & (F.col("z_score") >= min_z_score))
    )
    decoded_df = baskets.catalogue.named(
        symmetrize_edges(pair_stats_df), product_name="node", substitute="other"
    )
    return decoded_df.select("product_name", "substitute", *pair_stats_df.columns[2:])


def _repeat_customers_baskets(star: Star) -> Baskets:
    """Build the clean baskets of repeat customers, with each customer's order count as `orders`."""
    item_sets_df = materialize(
        item_sets(filter_valid_lines(star), "customer_id", "order_id").drop("order_id")
    )
    repeat_customers_df = materialize(
        item_sets_df.groupBy("customer_id")
        .agg(F.count("*").alias("orders"))
        .filter("orders > 1")
        .join(get_complete_customers(star), "customer_id", "left_semi")
    )
    baskets = Baskets.store(
        lookup(item_sets_df, repeat_customers_df, "customer_id"), star.products
    )
    drop_scratch_tables(item_sets_df, repeat_customers_df)
    return baskets


def _expected_pairs(baskets: Baskets) -> DataFrame:
    """Compute each pair's `customers`, `expected_orders` and `variance` under independence."""
    purchase_rates_df, max_items = materialize_with_metrics(
        baskets.item_counts(by=["customer_id", "orders"])
        .groupBy("customer_id", "orders")
        .agg(F.expr("collect_list(struct(item, count / orders AS share)) AS habits")),
        "coalesce(max(size(habits)), 0)",
    )
    expected_sql = "orders * item_a.share * item_b.share"
    variance_sql = f"{expected_sql} * (1 - item_a.share) * (1 - item_b.share) * orders / (orders - 1)"
    return (
        explode_pairs(purchase_rates_df, "habits", "habits", max_items)
        .filter("item_a.item < item_b.item")
        .groupBy(F.expr("item_a.item AS item_a"), F.expr("item_b.item AS item_b"))
        .agg(
            F.count("*").alias("customers"),
            # Round so that floating-point summation order cannot move a pair across a threshold.
            F.expr(f"round(sum({expected_sql}), 9) AS expected_orders"),
            F.expr(f"sum({variance_sql}) AS variance"),
        )
    )
