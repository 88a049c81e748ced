"""Item-to-item product recommendations based on basket co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Baskets
from tillsight.operators.cooccurrence import item_counts
from tillsight.operators.joins import lookup
from tillsight.operators.ordering import top_per_group, with_row_number
from tillsight.session import get_shuffle_partitions
from tillsight.storage import materialize, materialize_with_metrics

# Minimum support for a product pair, and the smoothing term added to its affinity's denominator.
_MIN_SHARED_BASKETS = 2
_SMOOTHING_BASKETS = 20

# Affinities below this threshold are noise and treated as 0. A product's affinities sum to less
# than its mean basket size, so few pass the threshold.
_MIN_AFFINITY = 0.03


def recommend_products(
    purchases: DataFrame, baskets: Baskets, limit: int = 10
) -> DataFrame:
    """Return each customer's top-scoring products, excluding those already in their `items`.

    A product's score is the fraction of customers who bought it, plus its affinity to each product
    this customer bought. Affinity measures how much more often than expected the two co-occur.
    """
    purchases, num_customers = materialize_with_metrics(purchases, "count(*)")
    popularity = materialize(
        with_row_number(
            item_counts(purchases), [F.desc("count"), "item"], "rank"
        ).selectExpr("item", "rank", f"count / {num_customers}L AS popularity")
    )
    expected_count = f"item_count * (other_count / {baskets.count}L)"
    affinities = materialize(
        baskets.companions(_MIN_SHARED_BASKETS)
        .selectExpr(
            "item AS cue",
            "other AS item",
            f"(count - {expected_count}) / (item_count + {_SMOOTHING_BASKETS}) AS affinity",
        )
        .filter(F.col("affinity") >= _MIN_AFFINITY)
    )

    # Partition by customer up front so the many candidate rows can be scored without a shuffle.
    purchases = purchases.repartition(
        get_shuffle_partitions(purchases.sparkSession), "customer_id"
    )
    related = lookup(
        purchases.selectExpr("*", "explode(items) AS cue"), affinities, "cue"
    )
    # Without an affinity, only the most popular unpurchased products can rank in the top `limit`.
    ranks = purchases.selectExpr(
        "*", f"explode(sequence(1L, size(items) + {limit:d})) AS rank"
    )
    popular = lookup(ranks, popularity.select("rank", "item"), "rank")
    candidates = (
        related.unionByName(popular, allowMissingColumns=True)
        .filter("NOT array_contains(items, item)")
        .groupBy("customer_id", "item")
        # Fixed-point sums are order-independent, so ties don't depend on the partitioning.
        .agg(F.expr("coalesce(sum(bigint(affinity * 1e6)), 0) / 1e6 AS affinity"))
    )
    scored = lookup(candidates, popularity, "item", skewed_like=popular).selectExpr(
        "customer_id", "item", "popularity + affinity AS score"
    )
    top_items = materialize(
        top_per_group(scored, ["customer_id"], [F.desc("score"), "item"], limit)
    )
    return baskets.catalogue.named(top_items, product_name="item").select(
        "customer_id", "position", "product_name", "score"
    )


def with_outcomes(recommendations: DataFrame, holdout_lines: DataFrame) -> DataFrame:
    """Add `bought_later`: whether the customer purchased the product in `holdout_lines`."""
    purchases = holdout_lines.selectExpr(
        "customer_id", "product_name", "true AS bought"
    ).distinct()
    return recommendations.join(
        purchases, ["customer_id", "product_name"], "left"
    ).selectExpr(*recommendations.columns, "coalesce(bought, false) AS bought_later")
