"""Product pair analysis: recommendations, per-segment bundles and the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Baskets
from tillsight.functions.numbers import lift_at_least, share_at_least, sortable_ratio
from tillsight.operators.graph import symmetrize_edges, connected_components, page_rank
from tillsight.operators.joins import lookup
from tillsight.operators.ordering import top_per_group
from tillsight.storage import materialize


def also_bought(
    baskets: Baskets, limit: int = 5, min_count: int = 5, min_lift: float = 1.0
) -> DataFrame:
    """Return each product's top co-purchased products, ranked by lift, basket count, then name."""
    total_sql = f"{baskets.count}L"
    pairs_df = baskets.companions(min_count).filter(
        lift_at_least("count", "item_count", "other_count", total_sql, min_lift)
    )
    decoded_df = baskets.catalogue.named(
        pairs_df, product_name="item", companion="other"
    )
    # For a given product, lift is proportional to count / other_count, so rank by that ratio.
    sort_cols = [
        sortable_ratio("count", "other_count").desc(),
        F.desc("count"),
        "companion",
    ]
    return top_per_group(decoded_df, ["product_name"], sort_cols, limit).selectExpr(
        "product_name",
        "companion",
        "position",
        "count AS basket_count",
        "count / item_count AS confidence",
        f"double(count) * {total_sql} / (double(item_count) * other_count) AS lift",
    )


def segment_pairs(
    baskets: Baskets, min_support: float, min_count: int = 5, min_lift: float = 1.0
) -> DataFrame:
    """Return product pairs that meet the count, support and lift thresholds in each `segment`."""
    totals_df = baskets.table.groupBy("segment").agg(F.count("*").alias("total"))
    pairs_df = (
        lookup(
            baskets.pairs(min_count, by=["segment"]), materialize(totals_df), "segment"
        )
        .filter(share_at_least("count", "total", min_support))
        .filter(lift_at_least("count", "count_a", "count_b", "total", min_lift))
    )
    return baskets.catalogue.named(pairs_df, one="item_a", two="item_b").selectExpr(
        "segment",
        "least(one, two) AS product_a",
        "greatest(one, two) AS product_b",
        "count AS basket_count",
        "count / total AS support",
        "double(count) * total / (double(count_a) * count_b) AS lift",
    )


def affinity_groups(
    baskets: Baskets, min_count: int = 3, min_jaccard: float = 0.05
) -> DataFrame:
    """Group products into connected components, each labelled by its minimum product name.

    Edges are the product pairs that meet `min_count` and `min_jaccard`.
    """
    similar_pairs_df = baskets.pairs(min_count).filter(
        share_at_least("count", "count_a + count_b - count", min_jaccard)
    )
    decoded_df = baskets.catalogue.named(similar_pairs_df, one="item_a", two="item_b")
    edges_df = materialize(decoded_df.select("one", "two"))
    members_df = materialize(
        baskets.catalogue.named(baskets.item_counts().select("item"), node="item")
        .join(connected_components(edges_df), "node", "left")
        .join(symmetrize_edges(edges_df).groupBy("node").count(), "node", "left")
        .selectExpr(
            "node AS product_name",
            "coalesce(component, node) AS group_name",
            "coalesce(count, 0) AS link_count",
        )
    )
    group_sizes_df = members_df.groupBy("group_name").agg(
        F.count("*").alias("group_size")
    )
    return lookup(members_df, group_sizes_df, "group_name").select(
        "product_name", "group_name", "group_size", "link_count"
    )


def centrality(baskets: Baskets) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighting edges by basket count."""
    edges_df = materialize(baskets.pair_counts().withColumnRenamed("count", "weight"))
    scores_df = page_rank(baskets.item_counts().selectExpr("item AS node"), edges_df)
    return baskets.catalogue.named(scores_df, product_name="node").select(
        "product_name", "neighbours", "score"
    )
