"""Market basket analysis jobs that run on the cleaned sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.baskets import (
    companions,
    encoding,
    offers,
    rules,
    sequences,
    substitutes,
)
from tillsight.baskets.encoding import Baskets, Catalogue, item_sets
from tillsight.customers.rfm import clean_rfm, rfm_scores
from tillsight.defaults import (
    LONG_TAIL_COUNT,
    LONG_TAIL_SUPPORT,
    MIN_LIFT,
    MIN_SUPPORT,
    RUN_DATE,
)
from tillsight.operators.joins import lookup
from tillsight.quality.cleaning import (
    clean_lines,
    summarize_clean_sales,
    filter_valid_lines,
)
from tillsight.session import compute_task_count
from tillsight.sources.schema import DELIVERIES
from tillsight.sources.star import Star
from tillsight.storage import materialize, resolve_output_dir, save


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into one basket of product names per order."""
    star = Star.from_folder(spark, data_dir)
    return encoding.clean_baskets(star)


def basket_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baskets as a sparse order-by-product matrix, along with its column index.

    Returns one row per order, with the indices of the columns that are true.
    """
    output_path = resolve_output_dir(spark, output_dir)
    baskets = _load_baskets(spark, data_dir)
    index_df = save(
        encoding.build_column_index(baskets), f"{output_path}/basket_matrix_columns"
    )
    return save(
        encoding.sparse_matrix(baskets, index_df), f"{output_path}/basket_matrix"
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find all itemsets, of any size, that meet the minimum support.

    Returns one row per set of product names. Support is the fraction of baskets containing the
    itemset, and the threshold is inclusive.
    """
    baskets = _load_baskets(spark, data_dir)
    return rules.frequent_itemsets(baskets, min_support).selectExpr(
        "items",
        "size(items) AS item_count",
        "count AS basket_count",
        f"count / {baskets.count}L AS support",
    )


def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.01, min_count: int = 20
) -> DataFrame:
    """Find frequent itemsets at a low support threshold, without deriving association rules.

    Returns one row per set of product names. All clean baskets are counted, so the support
    estimates are exact.
    """
    baskets = _load_baskets(spark, data_dir)
    return rules.frequent_itemsets(baskets, min_support, min_count).selectExpr(
        "items",
        "size(items) AS item_count",
        f"count / {baskets.count}L AS support_estimate",
    )


def basket_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine and export product association rules with twelve metrics.

    Returns one row per antecedent/consequent split of a frequent itemset that meets `min_lift`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    return rules.export_rules(
        _load_baskets(spark, data_dir), output_path, min_support, min_lift
    )


def long_tail_basket_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = LONG_TAIL_SUPPORT,
    min_count: int = LONG_TAIL_COUNT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine association rules at a support threshold low enough to include long-tail products.

    Returns one row per rule, with its support, confidence and lift.
    """
    return rules.mine_rules(
        _load_baskets(spark, data_dir), min_support, min_lift, min_count
    ).select(
        "antecedents", "consequents", "basket_count", "support", "confidence", "lift"
    )


def cross_sell_offers(
    spark: SparkSession,
    data_dir: str,
    min_support: float = LONG_TAIL_SUPPORT,
    min_count: int = LONG_TAIL_COUNT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Apply the long-tail rules to each customer's purchases to recommend up to three new products.

    Returns one row per customer and offer, with the highest confidence and the number of
    supporting rules.
    """
    star = Star.from_folder(spark, data_dir)
    purchases_df = summarize_clean_sales(
        star, lambda lines_df: item_sets(lines_df, "customer_id")
    )
    baskets = Baskets.of_orders(star)
    return offers.cross_sell_offers(
        purchases_df, baskets, min_support, min_count, min_lift
    )


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top five co-purchased products, for 'also bought' displays.

    Returns one row per product and companion that co-occur in at least five baskets with a lift
    of at least 1.
    """
    return companions.also_bought(_load_baskets(spark, data_dir))


def segment_basket_pairs(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    min_support: float = LONG_TAIL_SUPPORT,
) -> DataFrame:
    """Find the product pairs that sell together within each customer segment, to tailor bundles.

    Returns one row per segment and pair, with support and lift computed within that segment.
    """
    star = Star.from_folder(spark, data_dir)
    segments_df = materialize(
        rfm_scores(clean_rfm(star, as_of)).select("customer_id", "segment")
    )
    orders_df = item_sets(filter_valid_lines(star), "customer_id", "order_id")
    segmented_df = lookup(orders_df, segments_df, "customer_id", skewed_like=star.sales)
    baskets = Baskets.store(segmented_df.select("segment", "items"), star.products)
    return companions.segment_pairs(baskets, min_support)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph, for shelf layout.

    Returns one row per product. Two products share an edge if they co-occur in at least three
    baskets and have a Jaccard similarity of at least 0.05.
    """
    return companions.affinity_groups(_load_baskets(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph.

    Returns one row per product, with its PageRank. Central products are good candidates to lead
    promotions.
    """
    return companions.centrality(_load_baskets(spark, data_dir))


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify substitute products so they can be excluded from cross-sell offers.

    Returns one row per product and substitute, with the observed and expected co-occurrence counts.
    Customers who buy both order them together far less often than their purchase rates predict.
    """
    return substitutes.find_substitutes(Star.from_folder(spark, data_dir))


def delivery_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify substitute products from home deliveries, to replace out-of-stock items.

    Same as `product_substitutes`, but on the delivery channel, where repeat orders make product
    switching easiest to detect.
    """
    star = Star.from_folder(spark, data_dir)
    return substitutes.find_substitutes(
        star.with_sales(DELIVERIES.read(spark, data_dir))
    )


def next_order_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product transitions between a customer's consecutive orders.

    Returns one row per (`from_product`, `to_product`) pair seen at least five times, including
    self-transitions.
    """
    star = Star.from_folder(spark, data_dir)
    num_tasks = compute_task_count(spark, star.sales.count())
    order_keys = ("customer_id", "order_date", "order_id")
    lines_df = clean_lines(star, *order_keys, "product_name", tasks=num_tasks)
    return sequences.next_order_transitions(
        lines_df, Catalogue(star.products), tasks=num_tasks
    )


def category_adoption_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent sequences in which customers first buy from each category.

    Returns one row per sequence followed by at least 1% of customers and at least ten customers.
    Other categories may occur between the elements of a sequence.
    """
    star = Star.from_folder(spark, data_dir)
    return sequences.adoption_paths(
        summarize_clean_sales(star, sequences.category_adoptions)
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of_orders(Star.from_folder(spark, data_dir))
