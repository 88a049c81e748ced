"""Sequential purchase patterns: next-order product transitions and category adoption paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Catalogue, item_sets
from tillsight.functions.numbers import min_count_for_share
from tillsight.operators.cooccurrence import item_counts, explode_pairs
from tillsight.operators.grouping import repartition_and_group
from tillsight.operators.joins import lookup
from tillsight.operators.ordering import with_lag_lead
from tillsight.operators.patterns import frequent_sequences
from tillsight.session import compute_task_count
from tillsight.storage import materialize, materialize_all, materialize_with_metrics


def next_order_transitions(
    lines: DataFrame,
    catalogue: Catalogue,
    min_transitions: int = 5,
    task_pairs: int = 100_000,
    tasks: int | None = None,
) -> DataFrame:
    """Count transitions and distinct customers for each product pair across consecutive orders.

    `probability` is the fraction of order-to-order transitions starting with `from_product` whose
    next order contains `to_product`.

    Each customer's pairs are exploded and pre-aggregated in one task, so only per-pair totals are
    shuffled. The few skewed customers with more than `task_pairs` pairs are instead spread across
    tasks and shuffled by customer and pair. Both paths are partitioned in proportion to their pair
    counts. `tasks` sets the number of partitions used to aggregate lines into orders.
    """
    spark = lines.sparkSession
    sort_cols = ["order_date", "order_id"]
    orders_df = item_sets(lines, "customer_id", *sort_cols, tasks=tasks)
    pair_count_sql = "coalesce(sum(bigint(size(items)) * size(next_items)), 0)"
    order_pairs_df, max_basket_size, total_pair_count = materialize_with_metrics(
        with_lag_lead(orders_df, "customer_id", sort_cols, ["items"])
        .filter("next IS NOT NULL")
        .selectExpr("customer_id", "items", "next.items AS next_items"),
        "coalesce(max(size(items)), 0)",
        pair_count_sql,
    )
    pair_counts_df = order_pairs_df.groupBy("customer_id").agg(
        F.expr(f"{pair_count_sql} AS pairs")
    )
    hot_keys_df, skewed_pair_count = materialize_with_metrics(
        pair_counts_df.filter(F.col("pairs") > task_pairs), "coalesce(sum(pairs), 0)"
    )
    non_skewed_df = lookup(
        order_pairs_df, hot_keys_df, "customer_id", "left_anti"
    ).repartition(
        compute_task_count(spark, total_pair_count - skewed_pair_count), "customer_id"
    )
    num_skew_tasks = compute_task_count(spark, skewed_pair_count)
    skewed_df = lookup(
        order_pairs_df, hot_keys_df, "customer_id", "left_semi"
    ).repartition(num_skew_tasks)
    group_cols = ("customer_id", "item_a", "item_b")
    skewed_pairs_df = explode_pairs(
        skewed_df, "items", "next_items", max_basket_size
    ).select(*group_cols)
    transitions_df, source_counts_df = materialize_all(
        explode_pairs(non_skewed_df, "items", "next_items")
        .groupBy(*group_cols)
        .count()
        .union(
            repartition_and_group(skewed_pairs_df, num_skew_tasks, *group_cols).count()
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("step_count"), F.count("*").alias("customers"))
        .filter(F.col("step_count") >= min_transitions),
        item_counts(order_pairs_df).toDF("item_a", "departures"),
    )
    joined_df = lookup(transitions_df, source_counts_df, "item_a")
    return catalogue.named(
        joined_df, from_product="item_a", to_product="item_b"
    ).selectExpr(
        "from_product",
        "to_product",
        "step_count",
        "customers",
        "step_count / departures AS probability",
    )


def category_adoptions(lines: DataFrame) -> DataFrame:
    """Return each customer's categories as `items` and their first purchase dates as `times`."""
    return (
        lines.groupBy("customer_id", "category_id")
        .agg(F.min("order_date").alias("day"))
        .groupBy("customer_id")
        .agg(F.expr("collect_list(struct(category_id, day)) AS adopted"))
        .selectExpr(
            "customer_id", "adopted.category_id AS items", "adopted.day AS times"
        )
    )


def adoption_paths(
    adoptions_df: DataFrame, min_support: float = 0.01, min_count: int = 10
) -> DataFrame:
    """Mine frequent sequences of two or more categories adopted on strictly increasing dates."""
    sequences_df, customer_count = materialize_with_metrics(
        adoptions_df.selectExpr("items", "times", "1L AS weight"), "count(*)"
    )
    paths_df = frequent_sequences(
        sequences_df, min_count_for_share(min_support, customer_count, min_count)
    )
    return paths_df.filter("size(items) > 1").selectExpr(
        "items AS path",
        "size(items) AS path_length",
        "count AS customers",
        f"count / {customer_count}L AS support",
    )
