"""Generate cross-sell offers by applying association rules to each customer's purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Baskets
from tillsight.baskets.rules import association_rules
from tillsight.functions.numbers import min_count_for_share, sortable_ratio
from tillsight.operators.joins import lookup
from tillsight.operators.ordering import top_per_group
from tillsight.operators.patterns import frequent_sets
from tillsight.storage import materialize


def cross_sell_offers(
    purchases_df: DataFrame,
    baskets: Baskets,
    min_support: float,
    min_count: int,
    min_lift: float,
    limit: int = 3,
) -> DataFrame:
    """Return each customer's top offers by confidence, from the rules matching their `items`.

    A single-consequent rule matches a customer who has bought its antecedents but not its
    consequent. Rules are grouped by antecedents, and only a group's top `limit` unpurchased
    products can reach a customer's overall top offers. This avoids exploding a popular product's
    hundreds of rules for every customer.
    """
    itemsets_df = frequent_sets(
        baskets.table, min_count_for_share(min_support, baskets.count, min_count)
    )
    rule_groups_df = _group_rules_by_antecedent(itemsets_df, baskets, min_lift)
    rules_df = materialize(rule_groups_df.selectExpr("rule_group", "inline(rules)"))

    # Use each group's rarest antecedent as the join key to minimize the candidate customers.
    lookup_df = rule_groups_df.selectExpr(
        "rarest", "rule_group", "antecedents", "rules.item AS offers"
    )
    unpurchased_sql = f"array_except(slice(offers, 1, size(items) + {limit:d}), items)"
    matched_df = materialize(
        lookup(
            materialize(purchases_df).selectExpr("*", "explode(items) AS rarest"),
            lookup_df,
            "rarest",
        )
        .filter("size(array_except(antecedents, items)) = 0")
        .selectExpr(
            "customer_id",
            "rule_group",
            f"slice({unpurchased_sql}, 1, {limit:d}) AS best",
        )
        .filter("size(best) > 0")
    )

    # Repartition by customer so the aggregation and the ranking share one shuffle.
    candidates_df = matched_df.repartition("customer_id").selectExpr(
        "*", "explode(best) AS item"
    )
    scored_df = (
        lookup(candidates_df, rules_df, ["rule_group", "item"])
        .groupBy("customer_id", "item", "product_name")
        .agg(
            F.min("weakness").alias("weakness"), F.max("confidence").alias("confidence")
        )
    )
    top_offers_df = top_per_group(
        scored_df, ["customer_id"], ["weakness", "product_name"], limit
    )
    offer_groups_df = materialize(top_offers_df).join(matched_df, "customer_id")
    return (
        lookup(offer_groups_df, rules_df, ["rule_group", "item"], "left_semi")
        .groupBy("customer_id", "product_name", "position", "confidence")
        .agg(F.count("*").alias("rule_count"))
    )


def _group_rules_by_antecedent(
    itemsets_df: DataFrame, baskets: Baskets, min_lift: float
) -> DataFrame:
    """Return one row per antecedent set, with a `rule_group` ID, its `rarest` item and `rules`.

    Rules are sorted by descending confidence.
    """
    rule_struct = F.struct(
        (-sortable_ratio("count", "antecedent_count")).alias("weakness"),
        "product_name",
        F.expr("consequents[0] AS item"),
        F.expr("count / antecedent_count AS confidence"),
    )
    rule_groups_df = (
        association_rules(itemsets_df, baskets.count, min_lift)
        .filter("size(consequents) = 1")
        .selectExpr("*", "consequents[0] AS code")
        .transform(baskets.catalogue.named, product_name="code")
        .groupBy("antecedents")
        .agg(F.sort_array(F.collect_list(rule_struct)).alias("rules"))
    )
    item_counts_df = itemsets_df.filter("size(items) = 1").selectExpr(
        "items[0] AS item", "count"
    )
    exploded_df = itemsets_df.selectExpr(
        "items AS antecedents", "explode(items) AS item"
    )
    rarest_items_df = (
        lookup(exploded_df, item_counts_df, "item")
        .groupBy("antecedents")
        .agg(F.expr("min(struct(count, item)).item AS rarest"))
    )
    groups_with_id_df = rule_groups_df.join(rarest_items_df, "antecedents").withColumn(
        "rule_group", F.monotonically_increasing_id()
    )
    return materialize(groups_with_id_df)
