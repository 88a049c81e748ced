"""Item co-occurrence counts.

No self-join is needed. Each row stores its distinct items in an array bounded by the catalogue
size, and co-occurrences are aggregated map-side, so only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.session import get_shuffle_partitions
from tillsight.storage import materialize

# Maximum number of items from one array that a single row may pair with another array.
BLOCK_SIZE = 128


def item_counts(
    itemsets: DataFrame, by: Sequence[str] = (), column: str = "items"
) -> DataFrame:
    """Return the `count` of rows whose array contains each `item`."""
    return (
        itemsets.selectExpr(*by, f"explode({column}) AS item")
        .groupBy(*by, "item")
        .count()
    )


def pair_counts(
    itemsets: DataFrame, max_size: int, min_count: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` of rows whose `items` contain each pair `item_a` < `item_b`.

    `max_size` is the size of the largest itemset. Any pair that reaches `min_count` must also occur
    outside the `min_count - 1` largest itemsets. If those are oversized, they are therefore not
    exploded into pairs, only checked for the pairs found in the other itemsets.
    """
    if max_size <= BLOCK_SIZE or min_count == 1:
        return _count_pairs(itemsets, max_size, by).filter(F.col("count") >= min_count)

    top_sizes = (
        itemsets.selectExpr("size(items) AS size")
        .orderBy(F.desc("size"))
        .limit(min_count)
    )
    size_limit = max(BLOCK_SIZE, top_sizes.agg(F.min("size")).first()[0])
    inverted_index = materialize(
        itemsets.filter(F.size("items") > size_limit)
        .selectExpr(*by, "items", "monotonically_increasing_id() AS holder")
        .selectExpr(*by, "holder", "explode(items) AS item")
        .groupBy(*by, "item")
        .agg(F.collect_list("holder").alias("holders"))
    )
    pairs = materialize(
        _count_pairs(itemsets.filter(F.size("items") <= size_limit), size_limit, by)
    )
    for side in ("a", "b"):
        renamed = inverted_index.withColumnsRenamed(
            {"item": f"item_{side}", "holders": f"holders_{side}"}
        )
        pairs = lookup(pairs, renamed, [*by, f"item_{side}"], "left")
    count_expr = "count + coalesce(array_size(array_intersect(holders_a, holders_b)), 0) AS count"
    return pairs.selectExpr(*by, "item_a", "item_b", count_expr).filter(
        F.col("count") >= min_count
    )


def explode_pairs(df: DataFrame, left: str, right: str, max_size: int = 0) -> DataFrame:
    """Explode the arrays `left` and `right` into all (`item_a`, `item_b`) pairs for aggregation.

    Given `max_size`, the size of the largest `left` array, those longer than `BLOCK_SIZE` are split
    into blocks and repartitioned, so the work per row is linear in its size.
    """
    blocks = df.withColumn("_block", F.col(left))
    if max_size > BLOCK_SIZE:
        is_oversized = F.size(left) > BLOCK_SIZE
        starts = f"sequence(1, size({left}), {BLOCK_SIZE})"
        block = F.expr(
            f"explode(transform({starts}, start -> slice({left}, start, {BLOCK_SIZE})))"
        )
        num_partitions = get_shuffle_partitions(df.sparkSession)
        split_rows = (
            df.filter(is_oversized)
            .withColumn("_block", block)
            .repartition(num_partitions)
        )
        blocks = blocks.filter(~is_oversized).union(split_rows)
    return (
        blocks.selectExpr("*", "explode(_block) AS item_a")
        .selectExpr("*", f"explode({right}) AS item_b")
        .drop("_block")
    )


def _count_pairs(itemsets: DataFrame, max_size: int, by: Sequence[str]) -> DataFrame:
    pairs = explode_pairs(itemsets.select(*by, "items"), "items", "items", max_size)
    return pairs.filter("item_a < item_b").groupBy(*by, "item_a", "item_b").count()
