"""Build and encode baskets, the distinct product names in each order.

Names are matched exactly, products with the same name count as one item, and quantity is ignored.
For mining, names are hashed to 64-bit codes, which are much cheaper to shuffle and count than
strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators import cooccurrence
from tillsight.operators.joins import fits_broadcast, lookup
from tillsight.operators.ordering import with_row_number
from tillsight.quality.cleaning import clean_lines, get_complete_products
from tillsight.session import get_shuffle_partitions
from tillsight.sources.star import Star
from tillsight.storage import materialize_all, materialize_with_metrics


def collect_item_sets() -> Column:
    """Hash `product_name` to a 64-bit `item` code."""
    return F.xxhash64("product_name").alias("item")


def item_sets(lines_df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Collect the sorted, distinct `items` per key. Array size is bounded by the catalogue size.

    `tasks` sets the number of partitions for the aggregation. If omitted, Spark chooses it.
    """
    encoded_df = lines_df.select(*keys, collect_item_sets())
    if tasks:
        # Deduplicate before collecting, so a hot key's full set of rows is never sorted.
        encoded_df = encoded_df.repartition(tasks, *keys).distinct()
    collect_fn = F.collect_list if tasks else F.collect_set
    return encoded_df.groupBy(*keys).agg(
        F.sort_array(collect_fn("item")).alias("items")
    )


class Catalogue:
    """Lookup from item codes to product names, built from a table with a `product_name` column."""

    def __init__(self, products_df: DataFrame):
        unique_name = F.expr("""
            if(min(product_name) = max(product_name), min(product_name),
               raise_error('two product names share an item code')) AS product_name""")
        self.names = (
            products_df.filter("product_name IS NOT NULL")
            .groupBy(collect_item_sets())
            .agg(unique_name)
        )

    def named(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Replace item code columns with name columns, given as `name_column=code_column`."""
        decoded_df = df
        for name_col, code_col in column_mapping.items():
            decoded_df = lookup(
                decoded_df,
                self.names.toDF(code_col, name_col),
                code_col,
                skewed_like=df,
            ).drop(code_col)
        return decoded_df

    def named_sets(self, df: DataFrame) -> DataFrame:
        """Decode the `items` array to sorted product names. Input rows must be distinct."""
        exploded_df = self.named(
            df.selectExpr("*", "explode(items) AS item"), product_name="item"
        )
        sorted_names = F.expr("sort_array(collect_list(product_name)) AS names")
        grouped_df = exploded_df.groupBy(*df.columns).agg(sorted_names)
        return grouped_df.withColumn("items", F.col("names")).drop("names")


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets of encoded `items`, with the basket count and maximum basket size."""

    table: DataFrame
    count: int
    longest: int
    catalogue: Catalogue

    @classmethod
    def store(cls, item_sets_df: DataFrame, products_df: DataFrame) -> Baskets:
        """Materialize the output of `item_sets`. `products_df` must include every product in it."""
        df_and_metrics = materialize_with_metrics(
            item_sets_df, "count(*)", "coalesce(max(size(items)), 0)"
        )
        return cls(*df_and_metrics, Catalogue(products_df))

    @classmethod
    def of_orders(cls, star: Star, orders_df: DataFrame | None = None) -> Baskets:
        """Build one basket per order that has at least one clean line.

        If provided, `orders_df` is read instead of the valid lines. It must contain their
        materialized `product_ids` per customer and order.
        """
        if orders_df is None:
            lines_df = clean_lines(star, "order_id", "product_name")
        else:
            clean_orders_df = clean_lines(
                star, "order_id", "product_ids", valid=orders_df
            )
            exploded_df = clean_orders_df.selectExpr(
                "order_id", "explode(product_ids) AS product_id"
            )
            lines_df = lookup(
                exploded_df,
                get_complete_products(star),
                "product_id",
                skewed_like=star.sales,
            )
        return cls.store(item_sets(lines_df, "order_id"), star.products)

    def item_counts(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the `count` of baskets containing each `item`."""
        return cooccurrence.item_counts(self.table, by)

    def pair_counts(self, min_count: int = 1, by: Sequence[str] = ()) -> DataFrame:
        """Return the `count` of baskets containing each unordered (`item_a`, `item_b`) pair."""
        return cooccurrence.pair_counts(self.table, self.longest, min_count, by)

    def pairs(self, min_count: int, by: Sequence[str] = ()) -> DataFrame:
        """Return `pair_counts` joined with each item's basket count, as `count_a` and `count_b`."""
        item_counts_df, pair_counts_df = materialize_all(
            self.item_counts(by), self.pair_counts(min_count, by)
        )
        pairs_df = pair_counts_df
        for side in ("a", "b"):
            side_counts_df = item_counts_df.toDF(*by, f"item_{side}", f"count_{side}")
            pairs_df = lookup(
                pairs_df,
                side_counts_df,
                [*by, f"item_{side}"],
                skewed_like=pair_counts_df,
            )
        return pairs_df

    def companions(self, min_count: int) -> DataFrame:
        """Return `pairs` in both directions, as `item`, `item_count`, `other` and `other_count`."""
        return self.pairs(min_count).selectExpr(
            "stack(2, item_a, count_a, item_b, count_b, item_b, count_b, item_a, count_a)"
            " AS (item, item_count, other, other_count)",
            "count",
        )


def order_baskets(lines_df: DataFrame) -> DataFrame:
    """Return each order's sorted, distinct product names, item count and line count."""
    return (
        lines_df.groupBy("order_id")
        .agg(
            F.expr("sort_array(collect_set(product_name)) AS items"),
            F.expr("count(*) AS lines"),
        )
        .selectExpr(
            "order_id", "items", "size(items) AS item_count", "lines AS line_count"
        )
    )


def clean_baskets(star: Star) -> DataFrame:
    """Build `order_baskets` from the clean lines.

    If the catalogue is within the broadcast threshold, product names are dictionary-encoded by
    sort rank before the shuffles and decoded only in the final baskets.
    """
    products_df = get_complete_products(star)
    if not fits_broadcast(products_df):
        return order_baskets(clean_lines(star, "order_id", "product_name"))

    name_rank = F.dense_rank().over(Window.orderBy("product_name"))
    encoded_star = Star.from_frames(
        fact_sales=star.sales,
        dim_customers=star.customers,
        dim_store=star.stores,
        dim_products=products_df.withColumn("product_name", name_rank),
    )
    # Spark would otherwise coalesce small partitions, leaving each task more rows to sort.
    num_partitions = get_shuffle_partitions(star.sales.sparkSession)
    sorted_names = products_df.selectExpr(
        "sort_array(collect_set(product_name))"
    ).scalar()
    return (
        order_baskets(
            clean_lines(encoded_star, "order_id", "product_name", tasks=num_partitions)
        )
        .withColumn("names", sorted_names)
        .withColumn(
            "items", F.expr("transform(items, place -> element_at(names, place))")
        )
        .drop("names")
    )


def build_column_index(baskets: Baskets) -> DataFrame:
    """Assign each product name in the baskets a zero-based `column_number` in code point order."""
    names_df = baskets.catalogue.names.join(baskets.item_counts(), "item", "left_semi")
    indexed_df = with_row_number(names_df, ["product_name"], "position")
    return indexed_df.selectExpr("int(position - 1) AS column_number", "product_name")


def sparse_matrix(baskets: Baskets, column_index_df: DataFrame) -> DataFrame:
    """Build the sparse order-by-product matrix: each order's `true_columns` and the `width`."""
    width = column_index_df.selectExpr("int(count(*))").scalar()
    exploded_df = baskets.table.selectExpr("order_id", "explode(items) AS item")
    return (
        lookup(
            exploded_df,
            column_index_df.select(collect_item_sets(), "column_number"),
            "item",
        )
        .groupBy("order_id")
        .agg(F.expr("sort_array(collect_set(column_number)) AS true_columns"))
        .select("order_id", width.alias("width"), "true_columns")
    )


def dense_matrix(baskets_df: DataFrame, products: Sequence[str]) -> DataFrame:
    """Encode the output of `order_baskets` as one boolean column for each of `products`."""
    return baskets_df.select(
        "order_id", *[F.array_contains("items", p).alias(p) for p in products]
    )
