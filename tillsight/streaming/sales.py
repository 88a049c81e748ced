"""Live sales tables: clean lines, daily revenue, product pairs and returns."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Catalogue, collect_item_sets
from tillsight.functions.numbers import MONEY, money_sum
from tillsight.operators.cooccurrence import explode_pairs
from tillsight.operators.joins import lookup
from tillsight.quality.cleaning import SALES_COLUMNS, clean_lines, join_dimensions
from tillsight.sources.batch_table import BatchTable, upsert_by, sum_deltas_by
from tillsight.sources.schema import RETURNS, SALES, SALES_FEED, SALES_TABLES
from tillsight.storage import run_concurrently, materialize
from tillsight.streaming.live_table import LiveTable
from tillsight.streaming.state import deduplicate_stream, accumulate_sets
from tillsight.warehouse.feeds import with_load_status, cast_feed_columns


class CleanSales(LiveTable):
    """Sales feed messages, each written exactly once as a clean line or a quarantined record."""

    name = "live_clean_sales"

    @cached_property
    def lines(self) -> BatchTable:
        types = {
            col: dtype for table in SALES_TABLES for col, dtype in table.columns.items()
        }
        columns_ddl = ", ".join(f"{col} {types[col]}" for col in SALES_COLUMNS)
        return self.table("lines", f"feed_id bigint, {columns_ddl}")

    @cached_property
    def quarantine(self) -> BatchTable:
        return self.table("quarantine", f"{SALES_FEED.ddl}, reason string")

    def updates(self) -> DataFrame:
        return deduplicate_stream(self.stream(SALES_FEED), ["feed_id"])

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        messages = with_load_status(updates).withColumn(
            "sent", F.struct(*SALES_FEED.columns)
        )
        typed_df = cast_feed_columns(messages)
        reason = F.expr("""
            CASE
                WHEN status != 'loaded' THEN status
                WHEN order_date IS NULL THEN 'missing_date'
                WHEN coalesce(quantity, 0) <= 0 THEN 'quantity_not_positive'
                WHEN coalesce(total_amount, 0) <= 0 THEN 'amount_not_positive'
                WHEN customer_name IS NULL OR city IS NULL OR state IS NULL
                    THEN 'unknown_or_incomplete_customer'
                WHEN product_name IS NULL OR category_id IS NULL
                    THEN 'unknown_or_incomplete_product'
                WHEN store_city IS NULL THEN 'unknown_or_incomplete_store'
            END""")
        validated_df = materialize(
            join_dimensions(self.star.with_sales(typed_df), "left").withColumn(
                "reason", reason
            )
        )
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            "sent.*", "reason"
        )
        writes = [
            partial(self.lines.write, batch_id, validated_df.filter("reason IS NULL")),
            partial(self.quarantine.write, batch_id, rejected_df),
        ]
        run_concurrently(self.spark, writes)

    def current(self) -> DataFrame:
        return self.lines.read()


class DailyCityRevenue(LiveTable):
    """Revenue from clean lines per day and customer city. Late sales update their order date's row."""

    name = "live_daily_city_revenue"

    @cached_property
    def days(self) -> BatchTable:
        schema = f"order_date date, city string, revenue {MONEY}, units bigint, line_count bigint"
        return self.table("days", schema, upsert_by("order_date", "city"))

    def updates(self) -> DataFrame:
        columns = ("order_date", "city", "total_amount", "quantity")
        return (
            clean_lines(self.star, *columns, lines=self.stream(SALES))
            .groupBy("order_date", "city")
            .agg(
                money_sum("total_amount").alias("revenue"),
                F.sum("quantity").alias("units"),
                F.count("*").alias("line_count"),
            )
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        self.days.write(batch_id, updates)

    def current(self) -> DataFrame:
        return self.days.read()


class BasketPairs(LiveTable):
    """Order count per product pair. All counts are stored; `min_count` is applied at read time."""

    name = "live_basket_pairs"
    min_count = 5

    @cached_property
    def pairs(self) -> BatchTable:
        return self.table(
            "pairs",
            "product_a string, product_b string, basket_count bigint",
            sum_deltas_by("product_a", "product_b", count="basket_count"),
        )

    def updates(self) -> DataFrame:
        lines = clean_lines(
            self.star, "order_id", "product_name", lines=self.stream(SALES)
        )
        return accumulate_sets(
            lines.select("order_id", collect_item_sets()), "order_id", "item"
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        orders = updates.selectExpr("added", "known", "concat(known, added) AS items")
        max_added_items = updates.selectExpr("coalesce(max(size(added)), 0)").first()[0]
        # Count a pair when its second product arrives, and only once if both arrive together.
        pair_deltas = materialize(
            explode_pairs(orders, "added", "items", max_added_items)
            .filter("item_a < item_b OR array_contains(known, item_b)")
            .selectExpr(
                "least(item_a, item_b) AS item_a", "greatest(item_a, item_b) AS item_b"
            )
            .groupBy("item_a", "item_b")
            .agg(F.count("*").alias("basket_count"))
        )
        named_pairs = Catalogue(self.star.products).named(
            pair_deltas, one="item_a", two="item_b"
        )
        sorted_pair_exprs = (
            "least(one, two) AS product_a",
            "greatest(one, two) AS product_b",
        )
        self.pairs.write(
            batch_id, named_pairs.selectExpr(*sorted_pair_exprs, "basket_count")
        )

    def current(self) -> DataFrame:
        return self.pairs.read().filter(F.col("basket_count") >= self.min_count)


class ReturnMatches(LiveTable):
    """Returns enriched with order date and amount, recomputed whenever a new order line arrives.

    The stream aggregates lines to one row per order, so returns are always joined at order grain.
    """

    name = "live_return_matches"

    @cached_property
    def orders(self) -> BatchTable:
        schema = f"order_id bigint, order_date date, order_amount {MONEY}"
        return self.table("orders", schema, upsert_by("order_id"))

    @cached_property
    def matches(self) -> BatchTable:
        schema = (
            "return_id bigint, order_id bigint, return_date date, order_date date,"
            f" order_amount {MONEY}, days_to_return int, status string"
        )
        return self.table("matches", schema, upsert_by("return_id"))

    def updates(self) -> DataFrame:
        orders = (
            self.stream(SALES)
            .groupBy("order_id")
            .agg(
                F.min("order_date").alias("order_date"),
                money_sum("total_amount").alias("order_amount"),
            )
        )
        return orders.unionByName(
            self.stream(RETURNS).drop("reason"), allowMissingColumns=True
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        changed_orders = updates.filter("return_id IS NULL")
        self.orders.write(batch_id, changed_orders)

        return_cols = ("return_id", "order_id", "return_date")
        stale_matches = self.matches.read(
            batch_id - 1, only=changed_orders.select("order_id")
        )
        new_returns = updates.filter("return_id IS NOT NULL").select(*return_cols)
        pending_returns = materialize(
            new_returns.union(stale_matches.select(*return_cols))
        )
        orders = self.orders.read(batch_id, only=pending_returns.select("order_id"))
        status_expr = """
            CASE
                WHEN found IS NULL THEN 'no_order'
                WHEN days_to_return IS NULL THEN 'undated'
                WHEN days_to_return < 0 THEN 'before_order'
                ELSE 'matched'
            END AS status"""
        matches = (
            lookup(
                pending_returns,
                orders.selectExpr("*", "true AS found"),
                "order_id",
                "left",
            )
            .selectExpr("*", "datediff(return_date, order_date) AS days_to_return")
            .selectExpr("*", status_expr)
        )
        self.matches.write(batch_id, matches)

    def current(self) -> DataFrame:
        return self.matches.read()
