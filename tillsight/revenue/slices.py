"""Revenue aggregations by month, location and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_label, month_start
from tillsight.functions.numbers import money_sum
from tillsight.operators.grouping import repartition_and_group
from tillsight.quality.cleaning import clean_lines, summarize_clean_sales
from tillsight.session import compute_task_count
from tillsight.sources.star import Star

_DIMENSIONS = ("month", "city", "category_id")

# Every non-empty subset of the dimensions is a prefix of exactly one of these orderings.
_ROLLUP_ORDERINGS = (_DIMENSIONS, ("city", "category_id"), ("category_id", "month"))
_GROUPING_SETS = {
    order[: n + 1]: order for order in _ROLLUP_ORDERINGS for n in range(len(order))
}


def revenue_cube(star: Star) -> DataFrame:
    """Compute revenue, units and exact distinct orders and customers by month, city and category.

    All grouping sets are included, and null marks a rolled-up dimension. A built-in cube with two
    distinct counts would expand each line into 24 rows. Instead, each order and customer is counted
    in only one finest-grain cell of each group it belongs to, which makes the counts additive.

    The order- and customer-level stages scale their task count with sales to bound task size.
    """
    num_tasks = compute_task_count(star.sales.sparkSession, star.sales.count())
    month = month_start("order_date").alias("month")
    totals = [
        F.expr("sum(total_amount) AS total_amount"),
        F.expr("sum(quantity) AS quantity"),
    ]

    def aggregate_by_customer(lines: DataFrame) -> DataFrame:
        keys = ("customer_id", "month", "category_id")
        aggregated = repartition_and_group(
            lines.select("*", month), num_tasks, *keys
        ).agg(*totals)
        return aggregated.repartition(num_tasks, "customer_id")

    by_customer = summarize_clean_sales(star, aggregate_by_customer, "city")
    by_order = (
        clean_lines(
            star, "order_id", "order_date", "city", "category_id", tasks=num_tasks
        )
        .select("order_id", month, "city", "category_id")
        .repartition(num_tasks, "order_id")
        .distinct()
    )
    cells = _count_first_occurrences(by_customer, "customer_id", *totals).unionByName(
        _count_first_occurrences(by_order, "order_id"), allowMissingColumns=True
    )

    grouping_structs = []
    for index, grouping_set in enumerate([(), *_GROUPING_SETS]):
        dim_exprs = ", ".join(
            f"{name if name in grouping_set else 'NULL'} AS {name}"
            for name in _DIMENSIONS
        )
        grouping_structs.append(
            f"struct({dim_exprs}, order_id_{index} AS orders, customer_id_{index} AS buyers)"
        )
    return (
        cells.selectExpr(
            "total_amount", "quantity", f"inline(array({', '.join(grouping_structs)}))"
        )
        .groupBy(month_label("month").alias("order_month"), "city", "category_id")
        .agg(
            money_sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.sum("orders").alias("order_count"),
            F.sum("buyers").alias("customer_count"),
        )
    )


def store_monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute each store's monthly revenue and rank, with prior-month and prior-year revenue."""
    month_window = Window.partitionBy("store_id").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    return (
        lines.groupBy(
            "store_id", "store_city", month_start("order_date").alias("month")
        )
        .agg(money_sum("total_amount").alias("revenue"))
        .select(
            "store_id",
            month_label("month").alias("order_month"),
            "store_city",
            "revenue",
            lag_revenue(1).alias("previous_month_revenue"),
            lag_revenue(12).alias("previous_year_revenue"),
        )
        .selectExpr(
            "*",
            "double(revenue) / double(previous_month_revenue) AS month_ratio",
            "rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS rank_in_month",
        )
    )


def _count_first_occurrences(
    df: DataFrame, entity_col: str, *totals: Column
) -> DataFrame:
    """Count the entities that first occur in each finest-grain cell, once per grouping set.

    `df` has one row per entity and cell, so no window partition is larger than the cube.
    """

    def build_lag_expr(name: str, order_by: tuple[str, ...]) -> str:
        return f"lag({name}) OVER (PARTITION BY {entity_col} ORDER BY {', '.join(order_by)})"

    is_first = [f"{build_lag_expr('month', _DIMENSIONS)} IS NULL"] + [
        " OR ".join(
            f"{name} IS DISTINCT FROM {build_lag_expr(name, order_by)}"
            for name in grouping_set
        )
        for grouping_set, order_by in _GROUPING_SETS.items()
    ]
    flags = {
        f"{entity_col}_{index}": condition for index, condition in enumerate(is_first)
    }
    return (
        df.selectExpr(
            "*", *[f"int({condition}) AS {name}" for name, condition in flags.items()]
        )
        .groupBy(*_DIMENSIONS)
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in flags], *totals)
    )
