"""Running totals, ranks and lag/lead for windows too large for a single task.

A standard window processes a whole group, or the whole table, in one task. These operators first
range-partition the rows into evenly sized buckets (`_slice`). Windows then run within each bucket,
and only per-bucket aggregates are exchanged between buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.session import get_shuffle_partitions
from tillsight.storage import run_concurrently, materialize

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
    grand_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each of `totals`.

    `grand_totals` maps additional output columns to the running total whose final value they hold.
    """
    grand_totals = grand_totals or {}
    bucketed = _assign_range_buckets(df.withColumns(dict(totals)), [*by, *order_by])

    # Seed each bucket with an offset row holding the sum of all preceding buckets.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(*by, "_slice")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .select(
            *by,
            "_slice",
            F.lit(True).alias("_opening"),
            *[F.sum(name).over(preceding_window).alias(name) for name in totals],
            *[
                F.sum(total).over(group_window).alias(name)
                for name, total in grand_totals.items()
            ],
        )
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(F.desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _repartition_by_bucket(bucketed.unionByName(offsets, allowMissingColumns=True))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in totals}
            | {name: F.first(name).over(running_window) for name in grand_totals}
        )
        .filter("_opening IS NULL")
        .drop("_slice", "_opening")
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, equivalent to `row_number`."""
    return with_running_totals(df, order_by, {name: F.lit(1)}, by)


def with_ranks(
    df: DataFrame,
    ranks: Mapping[str, str],
    dense_ranks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add rank and dense rank columns, each in descending order with nulls last.

    Both arguments map an output column to the column it ranks. The first column is ranked by
    sorting all rows, so it should have the highest cardinality. For the others, only the distinct
    values are ranked and then joined back.
    """
    rank_exprs = defaultdict(list)
    for rank_col, mapping in (("_rank", ranks), ("_dense_rank", dense_ranks or {})):
        for name, column in mapping.items():
            rank_exprs[column].append(f"{rank_col} AS {name}")
    primary_col, *other_cols = rank_exprs

    def with_join_key(rows: DataFrame, column: str) -> DataFrame:
        # Wrap the value in a struct to make the join null-safe.
        return rows.withColumn("_value", F.struct(column))

    def rank_rows() -> DataFrame:
        rows = with_join_key(df, primary_col).withColumn("_rows", F.lit(1))
        return _rank_by_value(rows).selectExpr(*df.columns, *rank_exprs[primary_col])

    def rank_distinct_values(column: str) -> DataFrame:
        value_counts = (
            with_join_key(df, column).groupBy("_value").agg(F.count("*").alias("_rows"))
        )
        return materialize(
            _rank_by_value(value_counts).selectExpr("_value", *rank_exprs[column])
        )

    steps = [
        rank_rows,
        *[partial(rank_distinct_values, column) for column in other_cols],
    ]
    ranked, *lookup_tables = run_concurrently(df.sparkSession, steps)
    for column, table in zip(other_cols, lookup_tables):
        ranked = lookup(
            with_join_key(ranked, column),
            table,
            "_value",
            skewed_like=with_join_key(df, column),
        )
    return ranked.drop("_value")


def rows_at_positions(
    histogram: DataFrame, order_by: SortOrder, positions: Column, by: Sequence[str]
) -> DataFrame:
    """Return the rows at `positions` in each sorted group, with the position's index as `slot`.

    Each histogram row spans `count` zero-based positions. `positions` is an array expression that
    may reference `n`, the group's total count. Only buckets with a requested position are sorted.
    """
    bucketed = _assign_range_buckets(histogram, [*by, *order_by])
    partition_clause = f"PARTITION BY {', '.join(by)}"
    bucket_keys = [*by, "_slice"]
    target_buckets = materialize(
        bucketed.groupBy(*bucket_keys)
        .agg(F.expr("sum(count) AS size"))
        .selectExpr(
            "*",
            f"sum(size) OVER ({partition_clause}) AS n",
            f"sum(size) OVER ({partition_clause} ORDER BY _slice) - size AS _start",
        )
        .withColumn("_positions", positions)
        .filter(
            "exists(_positions, position -> position - _start BETWEEN 0 AND size - 1)"
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _repartition_by_bucket(bucketed.join(target_buckets, bucket_keys, "left_semi"))
        .withColumn("_through", F.sum("count").over(running_window))
        .join(target_buckets, bucket_keys)
        .selectExpr("*", "posexplode(_positions) AS (slot, _position)")
        .filter("_position - _start BETWEEN _through - count AND _through - 1")
        .select(*histogram.columns, "n", "slot")
    )


def with_lag_lead(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next` structs with the lag and lead of `columns` per key, or null.

    `order_by` lists ascending columns that uniquely identify a row within its key. The result is
    sorted.
    """
    bucketed = _assign_range_buckets(df, [key, *order_by])
    sort_key = F.struct(key, *order_by)
    row = F.struct(key, F.struct(*columns).alias("values"))

    # The unpartitioned window is safe: there is only one boundary row per shuffle partition.
    global_window = Window.orderBy("_slice")
    boundaries = (
        bucketed.groupBy("_slice")
        .agg(
            F.min_by(row, sort_key).alias("first"),
            F.max_by(row, sort_key).alias("last"),
        )
        .select(
            "_slice",
            F.lag("last").over(global_window).alias("_before"),
            F.lead("first").over(global_window).alias("_after"),
        )
    )
    bucket_window = Window.partitionBy("_slice", key).orderBy(*order_by)
    lag_lead_cols = [
        F.coalesce(
            window_fn(F.struct(*columns)).over(bucket_window),
            F.expr(f"if({boundary}.{key} <=> {key}, {boundary}.values, NULL)"),
        ).alias(name)
        for name, window_fn, boundary in [
            ("previous", F.lag, "_before"),
            ("next", F.lead, "_after"),
        ]
    ]
    return (
        _repartition_by_bucket(bucketed)
        .sortWithinPartitions("_slice", key, *order_by)
        .join(F.broadcast(boundaries), "_slice")
        .select(*df.columns, *lag_lead_cols)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with their row number as `position`.

    Spark pushes limits of up to 1,000 below the shuffle, so a large group is never sent to a single
    task in full.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def _rank_by_value(df: DataFrame) -> DataFrame:
    """Add `_rank` and `_dense_rank` by descending `_value`, weighting each row by `_rows`.

    Ranks are computed per bucket and then offset. A frequent value may span several buckets.
    """
    bucket_window = "OVER (PARTITION BY _slice ORDER BY _value DESC)"
    partitioned = df.repartitionByRange(F.desc("_value"), F.xxhash64(*df.columns))
    local_ranks = materialize(
        _repartition_by_bucket(
            partitioned.withColumn("_slice", F.spark_partition_id())
        ).selectExpr(
            "*",
            f"rank() {bucket_window} + sum(_rows - 1) {bucket_window} - (_rows - 1) AS _rank",
            f"dense_rank() {bucket_window} AS _dense_rank",
        )
    )

    # The unpartitioned window is safe: there is only one offset row per shuffle partition.
    global_window = "OVER (ORDER BY _slice)"
    agg_exprs = [
        "sum(_rows) AS size",
        "max(_dense_rank) AS distinct_values",
        "max(_rank) AS last_rank",
        "max(_value) AS first",
        "min(_value) AS last",
    ]
    offsets = (
        local_ranks.groupBy("_slice")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"sum(size) {global_window} - size AS _before",
            f"first <=> lag(last) {global_window} AS tied",
        )
        .selectExpr("*", "min(_before + last_rank) OVER (PARTITION BY last) AS closing")
        .selectExpr(
            "_slice",
            "_before",
            f"if(tied, lag(closing) {global_window}, _before + 1) AS _opening",
            f"sum(distinct_values - int(tied)) {global_window} - distinct_values AS _values_before",
        )
    )
    return local_ranks.join(F.broadcast(offsets), "_slice").selectExpr(
        *df.columns,
        "if(_rank = 1, _opening, _before + _rank) AS _rank",
        "_values_before + _dense_rank AS _dense_rank",
    )


def _assign_range_buckets(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add `_slice`, a range bucket ID that increases with `order_by`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def _repartition_by_bucket(bucketed: DataFrame) -> DataFrame:
    """Assign bucket n to partition n. Hash partitioning would spread the buckets unevenly."""
    return bucketed.repartitionById(
        get_shuffle_partitions(bucketed.sparkSession), "_slice"
    )
