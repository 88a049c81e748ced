"""Test ordering operators against window functions, including groups that span partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tillsight.operators import ordering


@pytest.fixture(scope="module")
def rows(sharded):
    """Return a DataFrame skewed to one key, with duplicate and null keys and amounts."""
    rng = random.Random(1)
    data = [
        (
            n,
            rng.choice([None, 1, 2, 2, 2, 2, 2, 2, 2, 3, n]),
            rng.choice([None, 5, 5, 5, n % 40]),
        )
        for n in range(400)
    ]
    return create_df(sharded, "id bigint, key int, amount int", data).repartition(5)


@pytest.mark.parametrize("by", [(), ("key",)])
def test_running_totals(rows, by):
    totals = {"position": F.lit(1), "spent": F.col("amount")}
    order_by = [F.desc("amount"), "id"]
    result_df = ordering.with_running_totals(
        rows, order_by, totals, by, {"all": "spent"}
    )
    partition_clause = "PARTITION BY key" if by else ""
    expected_df = rows.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY amount DESC, id)",
        f"sum(amount) OVER ({partition_clause} ORDER BY amount DESC, id)",
        f"sum(amount) OVER ({partition_clause})",
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


@pytest.mark.parametrize("slices", [3, 17])
def test_ranks_with_ties_and_nulls(sharded, rows, slices):
    session = sharded.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", slices)
    rows = session.createDataFrame(rows.toArrow())
    result_df = ordering.with_ranks(
        rows, {"by_amount": "amount", "by_key": "key"}, {"dense": "amount"}
    )
    expected_df = rows.selectExpr(
        "*",
        "rank() OVER (ORDER BY amount DESC) AS by_amount",
        "rank() OVER (ORDER BY key DESC) AS by_key",
        "dense_rank() OVER (ORDER BY amount DESC) AS dense",
    )
    assert_same_rows(
        result_df.select(expected_df.columns).collect(), expected_df.collect()
    )


def test_lag_lead_crosses_partitions_but_not_keys(rows):
    result_df = ordering.with_lag_lead(rows, "key", ["amount", "id"], ["id", "amount"])
    window_clause = "OVER (PARTITION BY key ORDER BY amount, id)"
    expected_df = rows.selectExpr(
        "*",
        f"lag(struct(id, amount)) {window_clause}",
        f"lead(struct(id, amount)) {window_clause}",
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_rows_at_positions(rows):
    histogram_df = rows.dropna().groupBy("key", "amount").count()
    positions = F.expr("array(0L, n DIV 3, n - 1, n)")
    result_df = ordering.rows_at_positions(histogram_df, ["amount"], positions, ["key"])
    groups = (
        rows.dropna()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("amount")))
        .collect()
    )
    expected = [
        (key, slot, amounts[position])
        for key, amounts in groups
        for slot, position in enumerate([0, len(amounts) // 3, -1])
    ]
    assert_same_rows(result_df.select("key", "slot", "amount").collect(), expected)
