"""Approximate jobs match the exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_matches_definition,
    data_folder,
    run_sql_definition,
    values,
)
from tillsight.baskets.jobs import approx_frequent_itemsets
from tillsight.cohorts.jobs import approx_cohort_counts
from tillsight.customers.jobs import approx_rfm_scores
from tillsight.revenue.jobs import approx_buyer_rollup, segment_scatter_sample


@pytest.fixture(params=["generated", "odd", "empty"])
def folder(request, odd_folder, empty_folder):
    return {"odd": odd_folder, "empty": empty_folder}.get(request.param) or data_folder(
        "sf0.01"
    )


def assert_buyers_estimated(result, lines_by_key):
    """Assert that revenue is exact and buyer counts are within tolerance for each grouping key."""
    actual = {
        tuple(key): (revenue, buyers) for *key, revenue, buyers in result.collect()
    }
    assert actual.keys() == lines_by_key.keys()
    n_within_tolerance = 0
    for key, lines in lines_by_key.items():
        revenue, estimate = actual[key]
        buyers = len({line["customer_id"] for line in lines})
        assert revenue == sum(line["total_amount"] for line in lines)
        assert estimate >= 1 and abs(estimate - buyers) <= 0.15 * buyers + 3
        n_within_tolerance += abs(estimate - buyers) <= 0.05 * buyers + 1
    assert n_within_tolerance >= 0.95 * len(lines_by_key)


def assert_itemsets_estimated(result, baskets, min_support):
    item_counts = Counter(item for items in baskets for item in items)
    min_count = 0.8 * min_support * len(baskets)
    pruned_baskets = Counter(
        tuple(item for item in items if item_counts[item] >= min_count)
        for items in baskets
    )
    estimates = {tuple(row["items"]): row.support_estimate for row in result.collect()}

    supports = Counter()
    for size in range(1, max(map(len, estimates), default=0) + 2):
        for items, count in pruned_baskets.items():
            for subset in combinations(items, size):
                supports[subset] += count / len(baskets)
    assert {
        items for items, support in supports.items() if support >= 1.2 * min_support
    } <= set(estimates)
    for items, estimate in estimates.items():
        assert supports[items] >= 0.8 * min_support
        assert estimate == pytest.approx(supports[items], rel=0.1)
    return estimates, supports


def test_approximate_scores(spark, folder):
    scores = approx_rfm_scores(spark, folder)
    assert_matches_definition(scores.drop("r", "f", "m"), folder, "rfm_metrics")
    rows = scores.selectExpr("*", "6 - r AS recency_bin").collect()
    rank_tolerance = 0.005 * len(rows) + 1
    for measure, score in [
        ("recency", "recency_bin"),
        ("frequency", "f"),
        ("monetary", "m"),
    ]:
        sorted_values = sorted(row[measure] for row in rows)
        for k in range(1, 5):
            cutoffs = [
                x
                for n, x in enumerate(sorted_values, 1)
                if abs(n - k * len(rows) / 5) <= rank_tolerance
            ]
            assert not rows or any(
                all((row[score] > k) == (row[measure] > cutoff) for row in rows)
                for cutoff in cutoffs
            )


def test_cohort_buyers_per_state(spark, folder):
    customers = run_sql_definition(folder, "customer_attributes")
    states = {row["customer_id"]: row["state"] for row in customers}
    lines_by_key = defaultdict(list)
    for line in run_sql_definition(folder, "cohort_offsets"):
        key = (
            states[line["customer_id"]],
            line["cohort_month"],
            line["months_since_join"],
        )
        lines_by_key[key].append(line)
    assert_buyers_estimated(approx_cohort_counts(spark, folder), lines_by_key)


def test_approximate_itemsets(spark, folder):
    baskets = [row["items"] for row in run_sql_definition(folder, "order_baskets")]
    min_support = max(0.01, 20 / max(len(baskets), 1))
    assert_itemsets_estimated(
        approx_frequent_itemsets(spark, folder), baskets, min_support
    )


@pytest.mark.parametrize("min_support", [0.01, 0.2])
def test_itemset_support_is_exact_on_larger_dataset(spark, min_support):
    folder = data_folder("sf0.1")
    itemsets = approx_frequent_itemsets(spark, folder, min_support)
    baskets = [row["items"] for row in run_sql_definition(folder, "order_baskets")]
    estimates, supports = assert_itemsets_estimated(itemsets, baskets, min_support)
    assert estimates == pytest.approx(
        {items: supports[items] for items in estimates}, rel=1e-9
    )
