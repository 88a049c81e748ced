"""Test pair counts, frequent patterns and association rules against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    create_df,
    write_simple_dataset,
    values,
)
from tillsight import Star
from tillsight.baskets import jobs
from tillsight.baskets.encoding import Catalogue, dense_matrix
from tillsight.baskets.sequences import next_order_transitions
from tillsight.operators.cooccurrence import BLOCK_SIZE, pair_counts
from tillsight.quality.cleaning import clean_lines


def subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


def write_basket_dataset(folder, baskets):
    """Write a dataset with one order and one distinct customer per basket of product names."""
    lines = [
        (n, n, name, "2024-01-01", 1)
        for n, basket in enumerate(baskets)
        for name in basket
    ]
    return write_simple_dataset(folder, lines)


@pytest.mark.parametrize("min_count", [1, 2, 3, 6])
def test_pair_counts_are_exact_with_oversized_itemsets(sharded, min_count):
    rng = random.Random(min_count)
    sizes = [290, 200, 200, BLOCK_SIZE + 1, BLOCK_SIZE]
    itemsets = [rng.sample(range(300), size) for size in sizes]
    itemsets += [rng.sample(range(25), rng.randrange(6)) for _ in range(200)]
    rows = [(n % 7 == 0, items) for n, items in enumerate(itemsets)]
    counts = Counter(
        (key, *pair) for key, items in rows for pair in combinations(sorted(items), 2)
    )

    df = create_df(sharded, "member boolean, items array<bigint>", rows)
    result_df = pair_counts(df, max(sizes), min_count, by=["member"])
    assert_same_rows(
        result_df.collect(), [(*key, n) for key, n in counts.items() if n >= min_count]
    )


def test_pair_counts_do_not_explode_a_single_huge_itemset(spark):
    all_items = list(range(200_000))
    df = create_df(
        spark, "items array<bigint>", [(all_items,), ([3, 5],), ([3, 5, -1],)]
    )
    assert values(pair_counts(df, len(all_items), min_count=2)) == [(3, 5, 3)]


def test_rules_include_all_splits_and_metrics(spark, tmp_path):
    folder = write_basket_dataset(tmp_path, ["abc", "abcc", "ab", "c", "d"])
    rules = {
        ("".join(rule.antecedents), "".join(rule.consequents)): rule[2:]
        for rule in jobs.basket_rules(spark, folder).collect()
    }
    assert len(rules) == 12
    assert rules["a", "b"] == pytest.approx(
        (3 / 5, 3 / 5, 3 / 5, 1, 5 / 3, 1, 6 / 25, math.inf, 1, 1, 1, 1)
    )
    assert rules["a", "c"] == pytest.approx(
        (
            3 / 5,
            3 / 5,
            2 / 5,
            2 / 3,
            10 / 9,
            1,
            1 / 25,
            6 / 5,
            1 / 4,
            1 / 2,
            1 / 6,
            2 / 3,
        )
    )
    assert rules["a", "bc"] == pytest.approx(
        (3 / 5, 2 / 5, 2 / 5, 2 / 3, 5 / 3, 1, 4 / 25, 9 / 5, 1, 2 / 3, 4 / 9, 5 / 6)
    )


def test_rules_include_exactly_independent_products(spark, tmp_path):
    rules_df = jobs.basket_rules(
        spark, write_basket_dataset(tmp_path, ["ab", "a", "b", "c"])
    )
    assert values(rules_df.select("lift", "leverage")) == [(1, 0)] * 2


def test_product_in_every_basket_does_not_cause_division_by_zero(spark, tmp_path):
    rules_df = jobs.basket_rules(
        spark, write_basket_dataset(tmp_path, ["ab", "a"])
    ).orderBy("antecedents")
    metrics_df = rules_df.select("conviction", "zhangs_metric", "certainty")
    assert values(metrics_df) == [(1, 0, 0), (math.inf, 0, 0)]


def test_substitutes_require_evidence_of_customer_switching(spark, tmp_path):
    # Four customers alternate between tea and coffee, and always buy sugar.
    orders = [(n % 4, [("tea", "coffee")[n // 4 % 2], "sugar"]) for n in range(32)]
    # Non-substitutes: rare pairs that co-occur twice or never, and a pair with no shared buyers.
    orders += [
        (10, ["figs", "brie"]),
        (10, ["figs", "brie"]),
        (10, ["figs"]),
        (10, ["brie"]),
    ]
    orders += [(n, [name]) for n in range(11, 15) for name in ("kite", "wok")]
    orders += [(20 + n % 8, [("cat food", "dog food")[n % 2]]) for n in range(64)]
    lines = [
        (order_id, customer_id, name, "2024-01-01", 1)
        for order_id, (customer_id, names) in enumerate(orders)
        for name in names
    ]
    result_df = jobs.product_substitutes(spark, write_simple_dataset(tmp_path, lines))
    # The expected co-occurrence count per customer is 4 * 4 / 8, with a variance of 4 / 7.
    expected_stats = (4, 8.0, 0, 0.0, round(8 / math.sqrt(16 / 7), 3))
    assert sorted(values(result_df)) == [
        ("coffee", "tea", *expected_stats),
        ("tea", "coffee", *expected_stats),
    ]


@pytest.mark.parametrize("task_pairs", [0, 50])
def test_transitions_are_independent_of_skew_threshold(spark, odd_folder, task_pairs):
    star = Star.from_folder(spark, odd_folder)
    lines_df = clean_lines(
        star, "customer_id", "order_date", "order_id", "product_name"
    )
    result_df = next_order_transitions(
        lines_df, Catalogue(star.products), task_pairs=task_pairs
    )
    assert_matches_definition(result_df, odd_folder, "next_order_transitions")


@pytest.mark.parametrize("session", ["spark", "sharded"])
def test_baskets_preserve_edge_case_names_and_duplicate_ids(request, tmp_path, session):
    # These names are synthetic. UTF-16 ordering would reverse the last two.
    names = [
        "b",
        None,
        "",
        "B",
        "b ",
        "b",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    products = [(n, name, 1, 1) for n, name in enumerate(names)]
    products += [(0, "b", 1, 1), (3, "second name", 1, 1), (4, "a", None, 1)]
    sales = [
        (order_id, customer_id, product_id, 1, "2024-01-01", 1, 1)
        for order_id, customer_id in [(1, 1), (1, 2), (2, 2), (2, 3), (3, None), (4, 9)]
        for product_id in (None, *range(order_id - 1, 10))
    ]
    customers = [
        (n, "Ann", None if n == 3 else "Port", "North", None) for n in (1, 2, 2, 3)
    ]
    tables = {"fact_sales": sales, "dim_products": products, "dim_customers": customers}
    folder = write_simple_dataset(tmp_path, [], **tables)
    baskets_df = jobs.order_baskets(request.getfixturevalue(session), folder)
    assert_matches_definition(baskets_df, folder, "order_baskets")


def test_matrix_decodes_to_baskets_using_stored_column_mapping(
    spark, odd_folder, tmp_path
):
    matrix_df = jobs.basket_matrix(spark, odd_folder, str(tmp_path))
    names = dict(spark.read.parquet(str(tmp_path / "basket_matrix_columns")).collect())
    decoded = [
        (row.order_id, [names[n] for n in row.true_columns])
        for row in matrix_df.collect()
    ]
    baskets_df = jobs.order_baskets(spark, odd_folder)
    assert_same_rows(decoded, baskets_df.select("order_id", "items").collect())


def test_dense_matrix_has_one_column_per_selected_product(spark, tmp_path):
    matrix_df = dense_matrix(
        jobs.order_baskets(spark, write_basket_dataset(tmp_path, ["ab", "c"])),
        ["a", "c"],
    )
    assert matrix_df.columns == ["order_id", "a", "c"]
    assert sorted(values(matrix_df)) == [(0, True, False), (1, False, True)]
