"""Boundary tests for job business rules, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, write_simple_dataset
from tillsight.cli import discover_jobs
from tillsight.defaults import RUN_DATE

JOBS = discover_jobs()


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on `write_simple_dataset` input and checks its rows."""

    def assert_job_output(job_name, lines, expected, **tables):
        folder = write_simple_dataset(tmp_path, lines, **tables)
        assert_same_rows(JOBS[job_name](spark, folder).collect(), expected)

    return assert_job_output


def days_ago(days: int) -> date:
    return RUN_DATE - timedelta(days=days)


def orders(*purchases: tuple) -> list[tuple]:
    """Build single-line orders, numbered from 0, from (customer, date[, amount]) tuples."""
    return [
        (n, customer, "a", day, *(amount or [1]))
        for n, (customer, day, *amount) in enumerate(purchases)
    ]


def baskets(*purchases: tuple) -> list[tuple]:
    """Build one order per day, numbered from 0, from (customer, one letter per product) tuples."""
    return [
        (n, customer, product, days_ago(300 - n), 1)
        for n, (customer, products) in enumerate(purchases)
        for product in products
    ]


def test_migration_includes_quarter_start_and_excludes_next_quarter(check):
    lines = orders(
        (1, "2023-12-31", 1),
        (2, "2024-01-01", 2),
        (2, "2024-03-31", 4),
        (2, "2024-04-01", 8),
    )
    # Customer 1 first scores 3 on every measure as the only customer, then ranks below customer 2.
    expected = [
        ("Loyal Customers", "Churn Risk", 1, 0),
        ("Not yet a customer", "Champions", 1, 6),
    ]
    check("segment_migration", lines, expected)


def test_projection_applies_observed_transitions(check):
    # Customer 1 moves from Recent Customer to Average and stays; customer 2 is newly Recent.
    # Customer 3 moves from Recent Customer to Champion, which has no observed outgoing transitions.
    lines = orders(
        (1, "2024-01-20"), (2, "2024-03-20"), (3, "2024-02-20"), (3, "2024-03-20")
    )
    current = {
        "Champion": 1,
        "Loyal Customer": 0,
        "Recent Customer": 1,
        "Churn Risk": 0,
        "Average": 1,
    }
    projected = current | {"Champion": 1.5, "Recent Customer": 0, "Average": 1.5}
    expected = [
        (month, *cell)
        for month in range(13)
        for cell in (projected if month else current).items()
    ]
    check("segment_mix_projection", lines, expected)


def test_rule_agreement_on_days_30_31_90_and_91(check):
    lines = orders(
        (1, days_ago(91)),
        (2, days_ago(90)),
        (3, days_ago(31)),
        (4, days_ago(30)),
        (5, days_ago(30), -1),
    )
    # The four customers with valid sales score 1, 2, 4 and 5 on both recency and frequency rank.
    expected = [
        ("Churn Risk", "Churn Risk", 1, 1),
        ("Average", "Churn Risk", 1, 0.5),
        ("Average", "Champions", 1, 0.5),
        ("Recent Customer", "Champions", 1, 0.5),
        ("Recent Customer", "Unscored", 1, 0.5),
    ]
    check("segment_rule_agreement", lines, expected)


def test_watchlist_requires_three_purchase_days_and_recency_over_twice_median_gap(
    check,
):
    order_ages = {
        1: (40, 30, 20),
        2: (41, 31, 21),
        3: (500, 499, 499),
        4: (7, 5, 4),
        5: (9, 8, 7, 7),
    }
    lines = orders(
        *[
            (customer, days_ago(age))
            for customer, ages in order_ages.items()
            for age in ages
        ]
    )
    expected = [(5, 3, 1, 7, 4, 1), (2, 3, 10, 21, 3, 2), (4, 3, 1.5, 4, 3, 3)]
    check("churn_watchlist", lines, expected)


def test_tiers_change_at_exactly_80_and_95_percent(check):
    spends = {2: 40, 1: 40, 3: 15, 4: 5}
    expected = [
        (1, 40, 1, 40, 0.4, "A"),
        (2, 40, 2, 80, 0.8, "A"),
        (3, 15, 3, 95, 0.95, "B"),
        (4, 5, 4, 100, 1, "C"),
    ]
    check(
        "revenue_concentration",
        orders(*[(n, days_ago(1), s) for n, s in spends.items()]),
        expected,
    )


def test_returned_order_is_deducted_once_in_full(check):
    lines = [
        *orders((1, days_ago(9), 1), (1, days_ago(2), 2), (2, days_ago(5), 4)),
        (1, 1, "b", days_ago(2), 8),
    ]
    returns = [(n, order, None, None) for n, order in enumerate([1, 1, 2, None, 77])]
    expected = [(1, 1, 10, 9, 1, 1), (2, 1, 4, None, 0, 0)]
    check("rfm_net_of_returns", lines, expected, order_returns=returns)


def test_master_table_breaks_ties_by_lowest_id_and_counts_distinct_product_names(check):
    sales = [
        (1, 1, 1, 1, "2024-01-31", 1, 5),
        (1, 1, 2, 1, "2024-02-01", 1, 2),
        (2, 1, 3, 1, "2024-02-01", 1, 3),
        (3, 2, 1, 1, "2024-02-01", 0, 9),
    ]
    expected = [
        (1, "A", "Loyal Customers", "333", 10, 120, "2024-01", 7, 2, 1),
        (2, "B", *[None] * 6, 0, 0),
    ]
    check(
        "customer_master_table",
        [],
        expected,
        fact_sales=sales,
        dim_customers=[
            (1, "A", "Port", "North", None),
            (2, "B", "Port", "North", None),
        ],
        dim_products=[(1, "tea", 8, 1), (2, "tea", 7, 1), (3, "Tea", 7, 1)],
        order_returns=[(1, 1, None, None), (2, 1, None, None), (3, 3, None, None)],
    )


def test_tenure_counts_calendar_months_with_minimum_of_one(check):
    lines = orders((1, "2024-02-29", 10), (1, "2024-03-01", 20), (2, "2024-04-10", 5))
    check("tenure_adjusted_clv", lines, [(1, 2, 15, 2, 1, 180), (2, 1, 5, 1, 1, 60)])


def test_retention_eligibility_is_limited_to_elapsed_months(check):
    lines = [
        (1, 1, "a", "2024-02-29", 1),
        (1, 1, "b", "2024-02-29", 1),
        (2, 1, "b", "2024-03-31", 1),
        (3, 2, "a", "2024-02-01", 1),
        (4, 2, "b", "2024-02-02", 1),
        (5, 3, "a", "2024-03-01", 1),
        (6, 3, "a", "2024-04-01", 1),
    ]
    expected = [(1, 0, 3, 3, 1), (1, 1, 1, 2, 0.5), (2, 0, 1, 1, 1), (2, 1, 1, 1, 1)]
    products = [(0, "a", 1, 1), (1, "b", 2, 1)]
    check("retention_by_entry_category", lines, expected, dim_products=products)


def test_customers_remain_at_risk_on_censoring_day(check):
    order_ages = {1: (50, 50, 45), 2: (6,), 3: (30, 20, 10), 4: (21,), 5: (1, 0)}
    lines = orders(
        *[
            (customer, days_ago(age))
            for customer, ages in order_ages.items()
            for age in ages
        ]
    )
    expected = [
        (0, 5, 0, 1, 1),
        (5, 4, 1, 1, 3 / 4),
        (10, 2, 1, 0, 3 / 8),
        (20, 1, 0, 1, 3 / 8),
    ]
    check("repeat_purchase_curve", lines, expected)


def test_conversion_within_30_days_includes_days_0_and_30(check):
    signup = date(2024, 1, 10)
    delays = {1: -1, 2: 0, 3: 30, 4: 31, 5: 60}
    lines = orders(
        *[
            (customer, signup + timedelta(days=delay))
            for customer, delay in delays.items()
        ]
    )
    signups = dict.fromkeys(range(1, 7), signup) | {7: "2024-02-01", 8: None}
    customers = [(n, "C", "Port", "North", day) for n, day in signups.items()]
    expected = [("2024-01", 6, 5, 1, 2, 30.5), ("2024-02", 1, 0, 0, 0, None)]
    check("signup_conversion", lines, expected, dim_customers=customers)


def test_flows_compare_calendar_months_across_a_gap(check):
    lines = orders(
        (1, "2023-12-31"), (2, "2023-12-01"), (1, "2024-01-01"), (1, "2024-03-01")
    )
    expected = [
        ("2023-12", 2, 2, 0, 0, 0),
        ("2024-01", 1, 0, 1, 0, 1),
        ("2024-03", 1, 0, 0, 1, 0),
    ]
    check("monthly_customer_flows", lines, expected)


def test_rolling_bands_change_after_days_30_and_90(check):
    lines = orders(
        (1, days_ago(100)), *[(2, days_ago(100 - day)) for day in (30, 31, 90, 91)]
    )
    expected = [
        (days_ago(100), 1, 1, 0, 0),
        (days_ago(70), 1, 2, 0, 0),
        (days_ago(69), 1, 1, 1, 0),
        (days_ago(10), 1, 1, 1, 0),
        (days_ago(9), 1, 1, 0, 1),
    ]
    check("rolling_active_customers", lines, expected)


def test_cohort_revenue_accumulates_over_months_without_sales(check):
    lines = orders(
        (1, "2024-01-31", 1),
        (2, "2024-01-01", 2),
        (1, "2024-02-01", 4),
        (2, "2024-04-01", 8),
    )
    cells = [(0, 2, 3, 3, 1.5), (1, 2, 4, 7, 3.5), (3, 2, 8, 15, 7.5)]
    check("cohort_revenue_curve", lines, [("2024-01", *cell) for cell in cells])


def test_offers_include_rules_at_minimum_support_and_lift(check):
    # Of 40 baskets, 20 contain a, 20 contain b and 10 contain both. Only 9 contain both c and d.
    purchases = (
        [(1, "ab")] * 10
        + [(2, "a")] * 10
        + [(3, "b")] * 10
        + [(4, "cd")] * 9
        + [(5, "c")]
    )
    check(
        "cross_sell_offers",
        baskets(*purchases),
        [(2, "b", 1, 0.5, 1), (3, "a", 1, 0.5, 1)],
    )


# Of 20 baskets, 10 contain a, 10 contain b and 5 contain both. Only 4 contain both c and d.
INDEPENDENT_BASKETS = [
    (1, products) for products in ["ab", "a", "b"] * 5 + ["cd"] * 4 + ["c"]
]


def test_also_bought_requires_five_baskets_and_lift_of_one(check):
    check(
        "also_bought",
        baskets(*INDEPENDENT_BASKETS),
        [(*pair, 1, 5, 0.5, 1) for pair in ("ab", "ba")],
    )


def test_also_bought_excludes_lift_just_below_one(check):
    check("also_bought", baskets(*INDEPENDENT_BASKETS, (1, "a")), [])


def test_pair_metrics_are_computed_per_segment(check):
    lines = baskets(*[(0, "a")] * 3, (0, "cd"), *INDEPENDENT_BASKETS)
    check("segment_basket_pairs", lines, [("Champions", "a", "b", 5, 0.25, 1)])


def test_transitions_require_five_occurrences_and_are_partitioned_by_customer(check):
    histories = {1: ["a", "b"] * 4, 2: ["a", "bc"], 3: ["a", "c", "a"], 4: ["b"]}
    lines = baskets(
        *[
            (customer, basket)
            for customer, history in histories.items()
            for basket in history
        ]
    )
    check("next_order_transitions", lines, [("a", "b", 5, 2, 5 / 6)])


def test_cube_counts_multi_category_order_once(check):
    lines = [(1, 1, "a", "2024-01-01", 1), (1, 1, "b", "2024-01-01", 2)]
    lines.append((2, 2, "b", "2024-01-31", 4))
    by_category = [(1, 1, 1, 1, 1), (2, 6, 2, 2, 2), (None, 7, 3, 2, 2)]
    group_keys = [
        (month, city) for month in ("2024-01", None) for city in ("Port", None)
    ]
    expected = [(*key, *totals) for key in group_keys for totals in by_category]
    check(
        "revenue_cube", lines, expected, dim_products=[(0, "a", 1, 1), (1, "b", 2, 1)]
    )


def test_trends_look_back_exactly_one_and_twelve_months(check):
    monthly_sales = [
        (1, "2023-02", 2),
        (1, "2024-01", 4),
        (1, "2024-02", 6),
        (2, "2024-02", 6),
    ]
    monthly_sales.append((3, "2024-02", 1))
    sales = [
        (1, 1, 0, store, f"{month}-01", 1, amount)
        for store, month, amount in monthly_sales
    ]
    expected = [
        (1, "2023-02", "Port", 2, None, None, None, 1),
        (1, "2024-01", "Port", 4, None, None, None, 1),
        (1, "2024-02", "Port", 6, 4, 2, 1.5, 1),
        (2, "2024-02", "Port", 6, None, None, None, 1),
        (3, "2024-02", "Port", 1, None, None, None, 3),
    ]
    stores = [(n, "Port") for n in (1, 2, 3)]
    check(
        "store_monthly_trend",
        orders((1, days_ago(1))),
        expected,
        fact_sales=sales,
        dim_store=stores,
    )


def test_top_return_reason_counts_distinct_orders(check):
    reasons = [
        (0, "Worn"),
        (0, "worn"),
        (0, "worn"),
        (1, " Torn "),
        (2, "torn"),
        (3, "  "),
    ]
    reasons.append((1, "bent"))
    returns = [(n, order, None, reason) for n, (order, reason) in enumerate(reasons)]
    lines = baskets((1, "aa"), (1, "ab"), (1, "a"), (1, "c"), (1, "a"))
    expected = [("a", 4, 3, 0.75, "torn"), ("b", 1, 1, 1, "bent"), ("c", 1, 1, 1, None)]
    check("product_return_rates", lines, expected, order_returns=returns)


def test_order_consistency_check_ignores_nulls(check):
    second_lines = [(None, None, None), (2, 1, days_ago(1)), (1, 2, days_ago(2))]
    sales = [
        (order, customer, 1, store, day, 1, 1)
        for order, second_line in enumerate(second_lines)
        for customer, store, day in ((1, 1, days_ago(1)), second_line)
    ]
    expected = [(1, 2, True, False, False), (2, 2, False, True, True)]
    check("inconsistent_orders", [], expected, fact_sales=sales)


def test_overcharging_starts_at_five_times_the_list_amount(check):
    lines = [(1, 2, 30), (1, 2, 29.99), (1, 0, 30), (2, 1, 30), (3, 1, 30)]
    sales = [
        (n, 1, product, 1, None, *line) for n, (product, *line) in enumerate(lines)
    ]
    products = [(1, "a", 1, 3), (2, "free", 1, 0)]
    check(
        "overcharged_lines",
        [],
        [(0, 1, 1, 2, 6, 30)],
        fact_sales=sales,
        dim_products=products,
    )
