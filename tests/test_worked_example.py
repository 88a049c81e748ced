"""Tests on a dataset of ten orders from seven customers, small enough to verify by hand."""

from __future__ import annotations

import pytest

from tests.support import values, write_tables
from tillsight.baskets import jobs as baskets
from tillsight.customers import jobs as customers
from tillsight.warehouse import jobs as warehouse

# Synthetic customers and orders.
EXAMPLE = {
    "dim_customers": [
        (1, "C1", "Ahmedabad", "Gujarat", "2022-01-10"),
        (2, "C2", "Mumbai", "Maharashtra", "2022-03-15"),
        (3, "C3", "Delhi", "Delhi", "2022-05-20"),
        (4, "C4", "Chennai", "Tamil Nadu", "2022-07-18"),
        (5, "C5", "Surat", "Gujarat", "2023-01-05"),
        (6, "C6", "Lucknow", "UP", "2023-02-25"),
        (7, "C7", "Pune", "Maharashtra", "2023-04-12"),
    ],
    "dim_store": [(1, "Ahmedabad"), (2, "Mumbai"), (3, "Delhi")],
    "dim_category": [(1, "Electronics"), (2, "Accessories"), (3, "Fashion")],
    "dim_products": [
        (101, "Laptop", 1, 60000),
        (102, "Mobile", 1, 20000),
        (103, "Headphones", 2, 2000),
        (104, "Shoes", 3, 3000),
        (105, "Watch", 3, 5000),
    ],
    "fact_sales": [
        (1, 1, 101, 1, "2024-01-10", 1, 60000),
        (2, 1, 103, 1, "2024-02-15", 2, 4000),
        (3, 2, 102, 2, "2024-02-20", 1, 20000),
        (4, 3, 104, 3, "2024-03-01", 2, 6000),
        (5, 4, 105, 2, "2024-03-10", 1, 5000),
        (6, 5, 101, 1, "2024-03-15", 1, 60000),
        (7, 6, 103, 3, "2024-03-18", 3, 6000),
        (8, 7, 104, 2, "2024-03-20", 1, 3000),
        (9, 1, 102, 1, "2024-03-22", 1, 20000),
        (10, 2, 105, 2, "2024-03-25", 2, 10000),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE)


def test_min_support_threshold_is_inclusive(spark, example):
    itemsets_df = baskets.frequent_itemsets(spark, example)
    assert values(itemsets_df.select("item_count", "support")) == [(1, 0.2)] * 5


def test_segment_revenue(spark, example):
    revenue_df = customers.segment_revenue(spark, example).orderBy("revenue_rank")
    assert values(revenue_df.select("segment", "revenue")) == [
        ("Champions", 117000),
        ("Churn Risk", 71000),
        ("Loyal Customers", 6000),
    ]


def test_customer_rankings(spark, example):
    rankings_df = warehouse.customer_rankings(spark, example).drop(
        "total_spent", "total_orders"
    )
    assert sorted(values(rankings_df)) == [
        ("C1", 1, 1, 1),
        ("C2", 3, 3, 2),
        ("C3", 4, 4, 3),
        ("C4", 6, 5, 3),
        ("C5", 2, 2, 3),
        ("C6", 4, 4, 3),
        ("C7", 7, 6, 3),
    ]


def test_labelled_rfm_is_sorted_by_spend_descending(spark, example):
    labelled_df = warehouse.labelled_rfm(spark, example)
    assert values(
        labelled_df.select("customer_name", "recency_label", "monetary_label")
    ) == [
        ("C1", "Recent buyer", "High value"),
        ("C5", "Recent buyer", "High value"),
        ("C2", "Recent buyer", "Mid value"),
        ("C3", "Moderate", "Low value"),
        ("C6", "Recent buyer", "Low value"),
        ("C4", "Recent buyer", "Low value"),
        ("C7", "Recent buyer", "Low value"),
    ]


def test_rfm_report_is_sorted_by_spend_descending(spark, example):
    assert values(
        warehouse.rfm_report(spark, example).select("customer_name", "segment")
    ) == [
        ("C1", "Champion"),
        ("C5", "Recent Customer"),
        ("C2", "Champion"),
        ("C3", "Average"),
        ("C6", "Recent Customer"),
        ("C4", "Recent Customer"),
        ("C7", "Recent Customer"),
    ]


def test_order_sequence_is_sorted_by_customer_and_date(spark, example):
    key_cols = ("customer_id", "order_id", "order_date")
    sequence_df = warehouse.order_sequence(spark, example).drop(*key_cols)
    assert values(sequence_df)[:6] == [
        ("C1", 60000, None, 4000, None),
        ("C1", 4000, 60000, 20000, 36),
        ("C1", 20000, 4000, None, 36),
        ("C2", 20000, None, 10000, None),
        ("C2", 10000, 20000, None, 34),
        ("C3", 6000, None, None, None),
    ]


def test_top_product_per_category(spark, example):
    top_products_df = warehouse.top_product_per_category(spark, example).orderBy(
        "category_id"
    )
    assert values(
        top_products_df.select("product_name", "total_revenue", "times_sold")
    ) == [
        ("Laptop", 120000, 2),
        ("Headphones", 10000, 2),
        ("Watch", 15000, 2),
    ]
