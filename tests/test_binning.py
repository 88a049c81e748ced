"""Test binning operators against an exact-arithmetic reference implementation and pandas."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest

from tests.support import assert_same_rows, create_df, values
from tillsight.operators import binning


def reference_adaptive_bins(numbers, bins):
    """Compute each number's adaptive bin directly from the definition, using exact fractions."""
    sorted_values = sorted(map(Fraction, numbers))
    low, high = sorted_values[0], sorted_values[-1]
    edges = []
    for k in range(bins + 1):
        position = Fraction(k * (len(sorted_values) - 1), bins)
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        edges.append(lower + (upper - lower) * (position % 1))
    if len(set(edges)) == len(edges):
        return [1 + sum(edge < Fraction(x) for edge in edges[1:-1]) for x in numbers]
    if low == high:
        return [(bins + 1) // 2] * len(numbers)
    return [
        max(1, math.ceil(bins * (Fraction(x) - low) / (high - low))) for x in numbers
    ]


def apply_binning(spark, operator, numbers, dtype="int"):
    """Apply a binning operator and return the added columns as tuples, in input order."""
    result = operator(create_df(spark, f"id int, x {dtype}", enumerate(numbers)), "x")
    return values(result.orderBy("id").drop("id", "x"))


@pytest.mark.parametrize("bins", [3, 5])
def test_adaptive_bins_match_reference_on_random_groups(sharded, bins):
    rng = random.Random(bins)
    rows, expected = [], []
    for group in range(300):
        size, spread = rng.choice([1, 2, 3, 6, 7, 11, 30]), rng.choice(
            [1, 2, 4, 11, 1000]
        )
        size = 3000 if group == 150 else size
        ids = rng.sample(range(10**6), size)
        integers = [rng.randrange(-spread, spread) for _ in ids]
        decimals = [Decimal(rng.randrange(-spread, spread)) / 100 for _ in ids]
        counts = [rng.randrange(spread) for _ in ids]
        rank_by_key = {key: index for index, key in enumerate(sorted(zip(counts, ids)))}
        ranks = [rank_by_key[key] for key in zip(counts, ids)]
        rows += zip([group] * size, ids, integers, decimals, counts)
        expected += zip(
            [group] * size,
            ids,
            *[reference_adaptive_bins(xs, bins) for xs in (integers, decimals, ranks)],
        )

    df = create_df(
        sharded,
        "shop int, id bigint, whole int, cents decimal(20,2), visits bigint",
        rows,
    )
    measures = ["whole", "cents", "visits"]
    result = binning.with_adaptive_bins(df, measures, {"visits": "id"}, ["shop"], bins)
    columns = ("shop", "id", "whole_bin", "cents_bin", "visits_bin")
    assert_same_rows(result.select(*columns).collect(), expected)


def test_quantile_bins_of_doubles_match_pandas(sharded):
    rng = random.Random(3)
    numbers = [rng.lognormvariate(0, 2) for _ in range(499)]
    codes, edges = pd.qcut(numbers, 5, labels=False, retbins=True)
    expected = [
        pytest.approx((code + 1, edges[code], edges[code + 1])) for code in codes
    ]
    assert apply_binning(sharded, binning.quantile_bins, numbers, "double") == expected


def test_duplicate_edges_leave_quantile_bins_empty(spark):
    actual = apply_binning(spark, binning.quantile_bins, [1, 1, 1, 1, 1, 2, 100, None])
    assert actual == [(1, 1, 1)] * 5 + [(5, 1.8, 100)] * 2 + [(None, None, None)]


def test_adaptive_bins_fall_back_to_equal_width_on_duplicate_edges(spark):
    actual = apply_binning(
        spark,
        lambda df, x: binning.with_adaptive_bins(df, [x]),
        [1, 1, 1, 1, 1, 2, 100],
    )
    assert actual == [(1, "equal_width")] * 6 + [(5, "equal_width")]


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([0, 2, 4, 10, None], [1, 1, 2, 5, None]),
        ([-7, -6, -5, -4], [1, 2, 4, 5]),
        ([-(2**31), 0, 2**31 - 1], [1, 3, 5]),
        ([4, 4, None], [3, 3, None]),
    ],
)
def test_equal_width_bins(spark, numbers, expected):
    assert [
        bin_id for (bin_id,) in apply_binning(spark, binning.equal_width_bins, numbers)
    ] == expected


def test_equal_width_bins_are_exact_beyond_double_precision(spark):
    numbers = [2**62 + offset for offset in (0, 2, 3, 10)]
    assert apply_binning(spark, binning.equal_width_bins, numbers, "bigint") == [
        (1,),
        (1,),
        (2,),
        (5,),
    ]
