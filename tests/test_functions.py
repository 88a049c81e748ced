"""Boundary tests for labels, string parsing, dates and exact ratios."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

from tests.support import create_df
from tillsight.functions import dates, labels, numbers, text


def evaluate_expression(spark, schema, inputs, expression):
    """Evaluate a column expression and return a dict mapping each input to its result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = create_df(spark, schema, rows).select(expression).collect()
    return {value: result for value, (result,) in zip(inputs, results)}


def test_recency_label(spark):
    cases = {
        -1: "Recent buyer",
        30: "Recent buyer",
        31: "Moderate",
        90: "Moderate",
        91: "Lapsed",
    }
    cases[None] = "Lapsed"
    assert (
        evaluate_expression(spark, "recency int", cases, labels.recency_label())
        == cases
    )


def test_monetary_label(spark):
    cases = {
        Decimal("9999.99"): "Low value",
        Decimal("10000"): "Mid value",
        Decimal("59999.99"): "Mid value",
        Decimal("60000"): "High value",
        None: "Low value",
    }
    assert (
        evaluate_expression(
            spark, "monetary decimal(20,2)", cases, labels.monetary_label()
        )
        == cases
    )


def test_threshold_segment(spark):
    cases = {
        (30, 2): "Champion",
        (400, 2): "Loyal Customer",
        (None, 2): "Loyal Customer",
        (30, 1): "Recent Customer",
        (90, 1): "Average",
        (None, 1): "Average",
        (91, 1): "Churn Risk",
    }
    schema = "recency int, frequency bigint"
    assert (
        evaluate_expression(spark, schema, cases, labels.threshold_segment()) == cases
    )


def test_score_segment_covers_every_pair_of_scores(spark):
    scores = list(product(range(1, 6), repeat=2))
    segments = evaluate_expression(
        spark, "r int, f int", scores, labels.score_segment()
    )
    lapsed = ["Churn Risk"] * 2 + ["At Risk"] * 3
    moderate = ["Average"] * 2 + ["Loyal Customers"] * 3
    recent = ["New Customers"] * 2 + ["Loyal Customers"] + ["Champions"] * 2
    assert list(segments.values()) == lapsed * 2 + moderate + recent * 2


# The malformed strings below are synthetic inputs that exercise each parsing rule.


def test_strict_date(spark):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "0999-12-31",
        "2024-5-1",
        "2024",
        "2024-05-17 10:00",
    ]
    invalid += [
        "2024-05-17\n",
        "\t2024-05-17",
        "\N{ARABIC-INDIC DIGIT TWO}024-05-17",
        "",
        None,
    ]
    cases = dict.fromkeys(invalid) | {
        " 2024-02-29  ": date(2024, 2, 29),
        "1000-01-01": date(1000, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert (
        evaluate_expression(spark, "text string", cases, text.strict_date("text"))
        == cases
    )


def test_strict_int(spark):
    invalid = [
        "2147483648",
        "9" * 3000,
        "1.0",
        "1e2",
        "2 pcs",
        "+",
        "--1",
        "1\n",
        "1 2",
    ]
    cases = dict.fromkeys(invalid) | {
        "+2": 2,
        " 007 ": 7,
        "-2147483648": -(2**31),
        "0" * 99: 0,
    }
    assert (
        evaluate_expression(spark, "text string", cases, text.strict_int("text"))
        == cases
    )


def test_strict_amount(spark):
    invalid = [
        "99999999.995",
        "100000000",
        "9" * 3000,
        ".5",
        "5.",
        "1e3",
        "12,50",
        "NaN",
        "1.5\n",
    ]
    cases = dict.fromkeys(invalid) | {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "2.5": Decimal("2.50"),
        "+99999999.994": Decimal("99999999.99"),
        "-0.001": Decimal("0.00"),
    }
    assert (
        evaluate_expression(spark, "text string", cases, text.strict_amount("text"))
        == cases
    )


def test_only_spaces_count_as_blank(spark):
    cases = {
        None: False,
        "": False,
        "   ": False,
        "\t": True,
        "\N{NO-BREAK SPACE}": True,
    }
    assert (
        evaluate_expression(spark, "text string", cases, text.is_not_blank("text"))
        == cases
    )


def test_calendar_months_between_ignores_day_of_month(spark):
    cases = {
        (date(2024, 1, 1), date(2023, 12, 31)): 1,
        (date(2024, 1, 31), date(2024, 1, 1)): 0,
        (date(2024, 2, 1), date(2022, 2, 28)): 24,
    }
    assert (
        evaluate_expression(
            spark, "a date, b date", cases, dates.calendar_months_between("a", "b")
        )
        == cases
    )


def test_utc_date_ignores_the_session_time_zone(sharded):
    cases = {
        datetime(2024, 5, 1, tzinfo=UTC): date(2024, 5, 1),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): date(1969, 12, 31),
    }
    assert (
        evaluate_expression(sharded, "time timestamp", cases, dates.utc_date("time"))
        == cases
    )


def test_shift_month():
    assert dates.shift_month(date(2024, 4, 17), -23) == date(2022, 5, 1)
    assert dates.shift_month(date(2023, 12, 31), 1) == date(2024, 1, 1)


def test_min_count_for_share_has_no_rounding_error():
    assert 0.07 * 100 > 7
    assert numbers.min_count_for_share(0.07, 100) == 7
    assert numbers.min_count_for_share(0.07, 101) == 8
    assert numbers.min_count_for_share(0.07, 100, floor=10) == 10


def test_lift_threshold_is_exact_for_small_and_large_counts(spark):
    scale = 10**12
    cases = {(1, 2, 2, 4): True, (scale, 3 * scale, 3 * scale, 9 * scale): True}
    cases[scale, 3 * scale + 1, 3 * scale, 9 * scale] = False
    lift = numbers.lift_at_least("ab", "a", "b", "n", 1.0)
    assert (
        evaluate_expression(
            spark, "ab bigint, a bigint, b bigint, n bigint", cases, lift
        )
        == cases
    )


def test_sortable_ratio_orders_values_beyond_double_precision(spark):
    scale = 10**11
    ratios = [(scale - 2, scale - 1), (scale - 1, scale), (2 * scale - 2, 2 * scale)]
    lower, higher, equal = evaluate_expression(
        spark, "a bigint, b bigint", ratios, numbers.sortable_ratio("a", "b")
    ).values()
    assert (scale - 2) / (scale - 1) == (scale - 1) / scale
    assert lower < higher == equal
