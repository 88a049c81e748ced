"""Business rules that map metrics and scores to named bands and segments.

Rules are evaluated in order and the first match wins. A comparison on a null metric never matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days since the last purchase: recent up to and including RECENT_DAYS, lapsed above LAPSED_DAYS.
RECENT_DAYS = 30
LAPSED_DAYS = 90

# Minimum total spend for the high-value and mid-value bands.
HIGH_SPEND = 60_000
MID_SPEND = 10_000

# Minimum order count for a repeat buyer.
REPEAT_ORDERS = 2

# Recency and spend band labels, mapped to their SQL conditions.
RECENCY_BANDS = {
    "Recent buyer": "recency <= {recent}",
    "Moderate": "recency <= {lapsed}",
    "Lapsed": "true",
}
SPEND_BANDS = {
    "High value": "monetary >= {high}",
    "Mid value": "monetary >= {mid}",
    "Low value": "true",
}

# Segments based on fixed thresholds. A repeat buyer is never labelled a churn risk.
THRESHOLD_SEGMENTS = {
    "Champion": "recency <= {recent} AND frequency >= {repeat}",
    "Loyal Customer": "frequency >= {repeat}",
    "Recent Customer": "recency <= {recent}",
    "Churn Risk": "recency > {lapsed}",
    "Average": "true",
}

# Segments based on recency and frequency scores. The monetary score is not used.
CHAMPIONS = "Champions"
SCORE_SEGMENTS = {
    CHAMPIONS: "r >= 4 AND f >= 4",
    "Loyal Customers": "r >= 3 AND f >= 3",
    "New Customers": "r >= 4",
    "At Risk": "r <= 2 AND f >= 3",
    "Churn Risk": "r <= 2",
    "Average": "true",
}


def recency_label(
    recent_days: int = RECENT_DAYS, lapsed_days: int = LAPSED_DAYS
) -> Column:
    """Return the band label for the `recency` column."""
    return F.expr(_case_when_sql(RECENCY_BANDS, recent=recent_days, lapsed=lapsed_days))


def monetary_label(high_spend: int = HIGH_SPEND, mid_spend: int = MID_SPEND) -> Column:
    """Return the band label for the `monetary` column."""
    return F.expr(_case_when_sql(SPEND_BANDS, high=high_spend, mid=mid_spend))


def threshold_segment(
    recent: int = RECENT_DAYS, lapsed: int = LAPSED_DAYS, repeat: int = REPEAT_ORDERS
) -> Column:
    """Return the segment label based on the `recency` and `frequency` columns."""
    return F.expr(threshold_segment_sql(recent, lapsed, repeat))


def threshold_segment_sql(
    recent: int = RECENT_DAYS, lapsed: int = LAPSED_DAYS, repeat: int = REPEAT_ORDERS
) -> str:
    """Return `threshold_segment` as a SQL string, for reports stored in the catalog."""
    return _case_when_sql(
        THRESHOLD_SEGMENTS, recent=recent, lapsed=lapsed, repeat=repeat
    )


def score_segment() -> Column:
    """Return the segment label based on the `r` and `f` score columns."""
    return F.expr(_case_when_sql(SCORE_SEGMENTS))


def _case_when_sql(rules: Mapping[str, str], **thresholds: int) -> str:
    cases = [
        f"WHEN {cond.format(**thresholds)} THEN '{label}'"
        for label, cond in rules.items()
    ]
    return f"CASE {' '.join(cases)} END"
