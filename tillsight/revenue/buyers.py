"""Compact HyperLogLog sketches of buyers that, unlike distinct counts, can be merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import money_sum

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.2%.
_SKETCH_BITS = 13


def buyer_summaries(
    df: DataFrame, by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Compute each group's exact `revenue` and a HyperLogLog sketch of its `buyers`."""
    return df.groupBy(*by).agg(
        money_sum(amount_col).alias("revenue"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
    )


def roll_up(summaries: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Merge summaries for every subset of the dimensions. Null marks a rolled-up dimension."""
    return summaries.cube(*dimensions).agg(
        money_sum("revenue").alias("revenue"), F.hll_union_agg("buyers").alias("buyers")
    )


def estimate_buyers(summaries: DataFrame) -> DataFrame:
    """Replace each sketch with its approximate distinct count, `buyers_estimate`."""
    return summaries.withColumn(
        "buyers_estimate", F.hll_sketch_estimate("buyers")
    ).drop("buyers")
