"""Bounded, deterministic sampling of training texts without shuffling the corpus.

The sampling key, `draw`, is a hash of the text. Duplicate texts therefore count once, and the
sample does not depend on ids or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.operators.ordering import top_per_group
from tillsight.storage import materialize


def draw() -> Column:
    """Return the sampling key `draw`, a hash of `text`."""
    return F.xxhash64("text").alias("draw")


def sample_per_label(hashes: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return the `limit` smallest distinct `draw` hashes for each label.

    Hashes are uniformly distributed, so a label's cardinality gives an estimate of each hash's
    rank. Filtering on it shuffles only about twice `limit` rows, however frequent the label is.
    """
    hashes = materialize(hashes)
    sizes = materialize(
        hashes.groupBy(label_col).agg(F.approx_count_distinct("draw").alias("size"))
    )
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("size")
    candidates = (
        lookup(hashes, sizes, label_col)
        .filter(approx_rank <= 2 * limit + 32)
        .distinct()
    )
    return top_per_group(candidates, [label_col], ["draw"], limit).select(
        label_col, "draw"
    )


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` from the documents onto the sample, using `draw` as the join key."""
    sample = materialize(sample)
    texts = lookup(
        docs.select(draw(), "text"), sample.select("draw"), "draw", "left_semi"
    )
    return sample.join(texts.dropDuplicates(["draw"]), "draw")
