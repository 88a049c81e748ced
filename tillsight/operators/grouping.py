"""Grouping by high-cardinality keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData


def repartition_and_group(
    df: DataFrame, num_partitions: int, *keys: str
) -> GroupedData:
    """Repartition by `keys` into `num_partitions` partitions, then group by the same keys.

    A plain `groupBy` builds a hash table of all keys in an input split, then another of all keys in
    a coalesced shuffle partition. Repartitioning first limits each task to its share of the keys.
    """
    return df.repartition(num_partitions, *keys).groupBy(*keys)
