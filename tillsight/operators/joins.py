"""Skew-aware joins between large DataFrames and lookup tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import get_shuffle_partitions
from tillsight.storage import materialize, get_scratch_dir

# Fraction of rows sampled to detect hot keys. Sampling affects only load balance, never results.
_SAMPLE_FRACTION = 0.01

# Hot keys are salted so that each bucket is at most a quarter of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4

# Hot keys are cached per DataFrame so that all lookups on a star schema's sales share one scan.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, DataFrame]] = (
    WeakKeyDictionary()
)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return `rows.join(table, on, how)`, handling skewed join keys in `rows`.

    A table within the session's broadcast threshold is broadcast. A larger one uses a shuffle join,
    with each hot key salted across a number of buckets proportional to its frequency.

    Hot keys are detected on `skewed_like` if given: any batch DataFrame with roughly the same key
    distribution. Pass it when `rows` is a stream or is expensive to compute.

    `tasks` sets the number of partitions for a shuffle join, which is otherwise left to Spark.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)

    hot_keys = F.broadcast(
        _find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    )
    # Salt on non-key columns to spread a key's rows, and on the input partition ID to spread exact
    # duplicates. Both are stable across task retries.
    hashable_cols = [
        name for name, dtype in rows.dtypes if not re.search(r"map<|\bvariant\b", dtype)
    ]
    salt_cols = [column for column in hashable_cols if column not in keys][:2]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *salt_cols), F.coalesce("_pieces", F.lit(1))
    )
    salted = join_null_safe(rows, hot_keys, keys, "left").withColumn(
        "_piece", salt.cast("int")
    )
    replicated = join_null_safe(table, hot_keys, keys, "left").withColumn(
        "_piece", F.expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    )
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *keys, "_piece") for side in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece", "_pieces")


def with_constants(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row summary to every row, as literals for constant folding."""
    (summary_json,) = summary.selectExpr("to_json(struct(*))").first()
    constants = F.from_json(F.lit(summary_json), summary.schema).alias("_constants")
    return rows.select("*", constants).selectExpr(
        "* EXCEPT (_constants)", "_constants.*"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided join using null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for the table, which is the total file size for a plain scan."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys with the number of salt buckets (`_pieces`) each needs.

    Key fractions sum to 1, so the result has at most `_SALT_BUCKETS_PER_PARTITION` rows per shuffle
    partition, regardless of input size.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    cache = _hot_key_cache.setdefault(rows, {})
    cache_key = (*keys, num_partitions, get_scratch_dir(rows.sparkSession))
    if cache_key not in cache:
        counts = (
            rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
        )
        fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
        num_buckets = (
            F.ceil(fraction * (num_partitions * _SALT_BUCKETS_PER_PARTITION))
            .cast("int")
            .alias("_pieces")
        )
        cache[cache_key] = materialize(
            counts.select(*keys, num_buckets).filter("_pieces > 1")
        )
    return cache[cache_key]
