"""Stateful operators whose cost per micro-batch scales with batch size, not total history."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. `keys` must identify the whole row.

    `dropDuplicates` shuffles all duplicates of a key to one task, and a stream can't pre-aggregate
    them. To limit skew, rows are first deduplicated within each Arrow batch, which sends only the
    key columns from the JVM to Python.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def is_first_in_batch(values: pa.Array) -> pa.Array:
        idx = pa.arange(0, len(values))
        table = pa.Table.from_struct_array(values)
        groups = table.append_column("_place", idx).group_by(
            table.column_names, use_threads=False
        )
        return pc.is_in(idx, groups.aggregate([("_place", "min")])["_place_min"])

    is_first = F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return stream.filter(is_first(F.struct(*keys or stream.columns))).dropDuplicates(
        keys
    )


def accumulate_sets(stream: DataFrame, key: str, value_col: str) -> DataFrame:
    """Accumulate distinct values per key, emitting a row whenever a key gains new values.

    `added` holds the values first seen in this micro-batch, and `known` those seen earlier.
    Cardinality per key must be bounded, e.g. by calendar dates or the product catalogue.
    """
    # In a stream, `current_timestamp` is the micro-batch timestamp and is stable across replays.
    members = (
        deduplicate_stream(stream.select(key, value_col))
        .withColumn("since", F.current_timestamp())
        .groupBy(key)
        .agg(F.expr(f"collect_list(struct({value_col} AS value, since)) AS members"))
    )
    return members.withColumn("now", F.current_timestamp()).selectExpr(
        key,
        "filter(members, member -> member.since != now).value AS known",
        "filter(members, member -> member.since = now).value AS added",
    )
