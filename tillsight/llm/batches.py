"""Running NumPy code over texts inside Spark tasks, a bounded slice at a time."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Value = TypeVar("Value")

# Takes a slice's texts and its other inputs, and returns one sequence per output column.
Kernel = Callable[..., Sequence[Any]]


def apply_text_kernel(
    kernel: Kernel, schema: str, *inputs: Column | str, **limits: int
) -> Column:
    """A struct of what `kernel` computes from each row's `text` and further `inputs`.

    The kernel gets the texts as UTF-8 bytes, null as empty, and the other inputs as Arrow arrays.
    `limits` are those of `text_slices`.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arguments in slice_text_batch(batch if inputs else [batch], **limits):
                yield to_record_batch(kernel(*arguments), layout).to_struct_array()

    run.__name__ = kernel.__name__
    return F.arrow_udf(run, fields)(_text_column(), *inputs)


def flat_map_texts(
    docs: DataFrame, kernel: Kernel, schema: str, *inputs: Column | str
) -> DataFrame:
    """Like `per_text`, for a kernel that returns any number of rows."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arguments in slice_text_batch(batch.columns):
                yield to_record_batch(kernel(*arguments), layout)

    run.__name__ = kernel.__name__
    return docs.select(_text_column(), *inputs).mapInArrow(run, schema)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing any of the same name."""
    names = rows.select(struct).schema[0].dataType.names
    # Behind a generator, the struct is computed once even if a later filter uses it.
    return rows.select(*columns_except(rows, names), F.inline(F.array(struct)))


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns that have none of `names`, whatever characters their own names hold."""
    taken = {name.lower() for name in names}
    quoted = [
        name.replace("`", "``") for name in rows.columns if name.lower() not in taken
    ]
    return [F.col(f"`{name}`") for name in quoted]


def temp_column_name(rows: DataFrame) -> str:
    """A name for a working column that none of the frame's columns has."""
    return "spare" + "_" * max(map(len, rows.columns))


def broadcast(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object together with its code. Each Python worker unpacks it once."""
    return spark.sparkContext.broadcast(_PickleWrapper(cloudpickle.dumps(value)))


def slice_text_batch(
    columns: Sequence[pa.Array], max_rows: int = 2048, max_bytes: int = 1 << 20
) -> Iterator[list]:
    """Cut a batch into slices by the size of its first column, which becomes a list of bytes.

    A slice ends at whichever limit comes first. A longer text is a slice of its own, never cut.
    """
    texts, *others = columns
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        fitting = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(fitting), start + 1), start + max_rows)
        raw = texts[start:stop].cast(pa.large_binary()).fill_null(b"")
        yield [raw.to_pylist(), *[column[start:stop] for column in others]]
        start = stop
    # Workers outlive their tasks, and would otherwise keep the most memory that they ever used.
    pa.default_memory_pool().release_unused()


def to_record_batch(columns: Sequence[Any], layout: pa.Schema) -> pa.RecordBatch:
    """A batch from lists, NumPy arrays or Arrow arrays, converted to the layout's types."""
    typed = [
        pa.array(column, field.type)
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed, schema=layout)


def to_list_array(sizes: Sequence[int], values: Any) -> pa.ListArray:
    """Consecutive lists of the given sizes over `values`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _text_column() -> Column:
    return F.col("text").cast("string")


class _PickleWrapper:
    """Unpickles as the object inside. Broadcasts use plain pickle, which ships no code."""

    def __init__(self, pickled: bytes) -> None:
        self.pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
