"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.definitions import load_sql_definition
from tillsight.sources.schema import (
    CUSTOMER_FEED,
    DELIVERIES,
    SALES_FEED,
    STAR_TABLES,
    Table,
)

TABLES = {
    table.name: table for table in (*STAR_TABLES, DELIVERIES, SALES_FEED, CUSTOMER_FEED)
}

# Maps each Spark SQL type to its Arrow type and a converter for test literals.
_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), lambda day: date.fromisoformat(str(day))),
    "timestamp": (
        pa.timestamp("us", "UTC"),
        lambda ts: datetime.fromisoformat(str(ts)),
    ),
    "decimal(10,2)": (pa.decimal128(10, 2), lambda amount: Decimal(str(amount))),
}


def data_folder(scale: str) -> str:
    """Return the path of the generated dataset for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def add_rows(folder: Path | str, table: Table, rows: Sequence[Sequence]) -> None:
    """Append a Parquet file to an input table, converting literals to the declared column types."""
    columns = {}
    for index, (name, dtype) in enumerate(table.columns.items()):
        arrow_type, convert = _TYPES[dtype]
        values = [None if row[index] is None else convert(row[index]) for row in rows]
        columns[name] = pa.array(values, arrow_type)
    table_dir = Path(table.path(str(folder)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name, table in TABLES.items():
        add_rows(folder, table, tables.get(name, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_simple_dataset(
    folder: Path, lines: Iterable[tuple], **tables: Sequence[Sequence]
) -> str:
    """Write a clean dataset from (order ID, customer ID, product name, date, amount) tuples."""
    lines = list(lines)
    product_ids = {
        name: index for index, name in enumerate(sorted({line[2] for line in lines}))
    }
    customer_ids = sorted({line[1] for line in lines})
    default_tables = {
        "fact_sales": [
            (order_id, customer_id, product_ids[name], 1, order_date, 1, amount)
            for order_id, customer_id, name, order_date, amount in lines
        ],
        "dim_customers": [
            (key, f"C{key}", "Port", "North", None) for key in customer_ids
        ],
        "dim_products": [(key, name, 1, 1) for name, key in product_ids.items()],
        "dim_store": [(1, "Port")],
        "dim_category": [(1, "All")],
    }
    return write_tables(folder, {**default_tables, **tables})


def values(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def read_csv_export(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows of a CSV export as a non-Spark consumer would."""
    header, rows = [], []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        rows += part_rows
    return header, rows


def reference_components(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    components: dict[object, set] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB over an input folder's tables."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        if path.stem in sql:
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    return connection.execute(sql)


def run_sql_definition(folder: str, name: str) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows as dicts."""
    result = run_duckdb_query(folder, load_sql_definition(name))
    columns = [column for column, *_ in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_definition(result: DataFrame, folder: str, name: str) -> None:
    """Assert that the result has the same columns, types and rows as its SQL definition."""
    expected = run_duckdb_query(folder, load_sql_definition(name))
    assert result.dtypes == [
        (column, _spark_type(dtype)) for column, dtype, *_ in expected.description
    ]
    # Spark collects timestamps as naive datetimes in local time.
    rows = [
        [
            v.astimezone().replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row
        ]
        for row in expected.fetchall()
    ]
    assert_same_rows(result.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [(0,) if value is None else (1, value) for value in row]


def _spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower()
    if name.endswith("[]"):
        return f"array<{_spark_type(name[:-2])}>"
    type_map = {
        "varchar": "string",
        "integer": "int",
        "timestamp with time zone": "timestamp",
    }
    return type_map.get(name, name)
