"""A single interface to the star schema, independent of where its tables are stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources import schema
from tillsight.sources.schema import Table


class Star:
    """The six star schema tables, loaded lazily so a job requires only the ones it reads."""

    def __init__(self, scan_table: Callable[[Table], DataFrame]):
        self.scan_table = scan_table

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a `Star` from tables stored as `<data_dir>/<name>.parquet`."""
        return cls(lambda table: table.read(spark, data_dir))

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Star:
        """Create a `Star` from a database in the Spark catalog."""
        return cls(
            lambda table: spark.table(quote_qualified_name(database, table.name))
        )

    @classmethod
    def from_frames(cls, **dfs: DataFrame) -> Star:
        """Create a `Star` from DataFrames keyed by table name, e.g. `fact_sales=...`."""
        return cls(lambda table: dfs[table.name])

    def with_sales(self, sales: DataFrame) -> Star:
        """Return a copy with the sales fact table replaced by `sales`."""
        return Star(
            lambda table: sales if table is schema.SALES else self.scan_table(table)
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.scan_table(schema.SALES)

    @cached_property
    def customers(self) -> DataFrame:
        return self.scan_table(schema.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.scan_table(schema.PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.scan_table(schema.STORES)

    @cached_property
    def categories(self) -> DataFrame:
        return self.scan_table(schema.CATEGORIES)

    @cached_property
    def returns(self) -> DataFrame:
        return self.scan_table(schema.RETURNS)


def validate_input_schemas(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> None:
    """Raise a `ValueError` listing all missing columns and type mismatches, if there are any."""
    errors = [
        error for table in tables for error in table.schema_problems(spark, data_dir)
    ]
    if errors:
        raise ValueError("; ".join(errors))


def quote_qualified_name(*parts: str) -> str:
    """Return a backtick-quoted qualified identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
