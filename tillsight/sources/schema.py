"""Schemas for the six star schema tables, home deliveries and two inbound feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: column names, data types and maximum string lengths in code points.

    The first column is the key. It is never null, and has duplicates only if `unique_key` is false.
    """

    name: str
    columns: Mapping[str, str]
    text_limits: Mapping[str, int] = field(default_factory=dict)
    unique_key: bool = True

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{col} {dtype}" for col, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or directory under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, regardless of partition layout."""
        return (
            spark.read.schema(self.ddl)
            .parquet(self.path(data_dir))
            .selectExpr(*self.columns)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` and cast them to their declared types."""
        casts = [
            f"CAST({col} AS {dtype}) AS {col}" for col, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts)

    def schema_problems(self, spark: SparkSession, data_dir: str) -> list[str]:
        """Return an error for each declared column that is missing or stored as the wrong type."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        return [
            f"{self.name}.{col} should be {dtype} but is {actual_types.get(col, 'missing')}"
            for col, dtype in self.columns.items()
            if actual_types.get(col) != dtype
        ]

    def text_problem(self) -> Column:
        """Return '<column>_too_long' for a row's first column over its length limit, else null."""
        length_checks = [
            f"if(length({col}) > {max_length}, '{col}_too_long', NULL), "
            for col, max_length in self.text_limits.items()
        ]
        return F.expr(f"coalesce({''.join(length_checks)}string(NULL))")


CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "city": "string",
        "state": "string",
        "signup_date": "date",
    },
    {"customer_name": 100, "city": 50, "state": 50},
)

STORES = Table(
    "dim_store", {"store_id": "bigint", "store_city": "string"}, {"store_city": 50}
)

CATEGORIES = Table(
    "dim_category",
    {"category_id": "bigint", "category_name": "string"},
    {"category_name": 50},
)

PRODUCTS = Table(
    "dim_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category_id": "bigint",
        "price": "decimal(10,2)",
    },
    {"product_name": 100},
)

# One row per order line, so `order_id` is not unique.
SALES = Table(
    "fact_sales",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "order_date": "date",
        "quantity": "int",
        "total_amount": "decimal(10,2)",
    },
    unique_key=False,
)

RETURNS = Table(
    "order_returns",
    {
        "return_id": "bigint",
        "order_id": "bigint",
        "return_date": "date",
        "reason": "string",
    },
    {"reason": 100},
)

STAR_TABLES = (SALES, CUSTOMERS, PRODUCTS, STORES, CATEGORIES, RETURNS)

# Source tables for enriched sales lines.
SALES_TABLES = (SALES, CUSTOMERS, PRODUCTS, STORES)

# Home deliveries are a separate sales channel whose orders appear in no other table.
DELIVERIES = Table("delivery_sales", SALES.columns, unique_key=False)

# Both feeds have at-least-once delivery: rows with the same key are exact duplicates.
SALES_FEED = Table(
    "sales_feed",
    {
        "feed_id": "bigint",
        "sent_at": "timestamp",
        **SALES.columns,
        "order_date": "string",
        "quantity": "string",
        "total_amount": "string",
    },
    unique_key=False,
)

CUSTOMER_FEED = Table(
    "customer_feed",
    {"change_id": "bigint", "changed_at": "timestamp", **CUSTOMERS.columns},
    CUSTOMERS.text_limits,
    unique_key=False,
)
