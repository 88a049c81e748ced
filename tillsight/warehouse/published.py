"""Publish the customer profile views and the RFM table function for SQL users.

They are written in SQL because the catalog stores their definitions as text. All aggregate sales
to one row per customer before the join, so high-volume customers do not skew it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.dates import date_sql
from tillsight.functions.labels import threshold_segment_sql
from tillsight.sources.schema import CUSTOMERS, SALES
from tillsight.sources.star import Star
from tillsight.warehouse.catalog import LIVE_VIEW, PROFILE_VIEW, Warehouse

RFM_FUNCTION = "rfm_report"

# Matches the query plan of `purchase_totals`, so Spark reuses that result while it is cached.
_PURCHASES_SQL = """
    SELECT customer_id,
           max(order_date) AS last_purchase,
           count(DISTINCT order_id) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS monetary
    FROM {sales}
    GROUP BY customer_id"""

_PROFILE_SQL = """
    SELECT customer_id, customer_name, city, state, signup_date,
           coalesce(frequency, 0) AS total_orders,
           monetary AS total_spent,
           last_purchase AS last_purchase_date,
           datediff({as_of}, last_purchase) AS days_since_purchase,
           CAST(monetary / frequency AS DECIMAL(20,2)) AS avg_order_value
    FROM {customers} LEFT JOIN ({purchases}) USING (customer_id)"""

_RFM_REPORT_SQL = """(run_date DATE)
    RETURNS TABLE (customer_name STRING, city STRING, recency INT, frequency BIGINT,
                   monetary DECIMAL(20,2), segment STRING)
    RETURN SELECT customer_name, city, recency, frequency, monetary, {segment} AS segment
    FROM (SELECT *, datediff(run_date, last_purchase) AS recency FROM ({purchases}))
    JOIN {customers} USING (customer_id)
    ORDER BY monetary DESC NULLS LAST, customer_id"""


class ReportPublisher:
    """Publishes reports on the sales and customer tables as temporary or persistent SQL objects."""

    def __init__(
        self,
        spark: SparkSession,
        sales: str,
        customers: str,
        warehouse: Warehouse | None = None,
    ):
        self._spark = spark
        self._warehouse = warehouse
        self._inputs = {
            "customers": customers,
            "purchases": _PURCHASES_SQL.format(sales=sales),
        }

    @classmethod
    def in_session(cls, star: Star) -> ReportPublisher:
        """Return a publisher that creates temporary objects over the DataFrames in `star`."""
        star.sales.createOrReplaceTempView("tillsight_sales")
        star.customers.createOrReplaceTempView("tillsight_customers")
        return cls(star.sales.sparkSession, "tillsight_sales", "tillsight_customers")

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> ReportPublisher:
        """Return a publisher that reads from and persists objects in the warehouse database."""
        table_names = warehouse.name_of(SALES.name), warehouse.name_of(CUSTOMERS.name)
        return cls(warehouse.spark, *table_names, warehouse)

    def profile_view(self, as_of: date | None) -> DataFrame:
        """Create or replace the customer profile view and return it as a DataFrame.

        If `as_of` is None, the view uses the current date at query time.
        """
        query = _PROFILE_SQL.format(as_of=date_sql(as_of), **self._inputs)
        return self._spark.table(self._replace("VIEW", PROFILE_VIEW, f"AS {query}"))

    def live_profile_view(self) -> str:
        """Create or replace the live profile view and return its name.

        The view uses the current date at query time and exposes it as `read_on`.
        """
        profile_sql = _PROFILE_SQL.format(as_of=date_sql(None), **self._inputs)
        query = f"SELECT *, {date_sql(None)} AS read_on FROM ({profile_sql})"
        return self._replace("VIEW", LIVE_VIEW, f"AS {query}")

    def rfm_report(self, as_of: date | None) -> DataFrame:
        """Create or replace the `rfm_report(<run date>)` table function and call it."""
        definition = _RFM_REPORT_SQL.format(
            segment=threshold_segment_sql(), **self._inputs
        )
        self._replace("FUNCTION", RFM_FUNCTION, definition)
        session = self._warehouse.session() if self._warehouse else self._spark
        return session.sql(f"SELECT * FROM {RFM_FUNCTION}({date_sql(as_of)})")

    def _replace(self, object_type: str, name: str, definition: str) -> str:
        if self._warehouse:
            name = self._warehouse.name_of(name)
        else:
            object_type = f"TEMPORARY {object_type}"
        self._spark.sql(f"CREATE OR REPLACE {object_type} {name} {definition}")
        return name
