"""Manage the star schema as typed tables in a Spark catalog database."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.quality.audits import key_violations
from tillsight.sources.schema import STAR_TABLES, Table
from tillsight.sources.star import Star, quote_qualified_name
from tillsight.storage import (
    run_concurrently,
    ensure_dir,
    materialize_with_metrics,
    resolve_output_dir,
    save,
)

PROFILE_VIEW = "customer_profile"
LIVE_VIEW = "live_customer_profile"


@dataclass(frozen=True)
class Warehouse:
    """A catalog database and its storage location."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Warehouse:
        """Create the database if it is missing. An existing one keeps its location by default."""
        quoted_name = quote_qualified_name(database)
        if location is None and spark.catalog.databaseExists(quoted_name):
            location = unquote(spark.catalog.getDatabase(quoted_name).locationUri)
        location = resolve_output_dir(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION {_quote_sql_literal(location)}"
        )
        return cls(spark, database, location)

    def name_of(self, object_name: str) -> str:
        """Return the qualified SQL name of a table, view or function in this database."""
        return quote_qualified_name(self.database, object_name)

    def session(self) -> SparkSession:
        """Return a new session with the same config and this database set as current.

        Spark resolves a persistent table function only in the current database, and only if no
        temporary function shadows it.
        """
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.sql(f"USE {quote_qualified_name(self.database)}")
        return session

    def star(self) -> Star:
        """Return this database's tables as a `Star`."""
        return Star.from_database(self.spark, self.database)

    def rebuild(self, source: Star) -> DataFrame:
        """Recreate and load the six tables, returning one row of counts per table.

        Rows that violate a key or length constraint are written to `<location>/rejected`. The
        table counts are evaluated lazily, when the result is read.
        """
        self.create_star_schema()
        load_tasks = [
            partial(self._reload, table, source.scan_table(table))
            for table in STAR_TABLES
        ]
        return reduce(DataFrame.union, run_concurrently(self.spark, load_tasks))

    def create_star_schema(self) -> None:
        """Drop the profile views and replace the six tables with empty ones."""
        for view in (PROFILE_VIEW, LIVE_VIEW):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name_of(view)}")
        for table in STAR_TABLES:
            varchar_types = {
                column: f"varchar({limit})"
                for column, limit in table.text_limits.items()
            }
            self.declare(
                table.name,
                ", ".join(map(" ".join, {**table.columns, **varchar_types}.items())),
            )
            existing_df = self.spark.table(self.name_of(table.name))
            if existing_df.inputFiles():
                empty_df = self.spark.createDataFrame([], table.ddl).limit(0)
                empty_df.write.insertInto(self.name_of(table.name), overwrite=True)

    def declare(self, name: str, columns_ddl: str) -> None:
        """Register an external table at `<location>/<name>`, keeping any existing data.

        The location is explicit, so this also works with a catalog that does not persist table
        metadata between sessions.
        """
        qualified_name = self.name_of(name)
        path = f"{self.location}/{name}"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        ensure_dir(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet LOCATION {_quote_sql_literal(path)}"
        )

    def load_table(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by position and casting them to the table schema."""
        table.conform(df.toDF(*table.columns)).write.insertInto(
            self.name_of(table.name)
        )

    def _reload(self, table: Table, df: DataFrame) -> DataFrame:
        checked_df = with_rejection_reason(df, table)
        self.load_table(table, checked_df.filter("rejection IS NULL").drop("rejection"))
        rejected_df = save(
            checked_df.filter("rejection IS NOT NULL"),
            f"{self.location}/rejected/{table.name}",
        )
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column in table.columns
        )
        counts_df = self.spark.table(self.name_of(table.name)).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {table.key}) AS distinct_keys",
            f"{null_count_sql} AS null_cells",
        )
        return counts_df.withColumn(
            "rejected_rows", rejected_df.selectExpr("count(*)").scalar()
        )


def with_rejection_reason(df: DataFrame, table: Table) -> DataFrame:
    """Add a `rejection` column naming the violated constraint, or null for valid rows.

    All rows with a duplicate key are rejected, since there is no way to tell which is correct.
    """
    reason = F.when(F.col(table.key).isNull(), "null_key").otherwise(
        table.text_problem()
    )
    if table.unique_key:
        violations_df, violation_count = materialize_with_metrics(
            key_violations(df, [table.key]), "count(*)"
        )
        if violation_count:
            df = lookup(df, violations_df, table.key, "left")
            reason = F.coalesce("problem", reason)
    return df.select(*table.columns, reason.alias("rejection"))


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
