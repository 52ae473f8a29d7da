"""Repeatable loads of the raw tables into typed catalog tables.

Each table is dropped if present, declared with its fixed schema at a folder of
its own and filled by position with strict type conversion, in place of what
the folder held.  So a rerun, also after a stop midway or in a new session,
leaves exactly one copy of every row, and a value that does not fit its column
fails the load instead of turning into NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mealmetrics.sources.catalog import append_rows, create_namespace, create_table, drop_table
from mealmetrics.sources.schemas import DELIVERY_TABLES, DINER_TABLES

LOAD_RESULT_SCHEMA = "table_name string, rows_loaded bigint"


def load_tables(
    spark: SparkSession,
    namespace: str,
    tables: Mapping[str, DataFrame],
    schemas: Mapping[str, T.StructType],
    location: str | None = None,
) -> DataFrame:
    """Load each input into ``namespace.<name>``; returns (table_name, rows_loaded)."""
    create_namespace(spark, namespace, location)
    loaded = []
    for name, df in tables.items():
        qualified = f"{namespace}.{name}"
        drop_table(spark, qualified)
        create_table(spark, qualified, schemas[name], f"{location}/{name}" if location else None)
        append_rows(df, qualified, replace=True)
        loaded.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(loaded, LOAD_RESULT_SCHEMA)


def diner_load(
    spark: SparkSession,
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    namespace: str = "diner",
    location: str | None = None,
) -> DataFrame:
    """Load purchases, menu and memberships into ``namespace``."""
    inputs = {"diner_sales": sales, "menu": menu, "members": members}
    return load_tables(spark, namespace, inputs, DINER_TABLES, location)


def delivery_load(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    namespace: str = "delivery",
    location: str | None = None,
) -> DataFrame:
    """Load the six delivery tables into ``namespace``, placeholders kept as text."""
    inputs = {name: tables[name] for name in DELIVERY_TABLES}
    return load_tables(spark, namespace, inputs, DELIVERY_TABLES, location)


DINER_LOAD_SQL = """
SELECT 'diner_sales' AS table_name, COUNT(*) AS rows_loaded FROM diner_sales
UNION ALL SELECT 'menu', COUNT(*) FROM menu
UNION ALL SELECT 'members', COUNT(*) FROM members
"""

DELIVERY_LOAD_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_loaded FROM {name}" for name in DELIVERY_TABLES
)
