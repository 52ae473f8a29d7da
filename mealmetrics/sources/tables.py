"""Scans of the raw tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealmetrics.sources.schemas import ALL_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference).

    The scan is lazy: Catalyst prunes it to the columns a query uses and
    pushes the query's filters into the Parquet reader.
    """
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
