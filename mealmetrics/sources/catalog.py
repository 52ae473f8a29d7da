"""Catalog tables: namespaces, typed tables, positional loads and staged snapshots.

These are the table-management steps a load job is made of: create a
namespace, declare a table with a fixed schema, append rows by position
with explicit type conversion, drop a table so a load can be repeated, stage
a query result as a session-scoped snapshot, and scan a table back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealmetrics.sources.storage import write_table


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None, use: bool = False) -> None:
    """Create a database if absent (optionally at ``location``) and optionally make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")
    if use:
        spark.catalog.setCurrentDatabase(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Declare a Parquet table with a fixed schema; every column nullable.

    With ``location`` the table is declared over that folder, whose files stay
    when the table is dropped; else it is new and empty.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table or a temporary view if present, so a load can be repeated."""
    if "." not in name and spark.catalog.dropTempView(name):
        return
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def strict_cast(col: Column, dtype: T.DataType, label: str) -> Column:
    """Convert ``col`` to ``dtype``, failing the job on a value that does not convert.

    The failure is raised by the executor evaluating the row, whatever the
    session's ANSI setting, so a bad value can never load as NULL.
    """
    converted = col.try_cast(dtype)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"value does not convert to {dtype.simpleString()} in {label}: "), col.cast("string"))),
    ).otherwise(converted)


def append_rows(df: DataFrame, name: str, replace: bool = False) -> None:
    """Add ``df`` to table ``name`` by position, converting each column to the table's type.

    With ``replace`` the rows take the place of all that the table held.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(target.fields)} columns, input has {len(df.columns)}")
    typed = df.select(
        *[
            strict_cast(F.col(f"`{src}`"), field.dataType, f"{name}.{field.name}").alias(field.name)
            for src, field in zip(df.columns, target.fields)
        ]
    )
    typed.write.insertInto(name, overwrite=replace)


def stage_temp_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Materialise ``df`` under ``folder`` and expose the snapshot as temp view ``name``.

    Later changes to the sources do not alter the staged rows.
    """
    staged = write_table(df, folder)
    staged.createOrReplaceTempView(name)
    return staged


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table or view."""
    return spark.table(name)
