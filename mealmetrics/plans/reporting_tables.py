"""Jobs that store checked and repaired tables for the reports and publish them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealmetrics.plans import delivery, delivery_reports, loyalty
from mealmetrics.plans.repairs import card_code_repair, checked_deliveries
from mealmetrics.sources.releases import current_run, new_run, publish
from mealmetrics.sources.schemas import RUNNER_ORDERS
from mealmetrics.sources.storage import write_table

CHECKED = "deliveries"


def _write_checked(run: str, runner_orders: DataFrame, customer_orders: DataFrame, runners: DataFrame) -> DataFrame:
    """Check every delivery once and write each row to one of two tables, side by side in one write.

    ``accepted=true`` holds the sound rows, ``accepted=false`` the others.
    """
    checked = checked_deliveries(runner_orders, customer_orders, runners)
    return write_table(checked.withColumn("accepted", F.size("problems") == 0), f"{run}/{CHECKED}", ["accepted"])


def delivery_quarantine(
    spark: SparkSession, runner_orders: DataFrame, customer_orders: DataFrame, runners: DataFrame, home: str
) -> DataFrame:
    """Replace the tables of accepted and quarantined deliveries under ``home``; returns the rows of both.

    Both change together, once they are complete.
    """
    run = new_run(home)
    stored = _write_checked(run, runner_orders, customer_orders, runners)
    publish(spark, home, run)
    return stored.drop("accepted")


def _published(spark: SparkSession, home: str) -> str:
    run = current_run(spark, home)
    if run is None:
        raise FileNotFoundError(f"no run is complete under {home}")
    return run


def _checked(spark: SparkSession, home: str) -> DataFrame:
    extra = [T.StructField("problems", T.ArrayType(T.StringType())), T.StructField("accepted", T.BooleanType())]
    return spark.read.schema(T.StructType([*RUNNER_ORDERS.fields, *extra])).parquet(f"{_published(spark, home)}/{CHECKED}")


def accepted_deliveries(spark: SparkSession, home: str) -> DataFrame:
    """The sound delivery rows of the published run, with the columns of ``runner_orders``."""
    return _checked(spark, home).where("accepted").select(*RUNNER_ORDERS.names)


def quarantined_deliveries(spark: SparkSession, home: str) -> DataFrame:
    """The other delivery rows of the published run, with their ``problems``."""
    return _checked(spark, home).where("not accepted").drop("accepted")


def reporting_tables_build(
    spark: SparkSession,
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runners: DataFrame,
    pizza_names: DataFrame,
    home: str,
) -> DataFrame:
    """Store the five tables that the reports read, under ``home``, and publish them together.

    These are the purchases with repaired card codes, the membership ledger made from
    them, the accepted and the quarantined deliveries, and the order facts
    made from the accepted ones.  Returns how many rows each holds.
    """
    run = new_run(home)
    repaired = write_table(card_code_repair(sales, members), f"{run}/repaired_purchases")
    ledger = write_table(loyalty.membership_ledger(repaired, menu, members), f"{run}/membership_ledger")
    checked = _write_checked(run, runner_orders, customer_orders, runners)
    accepted = delivery.clean_deliveries(checked.where("accepted").select(*runner_orders.columns))
    facts = delivery_reports.order_fact(delivery.clean_order_items(customer_orders), accepted, pizza_names)
    tables = {
        "repaired_purchases": repaired,
        "membership_ledger": ledger,
        "accepted_deliveries": checked.where("accepted"),
        "quarantined_deliveries": checked.where("not accepted"),
        "order_fact": write_table(facts, f"{run}/order_fact"),
    }
    counts = [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written")) for name, rows in tables.items()]
    publish(spark, home, run)
    return reduce(DataFrame.unionAll, counts)
