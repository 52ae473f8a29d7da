"""Raw rows made fit for the reports: mistyped card codes and unusable deliveries."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmetrics.functions.cleaning import is_cancelled, parse_pickup_time
from mealmetrics.functions.measures import distance_km, is_whole_minutes
from mealmetrics.operators.dealing import dealt, tasks_for
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder


def _typed_alike(code: str) -> Column:
    """The same text for codes that differ in outer blanks and the case of a-z only."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def card_code_repair(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases with mistyped loyalty card codes put right.

    A code that no member has, but that is like exactly one member's code but
    for outer blanks and the case of a-z, becomes that one.  All others stay:
    members' own codes, unknown ones, and those like several members' codes.
    ``typed_id`` keeps the code as stored.  Repairing twice changes nothing more.

    Members are reduced to one row for each way of typing, so no purchase is doubled.
    Each code in use is looked up once and the mistyped ones are stored, so that Spark
    knows how few they are and leaves the purchases where they are: shuffled by code,
    those of the house account would meet in one task.
    """
    single = (
        members.where("customer_id is not null")
        .groupBy(_typed_alike("customer_id").alias("__alike"))
        .agg(F.min("customer_id").alias("__code"), F.max("customer_id").alias("__other"))
        .where("__code = __other")
        .select("__alike", "__code")
    )
    # a member's own code is like itself, so where only one code is alike it stays as it is
    typed = sales.select(F.col("customer_id").alias("__typed")).distinct()
    mistyped = write_table(
        typed.join(single, _typed_alike("__typed") == F.col("__alike")).where("__typed != __code").select("__typed", "__code"),
        fresh_folder(sales.sparkSession, "mistyped_codes"),
    )
    return sales.join(mistyped, F.col("customer_id") == F.col("__typed"), "left").select(
        F.coalesce("__code", "customer_id").alias("customer_id"),
        "order_date",
        "product_id",
        F.col("customer_id").alias("typed_id"),
    )


def _known(rows: DataFrame, key: str) -> DataFrame:
    known = f"__known_{key}"
    return dealt(rows.where(f"{key} is not null").select(F.col(key).alias(known)), tasks_for(rows), known).distinct()


def checked_deliveries(runner_orders: DataFrame, customer_orders: DataFrame, runners: DataFrame) -> DataFrame:
    """Every delivery row with the names of the checks that it fails, in alphabetical order.

    ``unknown_order`` and ``unknown_runner`` hold for ids that are null or in no row
    of ``customer_orders`` or ``runners``.  ``bad_pickup_time``, ``bad_distance`` and
    ``bad_duration`` hold for texts that are no such thing, on rows not cancelled.
    """
    delivered = ~is_cancelled()
    checks = {
        "bad_distance": delivered & distance_km("distance").isNull(),
        "bad_duration": delivered & ~is_whole_minutes("duration"),
        "bad_pickup_time": delivered & parse_pickup_time("pickup_time").isNull(),
        "unknown_order": F.col("__known_order_id").isNull(),
        "unknown_runner": F.col("__known_runner_id").isNull(),
    }
    return (
        runner_orders.join(_known(customer_orders, "order_id"), F.col("order_id") == F.col("__known_order_id"), "left")
        .join(_known(runners, "runner_id"), F.col("runner_id") == F.col("__known_runner_id"), "left")
        .select(*runner_orders.columns, F.array_compact(F.array(*[F.when(c, name) for name, c in checks.items()])).alias("problems"))
    )
