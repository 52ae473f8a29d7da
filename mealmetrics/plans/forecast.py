"""Demand for pizzas in the coming weeks, by the hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORECAST_DAYS = 28
#: How demand may be averaged: over so many latest weeks, and for each weekday by itself or for all together.
PROFILES = ((10_000, False), (52, False), (13, False), (10_000, True), (52, True), (26, True))
#: Periods of ``FORECAST_DAYS`` days, the latest ones, on which the profiles are tried.
TRIALS = 4
#: Days that must lie before a trial.
LEAST_HISTORY = 91


def hourly_demand(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered in each hour from the first to the last day with an order, empty hours included.

    Columns: day, hour, demand, and the first_day and last_day of all.  There are only as many rows as hours, at any size of the orders.
    """
    counted = (
        customer_orders.where("order_time is not null")
        .groupBy(F.to_date("order_time").alias("day"), F.hour("order_time").alias("hour"))
        .agg(F.count("pizza_id").alias("demand"))
    )
    span = counted.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).where("last_day is not null")
    hours = span.select(
        "*", F.explode(F.sequence("first_day", "last_day")).alias("day")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.join(counted, ["day", "hour"], "left").fillna(0, ["demand"])


def _weekday(by_weekday: Column) -> Column:
    return F.when(by_weekday, F.weekday("day")).otherwise(-1).alias("weekday")


def pizza_demand_forecast(customer_orders: DataFrame) -> DataFrame:
    """Expected pizzas in each hour of the 28 days after the latest order.

    Several averages of past demand at the same hour of the day are tried on
    the latest four-week periods, each learned from the days before it; the one
    that came nearest makes the forecast.  With too short a history for that it is the average
    over all days.  No rows if no order has a time.
    """
    demand = hourly_demand(customer_orders)
    profiles = F.array(*[
        F.struct(F.lit(i).alias("profile"), F.lit(weeks).alias("weeks"), F.lit(by).alias("by_weekday"))
        for i, (weeks, by) in enumerate(PROFILES)
    ])
    tried = demand.select("*", F.explode(F.sequence(F.lit(0), F.lit(TRIALS))).alias("trial")).select(
        "*", F.expr(f"date_add(last_day, 1 - {FORECAST_DAYS} * trial)").alias("from_day"), F.inline(profiles)
    )
    learned = (
        tried.where((F.col("day") < F.col("from_day")) & (F.datediff("from_day", "day") <= 7 * F.col("weeks")))
        .groupBy("trial", "profile", "hour", _weekday(F.col("by_weekday")))
        .agg(F.avg("demand").alias("expected"))
    )
    cell = ["trial", "profile", "hour", "weekday"]
    happened = tried.where(
        (F.col("trial") > 0)
        & (F.datediff("from_day", "first_day") >= LEAST_HISTORY)
        & F.datediff("day", "from_day").between(0, FORECAST_DAYS - 1)
    ).select("trial", "profile", "hour", _weekday(F.col("by_weekday")), "demand")
    errors = (
        happened.join(learned, cell)
        .groupBy("profile")
        .agg(F.avg(F.pow(F.col("demand") - F.col("expected"), 2)).alias("error"))
    )
    # one row, also without any trial
    best = errors.agg(F.coalesce(F.min_by("profile", F.struct("error", "profile")), F.lit(0)).alias("profile"))
    chosen = learned.where("trial = 0").join(best, "profile").select("hour", "weekday", "expected")
    days = demand.agg(F.max("last_day").alias("last_day")).where("last_day is not null").select(
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", FORECAST_DAYS))).alias("day")
    )
    hours = days.select("day", F.weekday("day").alias("__weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.join(
        chosen, (hours["hour"] == chosen["hour"]) & F.col("weekday").isin(F.lit(-1), F.col("__weekday"))
    ).select(
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=hours["hour"])).alias("hour_start"),
        F.col("expected").alias("expected_pizzas"),
    )
