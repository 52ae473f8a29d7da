"""Deliveries that a courier had under way at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.plans.planning import timed_deliveries


def overlapping_deliveries(runner_orders: DataFrame) -> DataFrame:
    """For each delivery, how many others the same courier had under way meanwhile.

    A delivery is under way from its pickup until its minutes are over.  Rows equal
    in order, courier, pickup and minutes are one.  No two deliveries are
    ever paired: those that overlap one are all that start before it ends, less those that
    end before it starts.  Starts and ends are counted for each courier and
    day, and running totals over the days carry on, so a busy courier's
    deliveries are spread over tasks by day.
    """
    runs = (
        timed_deliveries(runner_orders.where("runner_id is not null"))
        .select("order_id", "runner_id", F.col("start").alias("pickup_time"), "minutes", "end")
        .distinct()
    )
    moving = runs.where("minutes > 0")
    # at one moment ends come first: a delivery that starts just then does not overlap
    events = moving.select(
        "order_id", "runner_id", "pickup_time", "minutes",
        F.inline(F.array(
            F.struct(F.col("end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ended")),
            F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ended")),
        )),
    ).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("runner_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("runner_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ended").alias("ended")).select(
        "runner_id", "day",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("starts", "ended")],
    )
    # all starts before this moment, and all ends up to it
    moment = Window.partitionBy("runner_id", "day").orderBy("at")
    counted = events.withColumn("started_now", F.sum("starts").over(moment) - F.sum("starts").over(
        Window.partitionBy("runner_id", "day", "at")
    )).withColumn("ended_now", F.sum("ended").over(moment)).join(before, ["runner_id", "day"])
    key = ["order_id", "runner_id", "pickup_time", "minutes"]
    overlapping = counted.groupBy(*key).agg(
        (
            F.sum(F.when(F.col("ended") == 1, F.col("starts_before") + F.col("started_now")))
            - F.sum(F.when(F.col("starts") == 1, F.col("ended_before") + F.col("ended_now")))
            - 1
        ).alias("overlapping")
    )
    still = runs.where("minutes = 0").select(*key, F.lit(0).cast("long").alias("overlapping"))
    return overlapping.unionByName(still)
