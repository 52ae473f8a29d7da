"""Each customer's chance of coming back soon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmetrics.operators.dealing import customer_days

#: Days within which a customer comes back or not.
HORIZON = 30
#: Earlier days, each a horizon apart, whose outcome is known and learned from.
LESSONS = 6
#: Days over which a customer's visits are counted.
MEMORY = 120
#: Upper ends of the groups of days since the last visit, and of visits within the memory.
DAYS_AWAY = (1, 3, 6, 10, 15, 22, 30, 45, 60, 90, 120, 240)
VISITS = (0, 1, 2, 3, 5, 8, 12, 20, 40)
#: Weight of the overall share in a group's own, in customers.
PRIOR = 10


def _group(value: Column, ends: tuple[int, ...]) -> Column:
    """How many of ``ends`` lie below ``value``."""
    return sum(((value > end).cast("int") for end in ends[1:]), (value > ends[0]).cast("int"))


def customer_return_chance(sales: DataFrame) -> DataFrame:
    """The estimated chance that each customer buys again within 30 days after the latest purchase of all.

    Customers are grouped by the days since their last visit and by their visits in
    the last 120 days.  A group's chance is the share of such customers who came back,
    counted on six earlier days, and leans on the overall share where it is small.

    One aggregation gives every customer's row for all of these days, from distinct
    dates alone; the groups are a hundred or so at any size.
    """
    known = sales.where("customer_id is not null and order_date is not null")
    latest = known.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    visited = F.col("order_date")
    states = []
    for lesson in range(LESSONS + 1):
        day = latest - dt.timedelta(days=HORIZON * lesson)
        after = visited.between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=HORIZON)))
        states.append(
            F.struct(
                F.lit(lesson).alias("lesson"),
                F.datediff(F.lit(day), F.max(F.when(visited <= F.lit(day), visited))).alias("away"),
                F.count(F.when(visited.between(F.lit(day - dt.timedelta(days=MEMORY)), F.lit(day)), 1)).alias("visits"),
                F.max(after).cast("int").alias("returned"),
            )
        )
    customers = (
        customer_days(known).groupBy("customer_id").agg(F.array(*states).alias("states"))
        .select("customer_id", F.inline("states")).where("away is not null")
        .select("customer_id", "lesson", "returned", _group(F.col("away"), DAYS_AWAY).alias("away"), _group(F.col("visits"), VISITS).alias("visits"))
    )
    learned = customers.where("lesson > 0").groupBy("away", "visits").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("returned").alias("returned")
    )
    overall = learned.agg(((F.coalesce(F.sum("returned"), F.lit(0)) + 1) / (F.coalesce(F.sum("customers"), F.lit(0)) + 2)).alias("share"))
    seen, back = (F.coalesce(c, F.lit(0)) for c in (learned["customers"], learned["returned"]))
    return (
        customers.where("lesson = 0").select("customer_id", "away", "visits").join(learned, ["away", "visits"], "left")
        .withColumn("share", overall.scalar())
        .select("customer_id", ((back + PRIOR * F.col("share")) / (seen + PRIOR)).alias("return_chance"))
    )
