"""Reports for planning: what deliveries earn, whether customers return, and how many couriers a day needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.functions.cleaning import is_cancelled, parse_pickup_time
from mealmetrics.functions.measures import distance_km, whole_minutes

DEFAULT_FEE_PER_KM = 0.30
# Deliveries under way for longer end here.
LAST_MOMENT = "9999-12-31 23:59:59"


def delivery_fee_revenue(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_prices: DataFrame,
    fee_per_km: float = DEFAULT_FEE_PER_KM,
) -> DataFrame:
    """What delivered pizzas earn at fixed prices after a courier fee per kilometre; one row.

    Items, deliveries and prices are reduced to one row per order and pizza,
    per order and per pizza before they are joined; repeated rows multiply.  A
    distance that can't be read counts as 0 km.
    """
    successful = runner_orders.where(~is_cancelled()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__deliveries"), F.sum(F.coalesce(distance_km("distance"), F.lit(0.0))).alias("__km")
    )
    prices = pizza_prices.where("price is not null").groupBy(F.col("pizza_id").cast("long").alias("pizza_id")).agg(
        F.count(F.lit(1)).alias("__listed"), F.sum("price").alias("__price")
    )
    ordered = customer_orders.groupBy("order_id", F.col("pizza_id").cast("long").alias("pizza_id")).agg(
        F.count(F.lit(1)).alias("__items")
    )
    sold = (
        ordered.join(prices, "pizza_id")
        .groupBy("order_id")
        .agg(F.sum(F.col("__items") * F.col("__listed")).alias("__pizzas"),
             F.sum(F.col("__items") * F.col("__price")).alias("__revenue"))
    )

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0))

    totals = successful.join(sold, "order_id", "left").agg(
        total(F.col("__deliveries") * F.col("__pizzas")).cast("long").alias("pizzas"),
        total(F.col("__deliveries") * F.col("__revenue")).cast("long").alias("pizza_revenue"),
        total(F.col("__km")).cast("double").alias("distance_km"),
    )
    fees = F.col("distance_km") * F.lit(fee_per_km)
    net = F.col("pizza_revenue") - fees
    return totals.select(
        "*",
        fees.alias("courier_fees"),
        net.alias("net_revenue"),
        F.when(F.col("pizzas") > 0, net / F.col("pizzas")).alias("net_per_pizza"),
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month from then on.

    Months without any of them are listed with 0.  Only a customer's months,
    at most one row for each, come together in a window.
    """
    months = (
        sales.where("customer_id is not null and order_date is not null")
        .select("customer_id", F.trunc("order_date", "month").alias("active_month"))
        .distinct()
    )
    first = F.min("active_month").over(Window.partitionBy("customer_id"))
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # one row for all cohorts: there are only as many as months
    cohorts = active.agg(
        F.max("active_month").alias("latest"),
        F.collect_list(
            F.when(F.col("cohort_month") == F.col("active_month"), F.struct("cohort_month", "active_customers"))
        ).alias("cohorts"),
    )
    grid = cohorts.select("latest", F.explode("cohorts").alias("c")).select(
        F.col("c.cohort_month").alias("cohort_month"),
        F.col("c.active_customers").alias("cohort_size"),
        F.explode(F.sequence("c.cohort_month", "latest", F.expr("interval 1 month"))).alias("active_month"),
    )
    found = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "active_month"], "left").select(
        "cohort_month",
        "active_month",
        "cohort_size",
        found.cast("long").alias("active_customers"),
        (found / F.col("cohort_size")).alias("retention"),
    )


def timed_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Deliveries not cancelled that have a readable pickup time and a whole number of minutes.

    Adds ``start``, ``minutes`` and ``end``, which is cut at the end of the year 9999.
    """
    days = F.least(F.expr("minutes div 1440"), F.lit(3_660_000)).cast("int")
    end = F.col("start") + F.make_dt_interval(days, mins=F.expr("int(minutes % 1440)"))
    return (
        runner_orders.where(~is_cancelled())
        .select("*", parse_pickup_time("pickup_time").alias("start"), whole_minutes("duration").alias("minutes"))
        .where("start is not null and minutes is not null")
        .withColumn("end", F.least(end, F.greatest("start", F.lit(LAST_MOMENT).cast("timestamp_ntz"))))
    )


def peak_deliveries(runner_orders: DataFrame) -> DataFrame:
    """For each day, the most deliveries under way at one moment, and the first such moment.

    A delivery is under way from its pickup until its duration is over, and is
    cut at midnight.  The window over a day sees one row per second at most.
    """
    runs = timed_deliveries(runner_orders).where("minutes > 0")
    last_day = F.to_date(F.col("end") - F.expr("interval 1 second"))
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    changes = (
        runs.select("*", F.explode(F.sequence(F.to_date("start"), last_day)).alias("day"))
        .select(
            "day",
            F.inline(
                F.array(
                    F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
                    F.struct(F.least("end", next_midnight).alias("at"), F.lit(-1).alias("change")),
                )
            ),
        )
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"))
    )
    under_way = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    peak = F.min(F.struct((-F.col("__under_way")).alias("fewer"), "at"))
    return (
        changes.withColumn("__under_way", under_way)
        .groupBy("day")
        .agg(peak.alias("peak"))
        .select("day", (-F.col("peak.fewer")).cast("long").alias("deliveries"), F.col("peak.at").alias("peak_start"))
    )
