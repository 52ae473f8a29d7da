"""Courier and customer-experience metrics: sign-ups, pickup and preparation
times, distances, durations, speeds and success rates.

Deliveries are cleaned with :func:`mealmetrics.plans.delivery.clean_deliveries`;
distance and duration are read from their mixed-unit text by
:mod:`mealmetrics.functions.measures`.  Order items are first reduced to one
row per order (earliest order time, item count, customer), so every join to
the delivery rows is many-to-one on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.functions.measures import distance_km, duration_minutes
from mealmetrics.operators.ranking import count_where
from mealmetrics.plans.delivery import CLEANED_TABLES_SQL

_MEASURES_SQL = """
, measured AS (
  SELECT *,
    CASE WHEN regexp_full_match(distance, '(?i) *([0-9]+(\\.[0-9]+)?) *(km)? *')
         THEN CAST(round(CAST(regexp_extract(distance, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) * 1000) AS BIGINT)
         END AS metres,
    CASE WHEN regexp_full_match(duration, '(?i) *([0-9]+(\\.[0-9]+)?) *(minutes|minute|mins|min)? *')
         THEN CAST(round(CAST(regexp_extract(duration, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) * 60) AS BIGINT)
         END AS seconds
  FROM deliveries WHERE cancellation IS NULL
), orders AS (
  SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, COUNT(*) AS pizzas
  FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
"""


def _orders(items: DataFrame) -> DataFrame:
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            F.count(F.lit(1)).alias("pizzas"),
        )
    )


def _successful(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("cancellation").isNull()).select(
        "order_id",
        "runner_id",
        "pickup_time",
        F.round(distance_km("distance") * 1000).cast("long").alias("metres"),
        F.round(duration_minutes("duration") * 60).cast("long").alias("seconds"),
    )


def runner_signups_by_week(runners: DataFrame) -> DataFrame:
    """Couriers per week (Monday start) of their earliest registration date."""
    first = (
        runners.where(F.col("runner_id").isNotNull() & F.col("registration_date").isNotNull())
        .groupBy("runner_id")
        .agg(F.min("registration_date").alias("registered"))
    )
    return first.groupBy(F.to_date(F.date_trunc("week", "registered")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("runners")
    )


RUNNER_SIGNUPS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', registered) AS DATE) AS week_start, COUNT(*) AS runners FROM (
  SELECT runner_id, min(registration_date) AS registered FROM runners
  WHERE runner_id IS NOT NULL AND registration_date IS NOT NULL GROUP BY runner_id
) t GROUP BY 1
"""


def _seconds_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def _mean(total: F.Column, count: F.Column, unit: float) -> F.Column:
    """``total / (count * unit)`` from exact integer sums: one rounding, whatever the task order."""
    return total.cast("double") / (count.cast("double") * unit)


def runner_pickup_minutes(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier, successful deliveries with a pickup time and the mean minutes from order to pickup."""
    timed = _successful(deliveries).where(F.col("pickup_time").isNotNull() & F.col("runner_id").isNotNull())
    joined = timed.join(_orders(items).where(F.col("order_time").isNotNull()), on="order_id")
    return joined.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        _mean(F.sum(_seconds_between("order_time", "pickup_time")), F.count(F.lit(1)), 60.0).alias(
            "avg_pickup_minutes"
        ),
    )


RUNNER_PICKUP_MINUTES_SQL = CLEANED_TABLES_SQL + _MEASURES_SQL + """
SELECT m.runner_id, COUNT(*) AS deliveries,
       CAST(SUM(date_diff('second', o.order_time, m.pickup_time)) AS DOUBLE) / (COUNT(*) * 60.0)
         AS avg_pickup_minutes
FROM measured m JOIN orders o ON m.order_id = o.order_id
WHERE m.pickup_time IS NOT NULL AND m.runner_id IS NOT NULL AND o.order_time IS NOT NULL
GROUP BY m.runner_id
"""


def order_prep_minutes(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders and mean minutes from order to first pickup, by number of pizzas in the order."""
    first_pickup = (
        _successful(deliveries)
        .where(F.col("pickup_time").isNotNull())
        .groupBy("order_id")
        .agg(F.min("pickup_time").alias("pickup_time"))
    )
    joined = _orders(items).where(F.col("order_time").isNotNull()).join(first_pickup, on="order_id")
    return joined.groupBy("pizzas").agg(
        F.count(F.lit(1)).alias("orders"),
        _mean(F.sum(_seconds_between("order_time", "pickup_time")), F.count(F.lit(1)), 60.0).alias(
            "avg_prep_minutes"
        ),
    )


ORDER_PREP_MINUTES_SQL = CLEANED_TABLES_SQL + _MEASURES_SQL + """
, first_pickup AS (
  SELECT order_id, min(pickup_time) AS pickup_time FROM measured
  WHERE pickup_time IS NOT NULL GROUP BY order_id
)
SELECT o.pizzas, COUNT(*) AS orders,
       CAST(SUM(date_diff('second', o.order_time, p.pickup_time)) AS DOUBLE) / (COUNT(*) * 60.0)
         AS avg_prep_minutes
FROM orders o JOIN first_pickup p ON o.order_id = p.order_id
WHERE o.order_time IS NOT NULL
GROUP BY o.pizzas
"""


def customer_delivery_distance(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, successful deliveries with a readable distance and their mean kilometres."""
    measured = _successful(deliveries).where(F.col("metres").isNotNull())
    joined = measured.join(_orders(items).select("order_id", "customer_id"), on="order_id")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        _mean(F.sum("metres"), F.count(F.lit(1)), 1000.0).alias("avg_distance_km"),
    )


CUSTOMER_DELIVERY_DISTANCE_SQL = CLEANED_TABLES_SQL + _MEASURES_SQL + """
SELECT o.customer_id, COUNT(*) AS deliveries,
       CAST(SUM(m.metres) AS DOUBLE) / (COUNT(*) * 1000.0) AS avg_distance_km
FROM measured m JOIN orders o ON m.order_id = o.order_id
WHERE m.metres IS NOT NULL
GROUP BY o.customer_id
"""


def delivery_duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest and shortest readable delivery duration in minutes and their difference; one row."""
    seconds = _successful(deliveries).select("seconds")
    return seconds.agg(
        (F.max("seconds") / 60.0).alias("longest_minutes"),
        (F.min("seconds") / 60.0).alias("shortest_minutes"),
        ((F.max("seconds") - F.min("seconds")) / 60.0).alias("range_minutes"),
    )


DELIVERY_DURATION_RANGE_SQL = CLEANED_TABLES_SQL + _MEASURES_SQL + """
SELECT max(seconds) / 60.0 AS longest_minutes, min(seconds) / 60.0 AS shortest_minutes,
       (max(seconds) - min(seconds)) / 60.0 AS range_minutes
FROM measured
"""


def runner_speeds(deliveries: DataFrame) -> DataFrame:
    """Per courier, overall speed (total km over total hours), slowest and fastest delivery in km/h."""
    speed = F.col("metres").cast("double") * 3.6 / F.col("seconds").cast("double")
    measured = _successful(deliveries).where(F.col("metres").isNotNull() & (F.col("seconds") > 0))
    return measured.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.sum("metres").cast("double") * 3.6 / F.sum("seconds").cast("double")).alias("avg_speed_kmh"),
        F.min(speed).alias("min_speed_kmh"),
        F.max(speed).alias("max_speed_kmh"),
    )


RUNNER_SPEEDS_SQL = CLEANED_TABLES_SQL + _MEASURES_SQL + """
SELECT runner_id, COUNT(*) AS deliveries,
       CAST(SUM(metres) AS DOUBLE) * 3.6 / CAST(SUM(seconds) AS DOUBLE) AS avg_speed_kmh,
       min(CAST(metres AS DOUBLE) * 3.6 / CAST(seconds AS DOUBLE)) AS min_speed_kmh,
       max(CAST(metres AS DOUBLE) * 3.6 / CAST(seconds AS DOUBLE)) AS max_speed_kmh
FROM measured WHERE metres IS NOT NULL AND seconds > 0
GROUP BY runner_id
"""


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Per courier, delivery rows, successful rows and their share."""
    return (
        deliveries.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            count_where(F.col("cancellation").isNull()).alias("successful"),
        )
        .withColumn("success_rate", F.col("successful") / F.col("attempts"))
    )


RUNNER_SUCCESS_RATE_SQL = CLEANED_TABLES_SQL + """
SELECT runner_id, COUNT(*) AS attempts, COUNT(CASE WHEN cancellation IS NULL THEN 1 END) AS successful,
       COUNT(CASE WHEN cancellation IS NULL THEN 1 END) / COUNT(*) AS success_rate
FROM deliveries WHERE runner_id IS NOT NULL GROUP BY runner_id
"""
