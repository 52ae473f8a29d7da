"""Order and delivery metrics over customer_orders, runner_orders and pizza_names.

The metrics take the cleaned tables (:func:`clean_order_items`,
:func:`clean_deliveries`), whose cleaning is a plain projection that
Catalyst fuses into the scan's stage.  A delivery row is *successful* when
its cleaned cancellation is NULL.  A *delivered item* is an order item
paired with each successful delivery row of its order; the pairing is done
by first counting successful rows per order (one row per order), so the
fact-to-fact join never multiplies rows and each item carries that count as
its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.functions.cleaning import (
    clean_cancellation,
    clean_exclusions,
    clean_extras,
    cleared,
    MEASURE_PLACEHOLDERS,
    parse_pickup_time,
)
from mealmetrics.functions.dates import day_of_month, hour_of_day, weekday_name
from mealmetrics.operators.ranking import count_where, top_k

# --------------------------------------------------------------------------- cleaning

_CLEAN_ITEMS_SQL = """
SELECT order_id, customer_id, pizza_id,
       CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN extras IN ('', 'null', 'NaN') THEN NULL ELSE extras END AS extras,
       order_time
FROM customer_orders
"""

_CLEAN_DELIVERIES_SQL = """
SELECT order_id, runner_id,
       CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(replace(pickup_time, 'T', ' ') AS TIMESTAMP) END AS pickup_time,
       CASE WHEN distance = 'null' THEN NULL ELSE distance END AS distance,
       CASE WHEN duration = 'null' THEN NULL ELSE duration END AS duration,
       CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
FROM runner_orders
"""


def clean_order_items(customer_orders: DataFrame) -> DataFrame:
    """Placeholder spellings of 'no change' become NULL; row count unchanged.

    exclusions loses '' and 'null'; extras loses '', 'null' and 'NaN'.
    Nothing is trimmed or case-folded.
    """
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        clean_exclusions("exclusions").alias("exclusions"),
        clean_extras("extras").alias("extras"),
        "order_time",
    )


CLEAN_ORDER_ITEMS_SQL = _CLEAN_ITEMS_SQL


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Placeholder text becomes NULL and pickup_time becomes a timestamp.

    Malformed pickup times become NULL instead of failing the job; distance
    and duration keep their mixed units as text.
    """
    return runner_orders.select(
        "order_id",
        "runner_id",
        parse_pickup_time("pickup_time").alias("pickup_time"),
        cleared("distance", MEASURE_PLACEHOLDERS).alias("distance"),
        cleared("duration", MEASURE_PLACEHOLDERS).alias("duration"),
        clean_cancellation("cancellation").alias("cancellation"),
    )


CLEAN_DELIVERIES_SQL = _CLEAN_DELIVERIES_SQL

# SQL prefix naming the cleaned tables: views ``items`` and ``deliveries``.
CLEANED_TABLES_SQL = f"WITH items AS ({_CLEAN_ITEMS_SQL}), deliveries AS ({_CLEAN_DELIVERIES_SQL})\n"
_DELIVERED = "items i JOIN deliveries d ON i.order_id = d.order_id AND d.cancellation IS NULL"


def successful_per_order(deliveries: DataFrame) -> DataFrame:
    """(order_id, __deliveries): successful delivery rows per non-NULL order id."""
    return (
        deliveries.where(F.col("cancellation").isNull() & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("__deliveries"))
    )


def weighted_delivered_items(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Items of orders with a successful delivery, each with its pair count ``__deliveries``."""
    return items.join(successful_per_order(deliveries), on="order_id", how="inner")


def _names(pizza_names: DataFrame) -> DataFrame:
    return pizza_names.select("pizza_id", "pizza_name")


# --------------------------------------------------------------------------- counts

def items_ordered(items: DataFrame) -> DataFrame:
    """Every order item, cancelled ones included; always one row."""
    return items.agg(F.count(F.lit(1)).alias("number_of_pizzas"))


ITEMS_ORDERED_SQL = "SELECT COUNT(*) AS number_of_pizzas FROM customer_orders"


def unique_orders(items: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids; always one row."""
    return items.agg(F.count_distinct("order_id").alias("unique_orders"))


UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM customer_orders"


def deliveries_per_runner(deliveries: DataFrame) -> DataFrame:
    """Successful delivery rows per courier; couriers with none are absent."""
    return (
        deliveries.where(F.col("cancellation").isNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_deliveries"))
    )


DELIVERIES_PER_RUNNER_SQL = (
    CLEANED_TABLES_SQL
    + "SELECT runner_id, COUNT(*) AS successful_deliveries FROM deliveries "
    "WHERE cancellation IS NULL GROUP BY runner_id"
)


def delivered_per_product(items: DataFrame, deliveries: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Delivered items per pizza name; unknown ids drop, a repeated name row doubles."""
    return (
        weighted_delivered_items(items, deliveries)
        .join(_names(pizza_names), on="pizza_id", how="inner")
        .groupBy("pizza_name")
        .agg(F.sum("__deliveries").cast("long").alias("pizza_delivered"))
    )


DELIVERED_PER_PRODUCT_SQL = (
    CLEANED_TABLES_SQL
    + f"SELECT n.pizza_name, COUNT(*) AS pizza_delivered FROM {_DELIVERED} "
    "JOIN pizza_names n ON i.pizza_id = n.pizza_id GROUP BY n.pizza_name"
)


def product_count_column(product: str) -> str:
    return f"{product.lower()}_count"


def customer_product_counts(
    items: DataFrame,
    pizza_names: DataFrame,
    products: Sequence[str] = ("Vegetarian", "Meatlovers"),
) -> DataFrame:
    """Per customer, one count column per listed pizza name; 0 when not ordered."""
    named = items.join(_names(pizza_names), on="pizza_id", how="inner")
    counts = [count_where(F.col("pizza_name") == p).alias(product_count_column(p)) for p in products]
    return named.groupBy("customer_id").agg(*counts)


CUSTOMER_PRODUCT_COUNTS_SQL = """
SELECT o.customer_id,
       COUNT(CASE WHEN n.pizza_name = 'Vegetarian' THEN 1 END) AS vegetarian_count,
       COUNT(CASE WHEN n.pizza_name = 'Meatlovers' THEN 1 END) AS meatlovers_count
FROM customer_orders o JOIN pizza_names n ON o.pizza_id = n.pizza_id
GROUP BY o.customer_id
"""


def largest_delivered_orders(
    items: DataFrame, deliveries: DataFrame, pizza_names: DataFrame, k: int = 1
) -> DataFrame:
    """The ``k`` delivered orders with the most named items; ties to the smaller id."""
    per_order = (
        weighted_delivered_items(items, deliveries)
        .join(_names(pizza_names).select("pizza_id"), on="pizza_id", how="inner")
        .groupBy("order_id")
        .agg(F.sum("__deliveries").cast("long").alias("no_of_pizzas"))
    )
    return top_k(per_order, [F.desc("no_of_pizzas"), F.asc("order_id")], k)


LARGEST_DELIVERED_ORDERS_SQL = (
    CLEANED_TABLES_SQL
    + f"SELECT i.order_id, COUNT(*) AS no_of_pizzas FROM {_DELIVERED} "
    "JOIN pizza_names n ON i.pizza_id = n.pizza_id GROUP BY i.order_id "
    "ORDER BY no_of_pizzas DESC, i.order_id ASC LIMIT 1"
)


def _changed() -> F.Column:
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def delivered_change_counts(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, delivered items with at least one change and with none."""
    weight = F.col("__deliveries")
    return (
        weighted_delivered_items(items, deliveries)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(_changed(), weight).otherwise(0)).cast("long").alias("one_change"),
            F.sum(F.when(_changed(), 0).otherwise(weight)).cast("long").alias("no_changes"),
        )
    )


DELIVERED_CHANGE_COUNTS_SQL = (
    CLEANED_TABLES_SQL
    + "SELECT i.customer_id, "
    "COUNT(CASE WHEN i.exclusions IS NOT NULL OR i.extras IS NOT NULL THEN 1 END) AS one_change, "
    "COUNT(CASE WHEN i.exclusions IS NULL AND i.extras IS NULL THEN 1 END) AS no_changes "
    f"FROM {_DELIVERED} GROUP BY i.customer_id"
)


def delivered_with_both_changes(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered items with both an exclusion and an extra; always one row."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return weighted_delivered_items(items, deliveries).agg(
        F.coalesce(F.sum(F.when(both, F.col("__deliveries")).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("both_delivered")
    )


DELIVERED_WITH_BOTH_CHANGES_SQL = (
    CLEANED_TABLES_SQL
    + "SELECT COUNT(CASE WHEN i.exclusions IS NOT NULL AND i.extras IS NOT NULL THEN 1 END) "
    f"AS both_delivered FROM {_DELIVERED}"
)


# --------------------------------------------------------------------------- time of day

def volume_by_hour(items: DataFrame) -> DataFrame:
    """Items with a pizza id per hour of day, NULL hour first, then 0 to 23."""
    return (
        items.groupBy(hour_of_day(F.col("order_time")).alias("hour_of_day"))
        .agg(F.count("pizza_id").alias("volume_of_pizza"))
        .orderBy(F.asc_nulls_first("hour_of_day"))
    )


VOLUME_BY_HOUR_SQL = """
SELECT CAST(extract(hour FROM order_time) AS BIGINT) AS hour_of_day, COUNT(pizza_id) AS volume_of_pizza
FROM customer_orders GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""


def volume_by_day_of_month(items: DataFrame) -> DataFrame:
    """Items with a pizza id per day of the month, all months together."""
    return items.groupBy(day_of_month(F.col("order_time")).alias("day")).agg(
        F.count("pizza_id").alias("volume_of_orders")
    )


VOLUME_BY_DAY_OF_MONTH_SQL = """
SELECT CAST(extract(day FROM order_time) AS BIGINT) AS day, COUNT(pizza_id) AS volume_of_orders
FROM customer_orders GROUP BY 1
"""


def volume_by_weekday(items: DataFrame) -> DataFrame:
    """Distinct orders and items per weekday name of the order time."""
    return items.groupBy(weekday_name(F.col("order_time")).alias("day_of_week")).agg(
        F.count_distinct("order_id").alias("volume_of_orders"),
        F.count("pizza_id").alias("volume_of_pizza"),
    )


VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS day_of_week, COUNT(DISTINCT order_id) AS volume_of_orders,
       COUNT(pizza_id) AS volume_of_pizza
FROM customer_orders GROUP BY 1
"""


def weekday_hour_volume(items: DataFrame) -> DataFrame:
    """Items with a pizza id per (weekday, hour) over timed rows, for staffing."""
    timed = items.where(F.col("order_time").isNotNull())
    return timed.groupBy(
        weekday_name(F.col("order_time")).alias("day_of_week"),
        hour_of_day(F.col("order_time")).alias("hour_of_day"),
    ).agg(F.count("pizza_id").alias("volume_of_pizza"))


WEEKDAY_HOUR_VOLUME_SQL = """
SELECT dayname(order_time) AS day_of_week, CAST(extract(hour FROM order_time) AS BIGINT) AS hour_of_day,
       COUNT(pizza_id) AS volume_of_pizza
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""
