"""Operational delivery reports built on the cleaned delivery tables.

Every report aggregates before it joins: per-order facts are reduced to one
row per order (or per courier) first, so joins between the two fact tables
are many-to-one and co-partitioned on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.operators.ranking import count_where, rows_at_extreme
from mealmetrics.plans.delivery import CLEANED_TABLES_SQL, successful_per_order



def _cancelled() -> F.Column:
    return F.col("cancellation").isNotNull()


def _successful() -> F.Column:
    return F.col("cancellation").isNull()


def order_fact(items: DataFrame, deliveries: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """One denormalised row per (item, delivery row, name row), outer on both joins.

    An item with no delivery row is kept once with NULL delivery columns; an
    item with no name row keeps a NULL name.  ``delivered`` is true when a
    delivery row matched and it is not cancelled.
    """
    delivery_side = deliveries.select(
        "order_id", "runner_id", "pickup_time", "cancellation", F.lit(True).alias("__matched")
    )
    names = pizza_names.select("pizza_id", "pizza_name")
    joined = items.join(delivery_side, on="order_id", how="left").join(names, on="pizza_id", how="left")
    return joined.select(
        "order_id",
        "customer_id",
        "pizza_id",
        "pizza_name",
        "exclusions",
        "extras",
        "order_time",
        "runner_id",
        "pickup_time",
        "cancellation",
        (F.col("__matched").isNotNull() & _successful()).alias("delivered"),
    )


ORDER_FACT_SQL = CLEANED_TABLES_SQL + """
SELECT i.order_id, i.customer_id, i.pizza_id, n.pizza_name, i.exclusions, i.extras, i.order_time,
       d.runner_id, d.pickup_time, d.cancellation,
       (d.order_id IS NOT NULL AND d.cancellation IS NULL) AS delivered
FROM items i
LEFT JOIN deliveries d ON i.order_id = d.order_id
LEFT JOIN pizza_names n ON i.pizza_id = n.pizza_id
"""


def delivery_daily_report(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders, items, delivered and cancelled orders per date of each order's first time."""
    orders = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_time").alias("__first_time"), F.count(F.lit(1)).alias("__items"))
        .where(F.col("__first_time").isNotNull())
    )
    outcomes = (
        deliveries.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.bool_or(_successful()).alias("__delivered"),
            F.bool_or(_cancelled()).alias("__cancelled"),
        )
    )
    return (
        orders.join(outcomes, on="order_id", how="left")
        .groupBy(F.to_date("__first_time").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("__items").cast("long").alias("items"),
            count_where(F.col("__delivered")).alias("delivered_orders"),
            count_where(F.col("__cancelled")).alias("cancelled_orders"),
        )
    )


DELIVERY_DAILY_REPORT_SQL = CLEANED_TABLES_SQL + """
, orders AS (
  SELECT order_id, min(order_time) AS first_time, COUNT(*) AS items
  FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id
), outcomes AS (
  SELECT order_id, bool_or(cancellation IS NULL) AS delivered, bool_or(cancellation IS NOT NULL) AS cancelled
  FROM deliveries WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(o.first_time AS DATE) AS order_date, COUNT(*) AS orders, CAST(SUM(o.items) AS BIGINT) AS items,
       COUNT(CASE WHEN x.delivered THEN 1 END) AS delivered_orders,
       COUNT(CASE WHEN x.cancelled THEN 1 END) AS cancelled_orders
FROM orders o LEFT JOIN outcomes x ON o.order_id = x.order_id
WHERE o.first_time IS NOT NULL
GROUP BY 1
"""


def runner_daily_deliveries(deliveries: DataFrame) -> DataFrame:
    """Successful deliveries with a valid pickup time per (courier, pickup date)."""
    return (
        deliveries.where(_successful() & F.col("pickup_time").isNotNull())
        .groupBy("runner_id", F.to_date("pickup_time").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


RUNNER_DAILY_DELIVERIES_SQL = CLEANED_TABLES_SQL + """
SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_date, COUNT(*) AS deliveries
FROM deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL GROUP BY 1, 2
"""


def cancellation_breakdown(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Cancelled orders and their items per exact cancellation reason.

    Items are counted by pairing each cancelled delivery row with the item
    count of its order (one row per order), so a repeated delivery row
    doubles its items without joining the item rows themselves.
    """
    cancelled = deliveries.where(_cancelled()).select("order_id", "cancellation")
    per_order_items = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("__items"))
    )
    return (
        cancelled.join(per_order_items, on="order_id", how="left")
        .groupBy("cancellation")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("__items"), F.lit(0)).cast("long").alias("items"),
        )
    )


CANCELLATION_BREAKDOWN_SQL = CLEANED_TABLES_SQL + """
SELECT d.cancellation, COUNT(DISTINCT d.order_id) AS orders, COUNT(i.order_id) AS items
FROM deliveries d LEFT JOIN items i ON d.order_id = i.order_id
WHERE d.cancellation IS NOT NULL
GROUP BY d.cancellation
"""


def delivery_customer_summary(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One profile row per delivery customer."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return (
        items.join(successful_per_order(deliveries), on="order_id", how="left")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.coalesce(F.sum("__deliveries"), F.lit(0)).cast("long").alias("delivered_items"),
            count_where(changed).alias("changed_items"),
            F.min("order_time").alias("first_order_time"),
            F.max("order_time").alias("last_order_time"),
        )
    )


DELIVERY_CUSTOMER_SUMMARY_SQL = CLEANED_TABLES_SQL + """
, successful AS (
  SELECT order_id, COUNT(*) AS n FROM deliveries
  WHERE cancellation IS NULL AND order_id IS NOT NULL GROUP BY order_id
)
SELECT i.customer_id, COUNT(DISTINCT i.order_id) AS orders, COUNT(*) AS items,
       CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS delivered_items,
       COUNT(CASE WHEN i.exclusions IS NOT NULL OR i.extras IS NOT NULL THEN 1 END) AS changed_items,
       min(i.order_time) AS first_order_time, max(i.order_time) AS last_order_time
FROM items i LEFT JOIN successful s ON i.order_id = s.order_id
GROUP BY i.customer_id
"""


def product_customisation_counts(items: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Per pizza name: items, and items with exclusions, extras or both."""
    excl = F.col("exclusions").isNotNull()
    extra = F.col("extras").isNotNull()
    names = pizza_names.select("pizza_id", "pizza_name")
    return (
        items.join(names, on="pizza_id", how="inner")
        .groupBy("pizza_name")
        .agg(
            F.count(F.lit(1)).alias("items"),
            count_where(excl).alias("with_exclusions"),
            count_where(extra).alias("with_extras"),
            count_where(excl & extra).alias("with_both"),
        )
    )


PRODUCT_CUSTOMISATION_COUNTS_SQL = CLEANED_TABLES_SQL + """
SELECT n.pizza_name, COUNT(*) AS items,
       COUNT(CASE WHEN i.exclusions IS NOT NULL THEN 1 END) AS with_exclusions,
       COUNT(CASE WHEN i.extras IS NOT NULL THEN 1 END) AS with_extras,
       COUNT(CASE WHEN i.exclusions IS NOT NULL AND i.extras IS NOT NULL THEN 1 END) AS with_both
FROM items i JOIN pizza_names n ON i.pizza_id = n.pizza_id
GROUP BY n.pizza_name
"""


def customer_first_orders(items: DataFrame) -> DataFrame:
    """Items at each customer's earliest order time, ties and repeats kept."""
    timed = items.where(F.col("order_time").isNotNull()).select(
        "customer_id", "order_id", "order_time", "pizza_id"
    )
    return rows_at_extreme(timed, ["customer_id"], "order_time")


CUSTOMER_FIRST_ORDERS_SQL = """
SELECT customer_id, order_id, order_time, pizza_id FROM (
  SELECT *, DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY order_time) AS r
  FROM customer_orders WHERE order_time IS NOT NULL
) t WHERE r = 1
"""


def runner_activity(deliveries: DataFrame, runners: DataFrame) -> DataFrame:
    """Per courier: registration, successful and cancelled rows, first and last pickup."""
    registrations = (
        runners.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.min("registration_date").alias("registration_date"))
    )
    activity = (
        deliveries.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(
            count_where(_successful()).alias("successful"),
            count_where(_cancelled()).alias("cancelled"),
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
        )
    )
    return activity.join(registrations, on="runner_id", how="left").select(
        "runner_id", "registration_date", "successful", "cancelled", "first_pickup", "last_pickup"
    )


RUNNER_ACTIVITY_SQL = CLEANED_TABLES_SQL + """
, reg AS (
  SELECT runner_id, min(registration_date) AS registration_date FROM runners
  WHERE runner_id IS NOT NULL GROUP BY runner_id
)
SELECT d.runner_id, r.registration_date,
       COUNT(CASE WHEN d.cancellation IS NULL THEN 1 END) AS successful,
       COUNT(CASE WHEN d.cancellation IS NOT NULL THEN 1 END) AS cancelled,
       min(d.pickup_time) AS first_pickup, max(d.pickup_time) AS last_pickup
FROM deliveries d LEFT JOIN reg r ON d.runner_id = r.runner_id
WHERE d.runner_id IS NOT NULL
GROUP BY d.runner_id, r.registration_date
"""
