"""Streaming transformations: the batch queries' logic applied to arriving rows.

Stream-static joins attach the fixed menu, enrolments and pizza names to
each micro-batch.  Running totals are Spark streaming aggregations whose
state is checkpointed; distinct counts deduplicate (customer, day) pairs in
state first and then count, so repeated and late rows add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealmetrics.functions.cleaning import is_cancelled, parse_pickup_time
from mealmetrics.plans import delivery, loyalty

# Schemas of the states the update sinks hold.
CUSTOMER_SPEND_STATE = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("total_spent", T.LongType())]
)
LOYALTY_POINTS_STATE = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("points", T.LongType())]
)
VISIT_DAYS_STATE = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("no_of_days_visited", T.LongType())]
)
RUNNER_DELIVERIES_STATE = T.StructType(
    [T.StructField("runner_id", T.LongType()), T.StructField("successful_deliveries", T.LongType())]
)
HOURLY_ORDER_STATE = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("pizzas", T.LongType()),
    ]
)
DELIVERED_PER_PRODUCT_STATE = T.StructType(
    [T.StructField("pizza_name", T.StringType()), T.StructField("pizza_delivered", T.LongType())]
)
ORDER_PICKUP_STATE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("last_item_at", T.TimestampNTZType()),
        T.StructField("first_pickup", T.TimestampNTZType()),
        T.StructField("cancelled", T.BooleanType()),
    ]
)
DELIVERED_ITEM = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("pizza_id", T.IntegerType())]
)


def typed_purchases(sales: DataFrame) -> DataFrame:
    """Arriving purchase rows, unchanged, in the declared column order."""
    return sales.select("customer_id", "order_date", "product_id")


def customer_spend_updates(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Running total spend per customer."""
    return loyalty.customer_spend(sales, menu)


def loyalty_points_updates(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Running loyalty points per customer."""
    return loyalty.points_by_customer(sales, menu)


def visit_days_updates(sales: DataFrame) -> DataFrame:
    """Running count of distinct visit days per customer (0 when no dated row)."""
    return (
        sales.select("customer_id", "order_date")
        .dropDuplicates(["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(F.count("order_date").alias("no_of_days_visited"))
    )


def membership_ledger_rows(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Ledger rows of arriving purchases, flagged against the fixed enrolments."""
    return loyalty.membership_ledger(sales, menu, members)


def runner_deliveries_updates(runner_orders: DataFrame) -> DataFrame:
    """Running successful-delivery count per courier."""
    return delivery.deliveries_per_runner(delivery.clean_deliveries(runner_orders))


def hourly_order_updates(customer_orders: DataFrame) -> DataFrame:
    """Running pizzas per (calendar hour, order); the hour's order count is the number of its orders.

    Keeping one state row per (hour, order) makes the distinct order count
    exact however late a row arrives, without a watermark.
    """
    timed = customer_orders.where(F.col("order_time").isNotNull())
    return timed.groupBy(
        F.window("order_time", "1 hour").start.alias("window_start"), "order_id"
    ).agg(F.count("pizza_id").alias("pizzas"))


def hourly_order_volume(state: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per hour from the (hour, order) state."""
    return state.groupBy("window_start").agg(
        F.sum("pizzas").cast("long").alias("pizzas"),
        F.count("order_id").alias("orders"),
    )


def delivered_item_pairs(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Order items matched with successful delivery rows, whichever side arrives first.

    A stream-stream inner join: both sides stay in state until their match
    arrives, and each (item, delivery row) pair is emitted once.
    """
    successful = (
        delivery.clean_deliveries(runner_orders)
        .where(F.col("cancellation").isNull())
        .select(F.col("order_id").alias("__delivered_order"))
    )
    items = customer_orders.select("order_id", "pizza_id")
    return items.join(
        successful, on=items["order_id"] == successful["__delivered_order"], how="inner"
    ).select("order_id", "pizza_id")


def delivered_per_product_updates(delivered: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Running delivered pizzas per name from a stream of delivered items."""
    names = pizza_names.select("pizza_id", "pizza_name")
    return (
        delivered.join(names, on="pizza_id", how="inner")
        .groupBy("pizza_name")
        .agg(F.count(F.lit(1)).alias("pizza_delivered"))
    )


def order_pickup_updates(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Running order times, first pickup and cancellation per order, whichever table's rows arrive first.

    Both tables feed one aggregation, so the state is one row per order and
    not every row of a join's two sides.  Rows without an order number share a
    state row, whose times still tell how far the orders have come.
    """
    no_time = F.lit(None).cast("timestamp_ntz")
    ordered = customer_orders.select(
        "order_id", "order_time", no_time.alias("pickup"), F.lit(False).alias("is_cancelled")
    )
    handled = runner_orders.select(
        "order_id", no_time.alias("order_time"), parse_pickup_time().alias("pickup"), is_cancelled().alias("is_cancelled")
    )
    return ordered.union(handled).groupBy("order_id").agg(
        F.min("order_time").alias("ordered_at"),
        F.max("order_time").alias("last_item_at"),
        F.min("pickup").alias("first_pickup"),
        F.max("is_cancelled").alias("cancelled"),
    )


def unpicked_orders(state: DataFrame, max_minutes: int = 45) -> DataFrame:
    """Orders that nobody picked up within ``max_minutes``, with their late pickup if there was one.

    The clock is the latest order time seen.  Cancelled orders are not listed,
    and a late row that shows a pickup in time takes its order off the list.
    """
    deadline = F.col("ordered_at") + F.make_dt_interval(mins=F.lit(max_minutes))
    return state.where(
        F.col("order_id").isNotNull()
        & (deadline < state.select(F.max("last_item_at")).scalar())
        & ~F.col("cancelled")
        & (F.col("first_pickup").isNull() | (F.col("first_pickup") > deadline))
    ).select("order_id", "ordered_at", "first_pickup")


# Schemas of the append sinks.
LEDGER_ROW = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("membership", T.StringType()),
    ]
)
CLEAN_DELIVERY_ROW = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.TimestampNTZType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]
)

# Once a stream has caught up, each sink equals its batch query over the
# whole table; these statements state that result.
STREAM_DINER_INGEST_SQL = "SELECT customer_id, order_date, product_id FROM diner_sales"
STREAM_CLEAN_ORDER_ITEMS_SQL = delivery.CLEAN_ORDER_ITEMS_SQL
STREAM_CLEAN_DELIVERIES_SQL = delivery.CLEAN_DELIVERIES_SQL
STREAM_CUSTOMER_SPEND_SQL = loyalty.CUSTOMER_SPEND_SQL
STREAM_VISIT_DAYS_SQL = loyalty.VISIT_DAYS_SQL
STREAM_RUNNER_DELIVERIES_SQL = delivery.DELIVERIES_PER_RUNNER_SQL
STREAM_DELIVERED_PER_PRODUCT_SQL = delivery.DELIVERED_PER_PRODUCT_SQL
STREAM_HOURLY_ORDER_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, COUNT(pizza_id) AS pizzas,
       COUNT(DISTINCT order_id) AS orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""
STREAM_UNPICKED_ORDERS_SQL = delivery.CLEANED_TABLES_SQL + """,
handled AS (
    SELECT order_id, MIN(pickup_time) AS first_pickup, BOOL_OR(cancellation IS NOT NULL) AS cancelled
    FROM deliveries GROUP BY order_id
),
ordered AS (SELECT order_id, MIN(order_time) AS ordered_at FROM customer_orders GROUP BY order_id)
SELECT order_id, ordered_at, first_pickup
FROM ordered LEFT JOIN handled USING (order_id)
WHERE order_id IS NOT NULL
  AND ordered_at + INTERVAL 45 MINUTE < (SELECT MAX(order_time) FROM customer_orders)
  AND NOT COALESCE(cancelled, FALSE)
  AND (first_pickup IS NULL OR first_pickup > ordered_at + INTERVAL 45 MINUTE)
"""
