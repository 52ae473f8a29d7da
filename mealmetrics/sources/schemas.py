"""Declared schemas of the nine raw tables.

No table declares a key or NOT NULL, so every field is nullable and no
uniqueness is assumed anywhere.  Reads apply these schemas instead of
inferring one, so a file with a drifted type fails at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DINER_SALES = _schema(
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("product_id", T.IntegerType()),
)
MENU = _schema(
    ("product_id", T.IntegerType()),
    ("product_name", T.StringType()),
    ("price", T.IntegerType()),
)
MEMBERS = _schema(
    ("customer_id", T.StringType()),
    ("join_date", T.DateType()),
)
RUNNERS = _schema(
    ("runner_id", T.LongType()),
    ("registration_date", T.DateType()),
)
CUSTOMER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("pizza_id", T.IntegerType()),
    ("exclusions", T.StringType()),
    ("extras", T.StringType()),
    ("order_time", T.TimestampNTZType()),
)
RUNNER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("pickup_time", T.StringType()),
    ("distance", T.StringType()),
    ("duration", T.StringType()),
    ("cancellation", T.StringType()),
)
PIZZA_NAMES = _schema(
    ("pizza_id", T.IntegerType()),
    ("pizza_name", T.StringType()),
)
PIZZA_RECIPES = _schema(
    ("pizza_id", T.IntegerType()),
    ("toppings", T.StringType()),
)
PIZZA_PRICES = _schema(
    ("pizza_id", T.LongType()),
    ("price", T.IntegerType()),
)
PIZZA_TOPPINGS = _schema(
    ("topping_id", T.IntegerType()),
    ("topping_name", T.StringType()),
)

DINER_TABLES = {
    "diner_sales": DINER_SALES,
    "menu": MENU,
    "members": MEMBERS,
}
DELIVERY_TABLES = {
    "runners": RUNNERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}
ALL_TABLES = {**DINER_TABLES, **DELIVERY_TABLES, "pizza_prices": PIZZA_PRICES}
