"""The two small sample datasets the loyalty and delivery questions were first posed on,
as DataFrames with the production schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mealmetrics.sources import schemas


def _d(month: int, day: int, year: int = 2021) -> dt.date:
    return dt.date(year, month, day)


SALES_ROWS = [
    ("A", _d(1, 1), 1), ("A", _d(1, 1), 2), ("A", _d(1, 7), 2), ("A", _d(1, 10), 3),
    ("A", _d(1, 11), 3), ("A", _d(1, 11), 3),
    ("B", _d(1, 1), 2), ("B", _d(1, 2), 2), ("B", _d(1, 4), 1), ("B", _d(1, 11), 1),
    ("B", _d(1, 16), 3), ("B", _d(2, 1), 3),
    ("C", _d(1, 1), 3), ("C", _d(1, 1), 3), ("C", _d(1, 7), 3),
]
MENU_ROWS = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBER_ROWS = [("A", _d(1, 7)), ("B", _d(1, 9))]


def diner_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame(SALES_ROWS, schemas.DINER_SALES),
        spark.createDataFrame(MENU_ROWS, schemas.MENU),
        spark.createDataFrame(MEMBER_ROWS, schemas.MEMBERS),
    )


def _t(month: int, day: int, clock: str) -> dt.datetime:
    h, m, s = (int(x) for x in clock.split(":"))
    return dt.datetime(2020, month, day, h, m, s)


# (order, customer, time, [(pizza, exclusions, extras)], runner, pickup, distance, duration, cancellation)
ORDERS = [
    (1, 101, _t(1, 1, "18:05:02"), [(1, "", "")], 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 101, _t(1, 1, "19:00:52"), [(1, "", "")], 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 102, _t(1, 2, "23:51:23"), [(1, "", ""), (2, "", None)], 1, "2020-01-03 00:12:37", "13.4km",
     "20 mins", None),
    (4, 103, _t(1, 4, "13:23:46"), [(1, "4", ""), (1, "4", ""), (2, "4", "")], 2, "2020-01-04 13:53:03",
     "23.4", "40", None),
    (5, 104, _t(1, 8, "21:00:29"), [(1, "null", "1")], 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 101, _t(1, 8, "21:03:13"), [(2, "null", "null")], 3, "null", "null", "null",
     "Restaurant Cancellation"),
    (7, 105, _t(1, 8, "21:20:29"), [(2, "null", "1")], 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 102, _t(1, 9, "23:54:33"), [(1, "null", "null")], 2, "2020-01-10 00:15:02", "23.4 km",
     "15 minute", "null"),
    (9, 103, _t(1, 10, "11:22:59"), [(1, "4", "1, 5")], 2, "null", "null", "null",
     "Customer Cancellation"),
    (10, 104, _t(1, 11, "18:34:49"), [(1, "null", "null"), (1, "2, 6", "1, 4")], 1,
     "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]
NAME_ROWS = [(1, "Meatlovers"), (2, "Vegetarian")]


def delivery_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    items = [
        (order, customer, pizza, excl, extra, time)
        for order, customer, time, lines, *_ in ORDERS
        for pizza, excl, extra in lines
    ]
    deliveries = [(o[0], o[4], o[5], o[6], o[7], o[8]) for o in ORDERS]
    return (
        spark.createDataFrame(items, schemas.CUSTOMER_ORDERS),
        spark.createDataFrame(deliveries, schemas.RUNNER_ORDERS),
        spark.createDataFrame(NAME_ROWS, schemas.PIZZA_NAMES),
    )
