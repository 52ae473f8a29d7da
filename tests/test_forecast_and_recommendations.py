"""The demand forecast and the product suggestions: laws, and accuracy on rows held back."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mealmetrics.plans.forecast import pizza_demand_forecast
from mealmetrics.plans.recommendations import product_recommendations
from mealmetrics.sources import schemas
from mealmetrics.sources.tables import read_table, read_tables
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)


def errors(spark, orders, midnight: dt.datetime) -> tuple[float, float]:
    """Mean squared errors of the forecast and of the hourly mean over the 28 days from ``midnight`` on."""
    past = orders.where(F.col("order_time") < F.lit(midnight).cast("timestamp_ntz"))
    forecast = {r.hour_start: r.expected_pizzas for r in pizza_demand_forecast(past).collect()}
    assert sorted(forecast) == [midnight + i * HOUR for i in range(672)] and min(forecast.values()) >= 0
    times = [r.order_time for r in orders.where("pizza_id is not null and order_time is not null").collect()]
    demand = Counter(t.replace(minute=0, second=0, microsecond=0) for t in times)
    by_hour = Counter(t.hour for t in times if t < midnight)
    days = (midnight - min(times)).days + 1
    ahead = [(demand[h], forecast[h], by_hour[h.hour] / days) for h in forecast]
    return sum((d - f) ** 2 for d, f, _ in ahead) / 672, sum((d - m) ** 2 for d, _, m in ahead) / 672


@pytest.mark.parametrize("midnight", [dt.datetime(2024, 3, 4), dt.datetime(2024, 12, 1)])
def test_forecast_is_as_good_as_the_hourly_mean_on_held_out_weeks(spark, midnight):
    ours, mean = errors(spark, read_table(spark, data_dir("sf0.01"), "customer_orders"), midnight)
    assert ours <= 1.1 * mean


def test_forecast_learns_weekdays_and_fills_empty_hours(spark):
    # made-up orders: Fridays and Saturdays at 19 h are busy, other days at 12 h are quiet
    first, rows = dt.datetime(2023, 1, 1), []
    for day in range(430):
        when = first + dt.timedelta(days=day)
        busy = when.weekday() in (4, 5)
        rows += [(day, 1, 1, None, None, when.replace(hour=19 if busy else 12, minute=i)) for i in range(9 if busy else 2)]
    random.Random(1).shuffle(rows)
    orders = spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS)
    ours, mean = errors(spark, orders, first + dt.timedelta(days=400))
    assert ours < 0.05 * mean
    assert pizza_demand_forecast(orders.limit(0)).count() == 0
    assert pizza_demand_forecast(orders.limit(1)).count() == 672
    unnamed = spark.createDataFrame([(1, 1, None, None, None, first)], schemas.CUSTOMER_ORDERS)
    assert {r.expected_pizzas for r in pizza_demand_forecast(unnamed).collect()} == {0.0}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_suggestions_are_unbought_names_in_order(spark, folder):
    sales, menu = read_tables(spark, data_dir(folder), "diner_sales", "menu")
    names, bought = defaultdict(set), defaultdict(set)
    for m in menu.collect():
        if m.product_name is not None and m.product_id is not None:
            names[m.product_id].add(m.product_name)
    listed = {m.product_name for m in menu.collect()} - {None}
    for s in sales.collect():
        if s.customer_id is not None and s.product_id in names:
            bought[s.customer_id] |= names[s.product_id]
    got = defaultdict(list)
    for r in product_recommendations(sales, menu).orderBy("rank").collect():
        got[r.customer_id].append((r["rank"], r.product_name, r.score))
    assert set(got) == {c for c, b in bought.items() if b != listed}
    for customer, rows in got.items():
        missing = listed - bought[customer]
        assert [r[0] for r in rows] == list(range(1, min(5, len(missing)) + 1))
        assert len({r[1] for r in rows} & missing) == len(rows)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


def test_suggestions_keep_to_what_similar_customers_buy(spark):
    # made-up purchases: two groups of customers, each buying from its own half of the menu; one buys everything
    rnd, day = random.Random(4), dt.date(2024, 1, 1)
    menu = spark.createDataFrame([(i, f"p{i:02}", 5) for i in range(20)], schemas.MENU)
    rows = [(f"c{c}", day, 10 * (c % 2) + rnd.randrange(10)) for c in range(600) for _ in range(9)]
    rows += [("house", day, i) for i in range(20)]
    sales = spark.createDataFrame(rows, schemas.DINER_SALES)
    bought = defaultdict(set)
    for customer, _, product in rows:
        bought[customer].add(product)
    got = defaultdict(list)
    for r in product_recommendations(sales, menu).orderBy("rank").collect():
        got[r.customer_id].append(int(r.product_name[1:]))
    assert "house" not in got
    for customer, products in got.items():
        own = min(5, 10 - len(bought[customer]))
        assert {p // 10 for p in products[:own]} <= {int(customer[1:]) % 2}
