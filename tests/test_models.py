"""Model queries: held-out accuracy on rows with a planted signal, and stable segments."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mealmetrics.plans import risk, segments
from mealmetrics.sources import schemas


def test_cancellation_risk_learns_a_planted_signal(spark):
    # Made-up orders: courier 3 cancels most of its orders, couriers 1 and 2 rarely.
    rng = random.Random(5)
    items, deliveries = [], []
    start = dt.datetime(2024, 1, 1, 11, 0, 0)
    for order in range(1, 3001):
        runner = rng.choice([1, 2, 3])
        when = start + dt.timedelta(minutes=53 * order)
        cancelled = rng.random() < (0.8 if runner == 3 else 0.05)
        for _ in range(rng.randint(1, 3)):
            items.append((order, rng.randint(1, 200), 1, "", "", when))
        if order % 97:  # a few orders never get a delivery row
            deliveries.append(
                (order, runner, "null", "null", "null", "Cancelled by customer" if cancelled else None)
            )
    orders = spark.createDataFrame(items, schemas.CUSTOMER_ORDERS)
    runs = spark.createDataFrame(deliveries, schemas.RUNNER_ORDERS)
    scored = risk.cancellation_risk(orders, runs).cache()
    assert scored.count() == 3000
    assert scored.where("cancel_probability < 0 OR cancel_probability > 1").count() == 0
    assert scored.where("split = 'unlabelled'").count() == 3000 - len(deliveries)
    holdout = scored.where("split = 'holdout'").select(
        F.col("cancelled").cast("double").alias("label"), F.col("cancel_probability").alias("score")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(holdout)
    assert auc > 0.85


def test_segments_cover_every_customer_and_order_by_spend(spark):
    # Made-up purchases: a few heavy spenders and many light ones.
    sales, day = [], dt.date(2024, 1, 1)
    for c in range(60):
        heavy = c < 10
        for v in range(40 if heavy else 2):
            sales.append((f"C{c:03d}", day + dt.timedelta(days=v * (1 if heavy else 20)), 1 if heavy else 2))
    sales.append((None, None, 2))
    sales_df = spark.createDataFrame(sales, schemas.DINER_SALES)
    menu = spark.createDataFrame([(1, "feast", 50), (2, "tea", 2)], schemas.MENU)
    members = spark.createDataFrame([("C000", day)], schemas.MEMBERS)
    first = segments.customer_segments(sales_df, menu, members, k=3)
    second = segments.customer_segments(sales_df, menu, members, k=3)
    got = {r.customer_id: r.segment for r in first.collect()}
    assert len(got) == 61
    assert got == {r.customer_id: r.segment for r in second.collect()}
    spend = first.groupBy("segment").agg(F.avg(F.coalesce("total_spent", F.lit(0))).alias("s"))
    ordered = [r.s for r in spend.orderBy("segment").collect()]
    assert ordered == sorted(ordered)
    heavy = {got[f"C{c:03d}"] for c in range(1, 10)}
    assert len(heavy) == 1
    assert heavy.pop() > max(got[f"C{c:03d}"] for c in range(10, 60))


@pytest.mark.parametrize("orders", [0, 1, 40])
def test_cancellation_risk_without_both_outcomes(spark, orders):
    # made-up orders of one day, all delivered
    noon = dt.datetime(2024, 1, 1, 12)
    items = spark.createDataFrame([(i, i, 1, None, None, noon) for i in range(orders)], schemas.CUSTOMER_ORDERS)
    runs = spark.createDataFrame([(i, 1, "null", "5km", "9 mins", None) for i in range(orders)], schemas.RUNNER_ORDERS)
    got = [r.cancel_probability for r in risk.cancellation_risk(items, runs).collect()]
    assert got == [1 / (orders + 2)] * orders


@pytest.mark.parametrize("customers, expected", [(0, 0), (1, 1), (2, 2), (3, 3)])
def test_fewer_customers_than_segments(spark, customers, expected):
    rows = [(f"c{c}", dt.date(2024, 1, 1 + day), 1) for c in range(customers) for day in range(1 + 5 * c)]
    sales = spark.createDataFrame(rows, schemas.DINER_SALES)
    menu = spark.createDataFrame([(1, "ramen", 12)], schemas.MENU)
    members = spark.createDataFrame([], schemas.MEMBERS)
    got = segments.customer_segments(sales, menu, members).collect()
    assert len(got) == customers and len({r.segment for r in got}) == expected
