"""Approximate queries checked against exact answers computed by brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mealmetrics.operators.joins import priced_purchases
from mealmetrics.plans import approx
from mealmetrics.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(spark, request):
    root = data_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    return {t: read_table(spark, root, t) for t in ("diner_sales", "menu", "customer_orders")}


def within(estimate, exact, rel, exact_below):
    if exact < exact_below:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


def test_unique_orders(tables):
    est = approx.approx_unique_orders(tables["customer_orders"]).first()[0]
    exact = tables["customer_orders"].select("order_id").where("order_id IS NOT NULL").distinct().count()
    assert within(est, exact, 0.05, 1000)


def test_daily_distinct_customers(tables):
    sales = tables["diner_sales"]
    est = approx.approx_daily_distinct_customers(sales)
    exact = (
        sales.where("order_date IS NOT NULL").groupBy("order_date")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    got = est.join(exact, "order_date", "full").collect()
    assert len(got) == exact.count()
    for r in got:
        assert within(r.customers, r.exact, 0.05, 100)


def test_top_products_bounds(tables):
    sales, menu = tables["diner_sales"], tables["menu"]
    priced = priced_purchases(sales, menu)
    n = priced.count()
    true = {r[0]: r[1] for r in priced.where("product_name IS NOT NULL").groupBy("product_name").count().collect()}
    got = {r.product_name: r.est_purchases for r in approx.approx_top_products(sales, menu).collect()}
    assert len(got) <= 10
    for name, est in got.items():
        assert abs(est - true[name]) <= 0.001 * n
    kth = sorted(true.values(), reverse=True)[min(9, len(true) - 1)]
    for name, count in true.items():
        if count > kth + 0.002 * n:
            assert name in got
