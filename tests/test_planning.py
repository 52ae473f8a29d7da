"""The planning reports against results worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from mealmetrics import jobs
from mealmetrics.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same_bag

MISSING = (None, "", "null", "NaN")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request):
    path = data_dir(request.param)
    if not os.path.exists(f"{path}/pizza_prices.parquet"):
        pytest.skip(f"{path} has no prices")
    return path


def test_delivery_fee_revenue(spark, root):
    items, runs, prices = (read_table(spark, root, t).collect() for t in ("customer_orders", "runner_orders", "pizza_prices"))
    good = [r for r in runs if r.cancellation in MISSING]
    delivered = Counter(r.order_id for r in good if r.order_id is not None)
    listed = defaultdict(list)
    for p in prices:
        if p.pizza_id is not None and p.price is not None:
            listed[p.pizza_id].append(p.price)
    sold = [price for i in items for _ in range(delivered[i.order_id]) for price in listed.get(i.pizza_id, [])]
    read = [re.fullmatch(r"\s*([0-9]+(\.[0-9]+)?)\s*(km)?\s*", r.distance or "", re.I) for r in good]
    km = sum(float(m[1]) for m in read if m)
    net = sum(sold) - 0.3 * km
    (got,) = jobs.delivery_fee_revenue(spark, root).collect()
    assert (got.pizzas, got.pizza_revenue) == (len(sold), sum(sold))
    assert tuple(got)[2:] == pytest.approx((km, 0.3 * km, net, net / len(sold)))


def test_customer_retention(spark, root):
    months = defaultdict(set)
    for s in read_table(spark, root, "diner_sales").collect():
        if s.customer_id is not None and s.order_date:
            months[s.customer_id].add(s.order_date.replace(day=1))
    every = sorted({m for own in months.values() for m in own})
    cohorts = defaultdict(list)
    for own in months.values():
        cohorts[min(own)].append(own)
    expected, month = [], every[0]
    while month <= every[-1]:
        for cohort, members in cohorts.items():
            if cohort <= month:
                active = sum(month in own for own in members)
                expected.append((cohort, month, len(members), active, active / len(members)))
        month = (month + dt.timedelta(days=31)).replace(day=1)
    assert_same_bag(jobs.customer_retention(spark, root).collect(), expected)


def test_peak_deliveries(spark, root):
    changes = defaultdict(Counter)
    for r in read_table(spark, root, "runner_orders").collect():
        minutes = re.fullmatch(r" *([0-9]+) *(min|mins|minute|minutes)? *", r.duration or "", re.I)
        if r.cancellation in MISSING and minutes and re.fullmatch(r"[0-9]{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", r.pickup_time or ""):
            try:
                start = dt.datetime.fromisoformat(r.pickup_time)
            except ValueError:
                continue
            end = start + dt.timedelta(minutes=int(minutes[1]))
            while start < end:
                midnight = dt.datetime.combine(start.date() + dt.timedelta(days=1), dt.time())
                changes[start.date()][start] += 1
                changes[start.date()][min(end, midnight)] -= 1
                start = midnight
    expected = []
    for day, own in changes.items():
        level, best = 0, (0, None)
        for at in sorted(own):
            level += own[at]
            if level > best[0]:
                best = (level, at)
        expected.append((day, *best))
    assert_same_bag(jobs.peak_deliveries(spark, root).collect(), expected)
