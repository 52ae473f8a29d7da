"""The loyalty queries against results worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from mealmetrics import jobs
from mealmetrics.sources.tables import read_tables
from tests.conftest import data_dir
from tests.helpers import assert_same_bag

FIRST = dt.date.min


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request, spark):
    root = data_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    sales, menu, members = (df.collect() for df in read_tables(spark, root, "diner_sales", "menu", "members"))
    products = defaultdict(list)
    for m in menu:
        products[m.product_id].append((m.product_name, m.price))
    joins = defaultdict(list)
    for m in members:
        joins[m.customer_id].append(m.join_date)
    priced = [
        (s.customer_id, s.order_date, name, price)
        for s in sales if s.product_id is not None
        for name, price in products[s.product_id]
    ]
    pairs = [(*p, j) for p in priced if p[0] is not None for j in joins.get(p[0], [])]
    return root, priced, joins, pairs


def totals(rows):
    """Sums per key; None as long as every value is None."""
    out = {}
    for key, value in rows:
        out.setdefault(key, None)
        if value is not None:
            out[key] = (out[key] or 0) + value
    return list(out.items())


def points(price, doubled):
    return None if price is None else price * (20 if doubled else 10)


def extreme(pairs, pick):
    days = defaultdict(list)
    for c, day, *_ in pairs:
        days[c].append(day)
    return {c: pick(d) for c, d in days.items()}


def test_first_purchases(spark, data):
    root, priced, *_ = data
    first = extreme([(c, d or FIRST) for c, d, *_ in priced], min)
    expected = [(c, d, n, 1) for c, d, n, _ in priced if (d or FIRST) == first[c]]
    assert_same_bag(jobs.first_purchases(spark, root).collect(), expected)


def test_favourite_products(spark, data):
    root, priced, *_ = data
    bought = Counter((c, n) for c, _, n, _ in priced)
    named = lambda n, k: k if n is not None else 0
    most = defaultdict(int)
    for (c, n), k in bought.items():
        most[c] = max(most[c], named(n, k))
    expected = [(c, n, k, 1) for (c, n), k in bought.items() if named(n, k) == most[c]]
    assert_same_bag(jobs.favourite_products(spark, root).collect(), expected)


def test_purchases_around_joining(spark, data):
    root, _, _, pairs = data
    dated = [p for p in pairs if p[1] and p[4]]
    since, before = [p for p in dated if p[4] <= p[1]], [p for p in dated if p[4] > p[1]]
    first, last = extreme(since, min), extreme(before, max)
    assert_same_bag(
        jobs.first_member_purchases(spark, root).collect(), [(c, j, n, 1) for c, d, n, _, j in since if d == first[c]]
    )
    assert_same_bag(
        jobs.last_pre_member_purchases(spark, root).collect(),
        {(d, c, j, n, 1) for c, d, n, _, j in before if d == last[c]},
    )


def test_points(spark, data):
    root, priced, _, pairs = data
    sushi = lambda n: n == "sushi"
    assert_same_bag(
        jobs.loyalty_points(spark, root).collect(), totals((c, points(p, sushi(n))) for c, _, n, p in priced)
    )
    assert_same_bag(
        jobs.member_points(spark, root).collect(),
        totals((c, points(p, sushi(n))) for c, d, n, p, j in pairs if d and j and j < d),
    )

    def promoted(days, name, day, join):  # without a join date no purchase is known to lie outside the promotion
        return bool(join) and (join <= day <= join + dt.timedelta(days) or sushi(name))

    assert_same_bag(
        jobs.promo_points(spark, root).collect(),
        totals((c, points(p, promoted(7, n, d, j))) for c, d, n, p, j in pairs if d and d.month == 1),
    )
    assert_same_bag(
        jobs.first_week_points(spark, root).collect(),
        totals((c, points(p, promoted(6, n, d, j))) for c, d, n, p, j in pairs if d),
    )


def test_ledger_and_ranking(spark, data):
    root, priced, joins, _ = data
    ledger = [
        (c, d, n, p, "Y" if j and d and j <= d else "N")
        for c, d, n, p in priced
        for j in (joins.get(c) if c is not None else None) or [None]
    ]
    stored = [tuple(r) for r in jobs.membership_ledger(spark, root).collect()]
    assert_same_bag(stored, ledger)
    order = [(c is not None, c or "", d or FIRST, p is None, -(p or 0)) for c, d, _, p, _ in stored]
    assert order == sorted(order)
    days = defaultdict(set)
    for c, d, _, _, flag in ledger:
        if flag == "Y":
            days[c].add(d)
    rank = {(c, d): i for c, own in days.items() for i, d in enumerate(sorted(own), 1)}
    expected = [(*r, rank[r[0], r[1]] if r[4] == "Y" else None) for r in ledger]
    assert_same_bag(jobs.member_purchase_ranking(spark, root).collect(), expected)
