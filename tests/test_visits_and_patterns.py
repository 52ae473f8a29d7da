"""Visit reports, overlapping deliveries and purchase patterns against brute force."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mealmetrics import jobs
from mealmetrics.plans import patterns, return_chance, visits
from mealmetrics.plans.overlaps import overlapping_deliveries
from mealmetrics.sources import schemas
from mealmetrics.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.001"])


def visit_days(rows) -> dict[str, list[dt.date]]:
    days = defaultdict(set)
    for r in rows:
        if r.customer_id is not None and r.order_date is not None:
            days[r.customer_id].add(r.order_date)
    return {c: sorted(d) for c, d in days.items()}


@FOLDERS
def test_waits_for_the_next_visit(spark, folder):
    days = visit_days(read_table(spark, data_dir(folder), "diner_sales").collect())
    ended = Counter((b - a).days for d in days.values() for a, b in zip(d, d[1:]))
    latest = max(d[-1] for d in days.values())
    lasted = ended + Counter((latest - d[-1]).days for d in days.values())
    expected, away = {}, 1.0
    for wait in sorted(ended):
        at_risk = sum(n for w, n in lasted.items() if w >= wait)
        away *= 1 - ended[wait] / at_risk
        expected[wait] = (at_risk, ended[wait], pytest.approx(away, abs=1e-12))
    got = {r.days: (r.at_risk, r.returned, r.still_away) for r in jobs.time_to_next_visit(spark, data_dir(folder)).collect()}
    assert got == expected


@FOLDERS
def test_active_customers_of_any_period(spark, folder, scratch_dir):
    sales = read_table(spark, data_dir(folder), "diner_sales")
    days = visit_days(sales.collect())
    first, last = min(d[0] for d in days.values()), max(d[-1] for d in days.values())
    got = {r.day: r.active_customers for r in jobs.rolling_active_customers(spark, data_dir(folder)).collect()}
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    sets = defaultdict(set)
    for customer, visited in days.items():
        for day in visited:
            sets[day].add(customer)
    for day, estimate in got.items():
        exact = len(set().union(*[sets[day - dt.timedelta(days=i)] for i in range(30)]))
        assert abs(estimate - exact) <= 0.05 * exact
    # late purchases change the sketches of their own days, and once only
    middle = first + (last - first) / 2
    late = F.crc32(F.col("customer_id").cast("binary")) % 5 == 0
    visits.store_daily_customers(sales.where(~late), scratch_dir)
    for _ in range(2):
        stored = visits.add_late_purchases(sales.where(late), scratch_dir, "late")
    exact = len({c for c, visited in days.items() if any(first < d <= middle for d in visited)})
    assert abs(visits.active_customers(stored, first + dt.timedelta(days=1), middle) - exact) <= 0.05 * exact
    assert stored.count() == sum(map(bool, sets.values()))


def test_overlapping_deliveries(spark):
    # made-up deliveries of two couriers, one very busy, some past midnight, at equal times or without length
    rnd, start = random.Random(8), dt.datetime(2024, 1, 1, 20)
    rows = []
    for i in range(700):
        when = start + dt.timedelta(minutes=rnd.randrange(4_000))
        rows.append((rnd.choice([None, i, i % 40]), rnd.choice([1, 1, 1, 2, None]), str(when), "5", rnd.choice(["0", "9 mins", "30", "2000", "x"]), None))
    rows += rows[:50]
    runs = set()
    for order, runner, when, _, minutes, _ in rows:
        if runner is not None and minutes != "x":
            runs.add((order, runner, dt.datetime.fromisoformat(when), int(minutes.split()[0])))
    expected = set()
    for run in runs:
        end = run[2] + dt.timedelta(minutes=run[3])
        others = [o for o in runs if o != run and o[1] == run[1] and o[3] and run[3] and o[2] < end and run[2] < o[2] + dt.timedelta(minutes=o[3])]
        expected.add((*run, len(others)))
    got = [tuple(r) for r in overlapping_deliveries(spark.createDataFrame(rows, schemas.RUNNER_ORDERS)).collect()]
    assert len(got) == len(runs) and set(got) == expected


@FOLDERS
def test_topping_rules(spark, folder):
    requests = []
    for r in read_table(spark, data_dir(folder), "customer_orders").collect():
        entries = [e.strip(" ") for e in (r.extras or "").split(",")]
        ids = frozenset(int(e) for e in entries if re.fullmatch("[0-9]{1,9}", e))
        requests += [ids] if ids else []
    counts = Counter(frozenset(c) for ids in requests for n in range(1, 1 + min(len(ids), 4)) for c in combinations(ids, n))
    expected = {}
    for ids, n in counts.items():
        if len(ids) > 1 and n / len(requests) >= 0.02:
            for one in ids:
                share = n / counts[ids - {one}]
                lift = share / (counts[frozenset([one])] / len(requests))
                expected[", ".join(map(str, sorted(ids - {one}))), one] = (n, pytest.approx(share), pytest.approx(lift))
    orders = read_table(spark, data_dir(folder), "customer_orders")
    got = {(r.given, r.suggested): tuple(r[2:]) for r in patterns.extra_topping_rules(orders, 0.02).collect()}
    assert got == expected
    assert patterns.extra_topping_rules(orders.limit(0)).count() == 0


def test_product_sequences(spark):
    rnd, first = random.Random(6), dt.date(2024, 1, 1)
    menu = spark.createDataFrame([(i, f"p{i % 5}", 5) for i in range(6)] + [(9, None, 1)], schemas.MENU)
    rows = [(f"c{c}", first + dt.timedelta(days=rnd.randrange(6)), rnd.randrange(10)) for c in range(60) for _ in range(12)]
    histories = defaultdict(lambda: defaultdict(set))
    for customer, day, product in rows:
        if product < 6:
            histories[customer][day].add(f"p{product % 5}")

    def has(history, names) -> bool:
        days = iter(sorted(history))
        return all(any(name in history[day] for day in days) for name in names)

    counts, level = {(): len(histories)}, [()]
    while level:
        longer = {(*s, f"p{i}"): 0 for s in level for i in range(5)}
        found = {s: sum(has(h, s) for h in histories.values()) for s in longer}
        level = [s for s, n in found.items() if n / len(histories) >= 0.1]
        counts |= {s: found[s] for s in level}
    expected = {s: (n, pytest.approx(n / counts[s[:-1]])) for s, n in counts.items() if len(s) > 1}
    sales = spark.createDataFrame(rows, schemas.DINER_SALES)
    got = {tuple(r.products): (r.customers, r.follow_share) for r in patterns.product_sequences(sales, menu).collect()}
    assert got == expected
    assert max(map(len, got)) > 2
    assert patterns.product_sequences(sales.limit(0), menu).count() == 0


@pytest.mark.parametrize("day", [dt.date(2023, 6, 1), dt.date(2024, 9, 15)])
def test_return_chance_on_held_out_days(spark, day):
    sales = read_table(spark, data_dir("sf0.01"), "diner_sales")
    days = visit_days(sales.collect())
    got = return_chance.customer_return_chance(sales.where(F.col("order_date") <= F.lit(day))).collect()
    latest = max(d for visited in days.values() for d in visited if d <= day)
    assert len(got) == sum(visited[0] <= day for visited in days.values())
    came = {r.customer_id: any(0 < (d - latest).days <= 30 for d in days[r.customer_id]) for r in got}
    share = sum(came.values()) / len(came)
    error = sum((r.return_chance - came[r.customer_id]) ** 2 for r in got)
    assert error <= 0.75 * sum((share - c) ** 2 for c in came.values())
    one = return_chance.customer_return_chance(sales.where("customer_id is not null and order_date is not null").limit(1))
    assert [r.return_chance for r in one.collect()] == [0.5]
    assert return_chance.customer_return_chance(sales.limit(0)).count() == 0
