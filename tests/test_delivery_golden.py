"""Delivery metrics on the sample orders, with results worked out by hand."""

from __future__ import annotations

import pytest

from mealmetrics.plans import delivery
from tests.fixtures import delivery_tables
from tests.helpers import assert_same_bag


@pytest.fixture(scope="module")
def cleaned(spark):
    orders, deliveries, names = delivery_tables(spark)
    return delivery.clean_order_items(orders), delivery.clean_deliveries(deliveries), names


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_rows_and_clears_placeholders(cleaned):
    items, deliveries, _ = cleaned
    assert items.count() == 14 and deliveries.count() == 10
    excl = sorted(r.order_id for r in items.where("exclusions IS NOT NULL").collect())
    extra = sorted(r.order_id for r in items.where("extras IS NOT NULL").collect())
    assert excl == [4, 4, 4, 9, 10] and extra == [5, 7, 9, 10]
    cancelled = deliveries.where("cancellation IS NOT NULL").collect()
    assert sorted(r.order_id for r in cancelled) == [6, 9]
    assert all(r.pickup_time is None and r.distance is None and r.duration is None for r in cancelled)
    assert deliveries.where("pickup_time IS NULL").count() == 2


def test_counts(cleaned):
    items, deliveries, names = cleaned
    assert rows(delivery.items_ordered(items)) == [(14,)]
    assert rows(delivery.unique_orders(items)) == [(10,)]
    assert_same_bag(rows(delivery.deliveries_per_runner(deliveries)), [(1, 4), (2, 3), (3, 1)])
    assert_same_bag(
        rows(delivery.delivered_per_product(items, deliveries, names)),
        [("Meatlovers", 9), ("Vegetarian", 3)],
    )


def test_customer_product_counts(cleaned):
    items, _, names = cleaned
    expected = [(101, 1, 2), (102, 1, 2), (103, 1, 3), (104, 0, 3), (105, 1, 0)]
    assert_same_bag(rows(delivery.customer_product_counts(items, names)), expected)


def test_largest_delivered_order(cleaned):
    assert rows(delivery.largest_delivered_orders(*cleaned)) == [(4, 3)]


def test_change_counts(cleaned):
    items, deliveries, _ = cleaned
    expected = [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert_same_bag(rows(delivery.delivered_change_counts(items, deliveries)), expected)
    assert rows(delivery.delivered_with_both_changes(items, deliveries)) == [(1,)]


def test_time_of_day_volumes(cleaned):
    items, _, _ = cleaned
    assert rows(delivery.volume_by_hour(items)) == [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert_same_bag(
        rows(delivery.volume_by_day_of_month(items)),
        [(1, 2), (2, 2), (4, 3), (8, 3), (9, 1), (10, 1), (11, 2)],
    )
    assert_same_bag(
        rows(delivery.volume_by_weekday(items)),
        [("Wednesday", 5, 5), ("Thursday", 2, 3), ("Friday", 1, 1), ("Saturday", 2, 5)],
    )


def test_volumes_sum_to_items(cleaned):
    items, _, _ = cleaned
    assert sum(r[1] for r in rows(delivery.volume_by_hour(items))) == 14
    assert sum(r[1] for r in rows(delivery.volume_by_day_of_month(items))) == 14
