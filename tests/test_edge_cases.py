"""Edge cases the sample data never reaches: ties, repeats, NULLs and dirty text."""

from __future__ import annotations

import datetime as dt

from mealmetrics.plans import delivery, delivery_reports, diner_reports
from mealmetrics.sources import schemas
from tests.helpers import assert_same_bag

D = dt.date


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_placeholders_per_column(spark):
    # Made-up order rows exercising every placeholder spelling.
    items = df(
        spark,
        [(1, 1, 1, "NaN", "NaN", None), (1, 1, 1, " ", " ", None), (1, 1, 1, "NULL", "NULL", None),
         (1, 1, 1, "null", "null", None), (1, 1, 1, "", "", None)],
        schemas.CUSTOMER_ORDERS,
    )
    cleaned = delivery.clean_order_items(items).collect()
    assert [r.exclusions for r in cleaned] == ["NaN", " ", "NULL", None, None]
    assert [r.extras for r in cleaned] == [None, " ", "NULL", None, None]


def test_malformed_pickup_time_is_null_but_still_delivered(spark):
    deliveries = df(
        spark,
        [(1, 1, "2023-02-30 10:00:00", "1km", "1", None), (2, 1, "24/03/2023 18:00", "1", "1", "NaN"),
         (3, 1, "2023-07-14T20:15:00", "1", "1", ""), (4, 1, "2023-07-14 20:15:00\n", "1", "1", None)],
        schemas.RUNNER_ORDERS,
    )
    cleaned = delivery.clean_deliveries(deliveries).orderBy("order_id").collect()
    assert [r.pickup_time for r in cleaned] == [None, None, dt.datetime(2023, 7, 14, 20, 15), None]
    assert rows(delivery.deliveries_per_runner(delivery.clean_deliveries(deliveries))) == [(1, 4)]


def test_unlisted_products_give_zero_counts(spark):
    items = df(spark, [(1, 7, 3, None, None, None)], schemas.CUSTOMER_ORDERS)
    names = df(spark, [(3, "Hawaiian")], schemas.PIZZA_NAMES)
    assert rows(delivery.customer_product_counts(items, names)) == [(7, 0, 0)]


def test_unknown_pizza_is_counted_only_where_names_are_not_needed(spark):
    items = delivery.clean_order_items(df(spark, [(1, 7, 99, "4", None, None)], schemas.CUSTOMER_ORDERS))
    deliveries = delivery.clean_deliveries(df(spark, [(1, 1, "null", "null", "null", None)],
                                              schemas.RUNNER_ORDERS))
    names = df(spark, [(3, "Hawaiian")], schemas.PIZZA_NAMES)
    assert rows(delivery.items_ordered(items)) == [(1,)]
    assert rows(delivery.delivered_change_counts(items, deliveries)) == [(7, 1, 0)]
    assert rows(delivery.delivered_per_product(items, deliveries, names)) == []
    assert rows(delivery.largest_delivered_orders(items, deliveries, names)) == []


def test_repeated_delivery_rows_double_their_items(spark):
    items = delivery.clean_order_items(df(spark, [(1, 7, 3, None, None, None)] * 2, schemas.CUSTOMER_ORDERS))
    deliveries = delivery.clean_deliveries(df(spark, [(1, 1, "null", "null", "null", None)] * 2,
                                              schemas.RUNNER_ORDERS))
    names = df(spark, [(3, "Hawaiian")], schemas.PIZZA_NAMES)
    assert rows(delivery.delivered_per_product(items, deliveries, names)) == [("Hawaiian", 4)]
    assert rows(delivery.delivered_with_both_changes(items, deliveries)) == [(0,)]


def test_empty_inputs(spark):
    items = delivery.clean_order_items(df(spark, [], schemas.CUSTOMER_ORDERS))
    deliveries = delivery.clean_deliveries(df(spark, [], schemas.RUNNER_ORDERS))
    assert rows(delivery.items_ordered(items)) == [(0,)]
    assert rows(delivery.unique_orders(items)) == [(0,)]
    assert rows(delivery.delivered_with_both_changes(items, deliveries)) == [(0,)]
    assert rows(delivery.volume_by_hour(items)) == []


def test_visit_streaks_pick_longest_then_earliest(spark):
    dates = [D(2024, 1, d) for d in (1, 2, 3, 10, 11, 12, 20)]
    sales = df(spark, [("A", x, 1) for x in dates] + [("A", D(2024, 1, 2), 1), ("B", None, 1)],
               schemas.DINER_SALES)
    assert rows(diner_reports.visit_streaks(sales)) == [("A", 3, D(2024, 1, 1))]


def test_product_affinity_counts_baskets_once(spark):
    sales = df(
        spark,
        [("A", D(2024, 1, 1), 1), ("A", D(2024, 1, 1), 1), ("A", D(2024, 1, 1), 2), ("A", D(2024, 1, 1), 3),
         ("B", D(2024, 1, 1), 2), ("B", D(2024, 1, 1), 1), ("C", None, 1), ("C", None, 2)],
        schemas.DINER_SALES,
    )
    menu = df(spark, [(1, "a", 1), (2, "b", 1), (3, "c", 1)], schemas.MENU)
    assert_same_bag(rows(diner_reports.product_affinity(sales, menu)),
                    [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)])


def test_order_fact_outer_pairs(spark):
    items = delivery.clean_order_items(
        df(spark, [(1, 7, 3, None, None, None), (2, 7, 9, None, None, None)], schemas.CUSTOMER_ORDERS)
    )
    deliveries = delivery.clean_deliveries(
        df(spark, [(1, 5, "null", "null", "null", "Cancelled by customer"), (1, 6, "null", "null", "null", None)],
           schemas.RUNNER_ORDERS)
    )
    names = df(spark, [(3, "Hawaiian")], schemas.PIZZA_NAMES)
    fact = delivery_reports.order_fact(items, deliveries, names)
    got = sorted((r.order_id, r.runner_id, r.pizza_name, r.delivered) for r in fact.collect())
    assert got == [(1, 5, "Hawaiian", False), (1, 6, "Hawaiian", True), (2, None, None, False)]
