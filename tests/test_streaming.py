"""Streams fed in several files and restarted midway equal their batch queries."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from mealmetrics.plans import delivery
from mealmetrics.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS
from mealmetrics.sources.tables import read_table
from mealmetrics.streaming import flows
from mealmetrics.streaming.io import current_state, run_append, run_upserts, stream_table
from tests.conftest import data_dir
from tests.helpers import assert_same_bag


@pytest.fixture(scope="module")
def root():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def land(df, folder, parts):
    """Append ``df`` to a landing folder as ``parts`` new files."""
    df.repartition(parts).write.mode("append").parquet(folder)


def halves(df):
    first, second = df.randomSplit([0.5, 0.5], seed=11)
    return first, second


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_deliveries_match_items_whichever_arrives_first(spark, root, scratch_dir):
    items = read_table(spark, root, "customer_orders")
    deliveries = read_table(spark, root, "runner_orders")
    names = read_table(spark, root, "pizza_names")
    item_landing, delivery_landing = f"{scratch_dir}/items", f"{scratch_dir}/deliveries"
    early_items, late_items = halves(items)
    # Phase one: every delivery row but only half of the items.
    land(deliveries, delivery_landing, 2)
    land(early_items, item_landing, 2)
    matched, sink = f"{scratch_dir}/matched", f"{scratch_dir}/sink"

    def run():
        pairs = flows.delivered_item_pairs(
            stream_table(spark, item_landing, "customer_orders", max_files_per_trigger=1),
            stream_table(spark, delivery_landing, "runner_orders", max_files_per_trigger=1),
        )
        run_append(pairs, matched, f"{scratch_dir}/checkpoint_match")
        updates = flows.delivered_per_product_updates(
            spark.readStream.schema(flows.DELIVERED_ITEM).parquet(matched), names
        )
        run_upserts(updates, sink, f"{scratch_dir}/checkpoint_count", ["pizza_name"], buckets=4)

    run()
    land(late_items, item_landing, 2)
    run()
    got = current_state(spark, sink, flows.DELIVERED_PER_PRODUCT_STATE)
    expected = delivery.delivered_per_product(
        delivery.clean_order_items(items), delivery.clean_deliveries(deliveries), names
    )
    assert_same_bag(rows(got), rows(expected))


def test_hourly_volume_counts_late_rows(spark, root, scratch_dir):
    items = read_table(spark, root, "customer_orders")
    landing = f"{scratch_dir}/items"
    first, second = halves(items)
    land(first, landing, 2)
    sink, checkpoint = f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"

    def run():
        source = stream_table(spark, landing, "customer_orders", max_files_per_trigger=1)
        run_upserts(flows.hourly_order_updates(source), sink, checkpoint, ["window_start", "order_id"], buckets=4)

    run()
    land(second, landing, 2)
    run()
    state = current_state(spark, sink, flows.HOURLY_ORDER_STATE)
    got = flows.hourly_order_volume(state)
    exact = {
        r.window_start: (r.pizzas, r.orders)
        for r in items.where("order_time IS NOT NULL")
        .selectExpr("window(order_time, '1 hour').start AS window_start", "order_id", "pizza_id")
        .groupBy("window_start")
        .agg({"pizza_id": "count"})
        .withColumnRenamed("count(pizza_id)", "pizzas")
        .join(
            items.where("order_time IS NOT NULL AND order_id IS NOT NULL")
            .selectExpr("window(order_time, '1 hour').start AS window_start", "order_id")
            .distinct()
            .groupBy("window_start")
            .count()
            .withColumnRenamed("count", "orders"),
            "window_start",
            "left",
        )
        .fillna(0, ["orders"])
        .collect()
    }
    assert {r.window_start: (r.pizzas, r.orders) for r in got.collect()} == exact


def test_late_rows_take_orders_off_the_unpicked_list(spark, scratch_dir):
    """Orders and deliveries are made up for the test."""
    item_landing, delivery_landing = f"{scratch_dir}/items", f"{scratch_dir}/deliveries"

    def noon(minute):
        return datetime(2024, 5, 1, 12) + timedelta(minutes=minute)

    def order(items):
        rows = [(i, 1, 1, None, None, None if at is None else noon(at)) for i, at in items]
        land(spark.createDataFrame(rows, CUSTOMER_ORDERS), item_landing, 1)

    def deliver(deliveries):
        rows = [(i, 7, pickup, "3km", "9 minutes", reason) for i, pickup, reason in deliveries]
        land(spark.createDataFrame(rows, RUNNER_ORDERS), delivery_landing, 1)

    def listed():
        updates = flows.order_pickup_updates(
            stream_table(spark, item_landing, "customer_orders", max_files_per_trigger=1),
            stream_table(spark, delivery_landing, "runner_orders", max_files_per_trigger=1),
        )
        run_upserts(updates, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", ["order_id"], buckets=4)
        state = current_state(spark, f"{scratch_dir}/sink", flows.ORDER_PICKUP_STATE)
        return {r.order_id: r.first_pickup for r in flows.unpicked_orders(state).collect()}

    order([(1, 0), (2, 0), (3, 0), (4, 0), (5, 10), (6, None), (None, 30), (7, 5)])
    deliver([(1, "2024-05-01 12:45:00", "NaN"), (2, "2024-05-01T12:45:01", None), (9, "null", None)])
    assert listed() == {}  # the latest order came half an hour after the first
    order([(8, 55)])
    deliver([(3, "null", "Cancelled by customer"), (7, "2024-02-30 12:00:00", "")])
    assert listed() == {2: noon(45) + timedelta(seconds=1), 4: None, 7: None}
    # rows that arrive late: a pickup in time, an earlier item, and one without a number that moves the clock
    deliver([(4, "2024-05-01 12:20:00", None)])
    order([(5, 2), (None, 57)])
    expected = {2: noon(45) + timedelta(seconds=1), 5: None, 7: None}
    assert listed() == expected
    assert listed() == expected
