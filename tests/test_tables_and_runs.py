"""Catalog loads, staged snapshots, resumable report runs and incremental refresh."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from mealmetrics.operators.merge import merge_into_buckets, read_bucketed, store_bucketed
from mealmetrics.plans import delivery, delivery_reports, loads, refresh, report_runs
from mealmetrics.sources import schemas
from mealmetrics.sources.catalog import (
    append_rows,
    create_namespace,
    create_table,
    drop_table,
    scan_table,
    stage_temp_table,
)
from mealmetrics.sources.storage import is_complete
from mealmetrics.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same_bag
from tests.fixtures import delivery_tables, diner_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_diner_load_is_repeatable(spark, scratch_dir):
    sales, menu, members = diner_tables(spark)
    ns = f"diner_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        result = loads.diner_load(spark, sales, menu, members, namespace=ns, location=f"{scratch_dir}/db")
        assert sorted(rows(result)) == [("diner_sales", 15), ("members", 2), ("menu", 3)]
    assert_same_bag(rows(spark.table(f"{ns}.diner_sales")), rows(sales))
    assert spark.table(f"{ns}.menu").schema == schemas.MENU


def test_append_fails_on_values_that_do_not_convert(spark, scratch_dir):
    ns = f"strict_{uuid.uuid4().hex[:8]}"
    create_namespace(spark, ns, f"{scratch_dir}/db")
    create_table(spark, f"{ns}.sales", schemas.DINER_SALES)
    good = spark.createDataFrame([("A", "2021-01-01", "1")], "a string, b string, c string")
    append_rows(good, f"{ns}.sales")
    assert rows(spark.table(f"{ns}.sales")) == [("A", dt.date(2021, 1, 1), 1)]
    bad = spark.createDataFrame([("A", "2021-02-30", "1")], "a string, b string, c string")
    with pytest.raises(Exception):
        append_rows(bad, f"{ns}.sales")
    assert spark.table(f"{ns}.sales").count() == 1


def test_staged_snapshot_ignores_later_source_changes(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    spark.createDataFrame([(1, 1, 1, "", "", None)], schemas.CUSTOMER_ORDERS).write.parquet(source)
    staged = stage_temp_table(
        delivery.clean_order_items(spark.read.schema(schemas.CUSTOMER_ORDERS).parquet(source)),
        "staged_items",
        f"{scratch_dir}/staged",
    )
    spark.createDataFrame([(2, 1, 1, "", "", None)], schemas.CUSTOMER_ORDERS).write.mode("append").parquet(source)
    assert staged.count() == 1
    assert spark.table("staged_items").count() == 1


def test_report_run_resumes_without_redoing_finished_folders(spark, scratch_dir):
    sales, menu, members = diner_tables(spark)
    out = f"{scratch_dir}/reports"
    first = dict(rows(report_runs.loyalty_report_run(spark, sales, menu, members, out)))
    assert first["customer_spend"] == 3 and first["membership_ledger"] == 15
    assert all(is_complete(spark, f"{out}/{name}") for name in first)
    # Simulate a stop that left one folder half written: drop its commit marker.
    os.remove(f"{out}/top_products/_SUCCESS")
    stamp = os.path.getmtime(f"{out}/customer_spend/_SUCCESS")
    second = dict(rows(report_runs.loyalty_report_run(spark, sales, menu, members, out)))
    assert second == first
    assert os.path.getmtime(f"{out}/customer_spend/_SUCCESS") == stamp
    assert rows(spark.read.parquet(f"{out}/top_products")) == [("ramen", 8)]


def test_merge_is_idempotent_per_label(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    base = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    store_bucketed(base, path, "k", buckets=4)
    replaced = spark.createDataFrame([(2,), (None,)], "k int")
    new = spark.createDataFrame([(2, "b2"), (3, "c"), (None, "n2")], "k int, v string")
    for _ in range(2):
        merge_into_buckets(spark, path, "k", replaced, new, label="one", buckets=4)
    assert sorted(rows(read_bucketed(spark, path, base.schema)), key=str) == sorted(
        [(1, "a"), (2, "b2"), (3, "c"), (None, "n2")], key=str
    )


def test_refreshed_orders_are_computed_once(spark, scratch_dir, monkeypatch):
    items, deliveries, names = delivery_tables(spark)
    path, computed = f"{scratch_dir}/facts", spark.sparkContext.accumulator(0)
    clean = delivery.clean_order_items(items), delivery.clean_deliveries(deliveries)
    expected = refresh.store_order_fact(*clean, names, path, buckets=4).collect()
    order_fact = delivery_reports.order_fact

    def counted(*tables):
        facts = order_fact(*tables)

        def count(batches):
            for batch in batches:
                computed.add(batch.num_rows)
                yield batch

        return facts.mapInArrow(count, facts.schema)

    monkeypatch.setattr(delivery_reports, "order_fact", counted)
    out = refresh.refresh_order_fact(spark, path, items, deliveries, names, items, deliveries, "again", buckets=4)
    assert_same_bag(out.collect(), expected)
    assert computed.value == len(expected)


@pytest.fixture(scope="module")
def odd_root():
    root = data_dir("odd")
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    return root


def test_order_fact_refresh_with_late_deliveries(spark, odd_root, scratch_dir):
    items = read_table(spark, odd_root, "customer_orders")
    deliveries = read_table(spark, odd_root, "runner_orders")
    names = read_table(spark, odd_root, "pizza_names")
    early_items, late_items = items.randomSplit([0.9, 0.1], seed=5)
    early_deliveries, late_deliveries = deliveries.randomSplit([0.6, 0.4], seed=5)
    path = f"{scratch_dir}/fact"
    stored = refresh.store_order_fact(
        delivery.clean_order_items(early_items), delivery.clean_deliveries(early_deliveries), names, path, 8
    )
    changed = late_items.select("order_id").union(late_deliveries.select("order_id")).where("order_id IS NOT NULL")
    untouched_before = rows(stored.where("order_id IS NOT NULL").join(changed, "order_id", "left_anti"))
    out = refresh.refresh_order_fact(
        spark, path, items, deliveries, names, late_items, late_deliveries, "r1", buckets=8
    )
    expected = delivery_reports.order_fact(
        delivery.clean_order_items(items), delivery.clean_deliveries(deliveries), names
    )
    assert_same_bag(rows(out), rows(expected))
    untouched_after = rows(out.where("order_id IS NOT NULL").join(changed, "order_id", "left_anti"))
    assert untouched_before
    assert_same_bag(untouched_after, untouched_before)


def test_scan_and_drop_tables_and_views(spark, scratch_dir):
    ns = f"scan_{uuid.uuid4().hex[:8]}"
    create_namespace(spark, ns, f"{scratch_dir}/db")
    create_table(spark, f"{ns}.menu", schemas.MENU)
    append_rows(spark.createDataFrame([(1, "sushi", 10)], schemas.MENU), f"{ns}.menu")
    assert rows(scan_table(spark, f"{ns}.menu")) == [(1, "sushi", 10)]
    drop_table(spark, f"{ns}.menu")
    assert not spark.catalog.tableExists(f"{ns}.menu")
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("scratch_view")
    drop_table(spark, "scratch_view")
    assert not spark.catalog.tableExists("scratch_view")
    drop_table(spark, f"{ns}.never_created")


def test_delivery_report_run_cleans_once_and_resumes(spark, scratch_dir):
    from tests.fixtures import delivery_tables

    orders, deliveries, names = delivery_tables(spark)
    out = f"{scratch_dir}/delivery_reports"
    first = dict(rows(report_runs.delivery_report_run(spark, orders, deliveries, names, out)))
    assert first["items_ordered"] == 1 and first["volume_by_hour"] == 6 and first["volume_by_weekday"] == 4
    assert is_complete(spark, f"{out}/_staged/clean_order_items")
    assert spark.read.parquet(f"{out}/_staged/clean_deliveries").count() == 10
    os.remove(f"{out}/volume_by_hour/_SUCCESS")
    stamp = os.path.getmtime(f"{out}/_staged/clean_order_items/_SUCCESS")
    second = dict(rows(report_runs.delivery_report_run(spark, orders, deliveries, names, out)))
    assert second == first
    assert os.path.getmtime(f"{out}/_staged/clean_order_items/_SUCCESS") == stamp
    assert rows(spark.read.parquet(f"{out}/largest_delivered_orders")) == [(4, 3)]
