"""Jobs run again: over tables stored as folders, over changed data and in a new session."""

from __future__ import annotations

import datetime as dt
import os
import re
import subprocess
import sys

import pytest

from mealmetrics import jobs
from mealmetrics.operators.merge import merge_into_buckets, read_bucketed, store_bucketed
from mealmetrics.plans import approx, risk
from mealmetrics.sources import schemas
from tests.fixtures import delivery_tables, diner_tables
from tests.helpers import assert_same_bag

STREAMS = {
    "stream_diner_ingest": None,
    "stream_clean_order_items": "clean_order_items",
    "stream_clean_deliveries": "clean_deliveries",
    "stream_membership_ledger": "membership_ledger",
    "stream_customer_spend": "customer_spend",
    "stream_loyalty_points": "loyalty_points",
    "stream_visit_days": "visit_days",
    "stream_runner_deliveries": "deliveries_per_runner",
    "stream_delivered_per_product": "delivered_per_product",
    "stream_hourly_order_volume": None,
}


@pytest.fixture
def folders(spark, scratch_dir):
    """The sample tables, each stored as a folder of several files."""
    names = ("diner_sales", "menu", "members", "customer_orders", "runner_orders", "pizza_names")
    tables = dict(zip(names, (*diner_tables(spark), *delivery_tables(spark))))
    for name, df in tables.items():
        df.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_streams_read_tables_stored_as_folders_and_what_lands_later(spark, folders):
    def check():
        for stream, batch in STREAMS.items():
            got = getattr(jobs, stream)(spark, folders).collect()
            if batch:
                assert_same_bag(got, getattr(jobs, batch)(spark, folders).collect())
            elif stream == "stream_diner_ingest":
                assert_same_bag(got, spark.read.parquet(f"{folders}/diner_sales.parquet").collect())
            else:
                items = spark.read.parquet(f"{folders}/customer_orders.parquet")
                assert sum(r.pizzas for r in got) == items.count()

    check()
    sales, _, _ = diner_tables(spark)
    items, deliveries, _ = delivery_tables(spark)
    for name, df in (("diner_sales", sales), ("customer_orders", items), ("runner_orders", deliveries)):
        df.limit(4).write.mode("append").parquet(f"{folders}/{name}.parquet")
    check()


def test_report_run_follows_its_data(spark, folders):
    first = dict(map(tuple, jobs.loyalty_report_run(spark, folders).collect()))
    assert dict(map(tuple, jobs.loyalty_report_run(spark, folders).collect())) == first
    diner_tables(spark)[0].write.mode("append").parquet(f"{folders}/diner_sales.parquet")
    again = dict(map(tuple, jobs.loyalty_report_run(spark, folders).collect()))
    assert again["membership_ledger"] == 2 * first["membership_ledger"]


LOAD = """
import sys
from pyspark.sql import SparkSession
from mealmetrics import jobs
root, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", shared).config("spark.sql.warehouse.dir", shared + "/warehouse").getOrCreate())
jobs.diner_load(spark, root).collect()
print("ROWS", spark.table("diner.diner_sales").count())
"""


def test_load_is_repeatable_in_a_new_session(folders):
    for _ in range(2):
        run = subprocess.run(
            [sys.executable, "-c", LOAD, folders, f"{folders}/shared"], capture_output=True, text=True,
            env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)},
        )
        assert "ROWS 15" in run.stdout, run.stderr[-2000:]


def test_merge_reads_touched_buckets_only_empties_them_and_keeps_no_copies(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    rows = spark.createDataFrame([(i, "a") for i in range(12)], "k int, v string")
    store_bucketed(rows, path, "k", buckets=16)
    nothing = rows.limit(0)
    for i in range(12):
        merge_into_buckets(spark, path, "k", spark.createDataFrame([(i,)], "k int"), nothing, f"gone-{i}", buckets=16)
        assert sorted(r.k for r in read_bucketed(spark, path, rows.schema).collect()) == list(range(i + 1, 12))
    assert os.listdir(f"{path}/_staging") == []
    files = [f for d, _, names in os.walk(path) for f in names if "__bucket=" in d and f.endswith(".parquet")]
    assert len(files) <= 16


def test_daily_customers_count_an_empty_id(spark):
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([("", day, 1), ("a", day, 1), ("a", day, 2), (None, day, 1)], schemas.DINER_SALES)
    assert [tuple(r) for r in approx.approx_daily_distinct_customers(sales).collect()] == [(day, 2)]


def test_orders_without_a_time_have_features(spark):
    items = spark.createDataFrame([(1, 5, 1, None, None, None), (2, 5, 1, None, None, dt.datetime(2024, 1, 1, 12))],
                                  schemas.CUSTOMER_ORDERS)
    deliveries = spark.createDataFrame([(1, 7, "null", "null", "null", "Cancelled by customer")], schemas.RUNNER_ORDERS)
    features = {r.order_id: r for r in risk.order_features(items, deliveries).collect()}
    assert set(features) == {1, 2} and features[1].hour_sin == 0.0 and features[1].cancelled == 1
