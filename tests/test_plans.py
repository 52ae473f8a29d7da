"""Physical plans: JVM-only expressions, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import re
import io
import os

import pytest
from pyspark.sql import functions as F

from mealmetrics import jobs
from mealmetrics.operators.lookup import name_arrays
from tests.conftest import data_dir

PLAIN_QUERIES = [
    "customer_spend", "visit_days", "first_purchases", "top_products", "favourite_products",
    "first_member_purchases", "last_pre_member_purchases", "pre_member_totals", "loyalty_points",
    "member_points", "promo_points", "customer_summary", "member_conversion", "daily_sales",
    "product_daily_sales", "monthly_spend", "visit_streaks", "product_affinity",
    "diner_integrity_report", "items_ordered", "unique_orders", "deliveries_per_runner",
    "delivered_per_product", "customer_product_counts", "largest_delivered_orders",
    "delivered_change_counts", "delivered_with_both_changes", "volume_by_hour",
    "volume_by_day_of_month", "volume_by_weekday", "weekday_hour_volume", "delivery_daily_report",
    "runner_daily_deliveries", "cancellation_breakdown", "delivery_customer_summary",
    "product_customisation_counts", "customer_first_orders", "runner_activity",
    "delivery_integrity_report", "approx_unique_orders", "approx_visit_days", "approx_top_products",
    "approx_spend_quantiles", "approx_daily_distinct_customers",
]


@pytest.fixture(scope="module")
def root():
    path = data_dir("sf0.001")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


@pytest.mark.parametrize("name", ["top_products", "largest_delivered_orders"])
def test_top_k_is_bounded(spark, root, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, root))


def test_scan_reads_only_needed_columns(spark, root):
    plan = plan_of(jobs.deliveries_per_runner(spark, root))
    assert "ReadSchema: struct<runner_id:bigint,cancellation:string>" in plan


def test_date_bound_reaches_the_scan(spark, root):
    plan = plan_of(jobs.first_week_points(spark, root))
    assert "LessThanOrEqual(order_date," in plan


def test_dimension_is_broadcast(spark, root):
    plan = plan_of(jobs.customer_spend(spark, root))
    assert "BroadcastHashJoin" in plan


def test_top_rank_per_customer_is_limited_before_the_window(spark, root):
    plan = plan_of(jobs.favourite_products(spark, root))
    assert "WindowGroupLimit" in plan
    assert window_argument_groups(plan) == [3]


def window_argument_groups(plan: str) -> list[int]:
    """Top-level bracket groups in each Window node's arguments: 3 with a
    partition spec (functions, partition, order), 2 without."""
    counts = []
    for block in re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan):
        depth = groups = 0
        for ch in block:
            if ch == "[":
                groups += depth == 0
                depth += 1
            elif ch == "]":
                depth -= 1
        counts.append(groups)
    return counts


def test_window_check_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window

    plan = plan_of(spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    assert window_argument_groups(plan) == [2]


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_window_runs_unpartitioned(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert all(groups == 3 for groups in window_argument_groups(plan))


def operators(plan: str) -> list[str]:
    """Names of a plan's operators, from the first table read upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["visit_streaks", "customer_return_chance", "visit_days", "member_points", "first_week_points", "favourite_products"])
def test_rows_are_dealt_to_tasks_before_they_are_grouped(spark, root, name):
    """Else a task would hold the groups of a whole piece of a file, which are tens of millions."""
    found = operators(plan_of(getattr(jobs, name)(spark, root)))
    assert found.index("Exchange") < found.index("HashAggregate")


def test_naming_arrays_leaves_the_rows_where_they_are(spark):
    """Nearly all rows share a few arrays, so tasks dealt by array would be very uneven."""
    rows = spark.range(1000).select(F.array((F.col("id") % 2 + 1).cast("int")).alias("ids"), *[F.col("id").alias(f"c{i}") for i in range(3)])
    names = spark.createDataFrame([(1, "Basil"), (2, "Olives")], "topping_id int, name string")
    with_broadcasts_up_to = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")  # less than the rows, more than the arrays in use
    try:
        plan = plan_of(name_arrays(rows, ["ids"], names, "topping_id", "name"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcasts_up_to)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
