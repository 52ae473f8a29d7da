"""One entry point per query: ``job(spark, root)`` reads the raw tables under
``root`` and returns the query's DataFrame.

Jobs that a query defines as writing a table write it under a fresh folder
of the shared checkpoint location and return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmetrics.plans import (
    approx,
    courier,
    delivery,
    delivery_reports,
    diner_reports,
    forecast,
    ingredients,
    integrity,
    kitchen,
    loads,
    loyalty,
    overlaps,
    patterns,
    planning,
    recommendations,
    repairs,
    report_runs,
    reporting_tables,
    return_chance,
    risk,
    segments,
    visits,
)
from mealmetrics.sources.catalog import stage_temp_table
from mealmetrics.sources.schemas import CUSTOMER_ORDERS, DELIVERY_TABLES, DINER_SALES
from mealmetrics.sources.storage import contents_digest, is_folder, write_table
from mealmetrics.sources.tables import read_table, read_tables, table_path
from mealmetrics.streaming import flows
from mealmetrics.streaming.io import (
    appended_rows,
    current_state,
    run_append,
    run_upserts,
    stream_table,
)
from mealmetrics.workspace import fresh_folder, stable_folder


def _diner(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sales, menu, members = read_tables(spark, root, "diner_sales", "menu", "members")
    return sales, menu, members


# --------------------------------------------------------------------------- loyalty

def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return loyalty.customer_spend(sales, menu)


def visit_days(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.visit_days(read_table(spark, root, "diner_sales"))


def first_purchases(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return loyalty.first_purchases(sales, menu)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return loyalty.top_products(sales, menu)


def favourite_products(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return loyalty.favourite_products(sales, menu)


def first_member_purchases(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.first_member_purchases(*_diner(spark, root))


def last_pre_member_purchases(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.last_pre_member_purchases(*_diner(spark, root))


def pre_member_totals(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.pre_member_totals(*_diner(spark, root))


def loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return loyalty.loyalty_points(sales, menu)


def member_points(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.member_points(*_diner(spark, root))


def promo_points(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.promo_points(*_diner(spark, root))


def first_week_points(spark: SparkSession, root: str) -> DataFrame:
    """Points as of the latest purchase date in the data (one scalar read of the date)."""
    sales, menu, members = _diner(spark, root)
    as_of = sales.agg(F.max("order_date")).first()[0]
    return loyalty.first_week_points(sales, menu, members, as_of)


def membership_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger as a table and return it in report order."""
    stored = write_table(
        loyalty.membership_ledger(*_diner(spark, root)),
        fresh_folder(spark, "membership_ledger"),
    )
    return stored.orderBy(*loyalty.ledger_order())


def member_purchase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger, rank its stored rows, and return them as stored with their ranks."""
    ledger = write_table(loyalty.membership_ledger(*_diner(spark, root)), fresh_folder(spark, "membership_ledger"))
    return write_table(
        loyalty.member_purchase_ranking(ledger),
        fresh_folder(spark, "member_purchase_ranking"),
    )


# --------------------------------------------------------------------------- delivery

def _items(spark: SparkSession, root: str) -> DataFrame:
    return delivery.clean_order_items(read_table(spark, root, "customer_orders"))


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    return delivery.clean_deliveries(read_table(spark, root, "runner_orders"))


def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pizza_names")


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Stage cleaned order items as a snapshot, visible as view ``clean_order_items``."""
    return stage_temp_table(
        _items(spark, root), "clean_order_items", fresh_folder(spark, "clean_order_items")
    )


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stage cleaned delivery rows as a snapshot, visible as view ``clean_deliveries``."""
    return stage_temp_table(
        _deliveries(spark, root), "clean_deliveries", fresh_folder(spark, "clean_deliveries")
    )


def items_ordered(spark: SparkSession, root: str) -> DataFrame:
    return delivery.items_ordered(_items(spark, root))


def unique_orders(spark: SparkSession, root: str) -> DataFrame:
    return delivery.unique_orders(_items(spark, root))


def deliveries_per_runner(spark: SparkSession, root: str) -> DataFrame:
    return delivery.deliveries_per_runner(_deliveries(spark, root))


def delivered_per_product(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivered_per_product(
        _items(spark, root), _deliveries(spark, root), _names(spark, root)
    )


def customer_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return delivery.customer_product_counts(_items(spark, root), _names(spark, root))


def largest_delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    return delivery.largest_delivered_orders(
        _items(spark, root), _deliveries(spark, root), _names(spark, root)
    )


def delivered_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivered_change_counts(_items(spark, root), _deliveries(spark, root))


def delivered_with_both_changes(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivered_with_both_changes(_items(spark, root), _deliveries(spark, root))


def volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return delivery.volume_by_hour(_items(spark, root))


def volume_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return delivery.volume_by_day_of_month(_items(spark, root))


def volume_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return delivery.volume_by_weekday(_items(spark, root))


def weekday_hour_volume(spark: SparkSession, root: str) -> DataFrame:
    return delivery.weekday_hour_volume(_items(spark, root))


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the denormalised order fact table and return the stored rows."""
    fact = delivery_reports.order_fact(
        _items(spark, root), _deliveries(spark, root), _names(spark, root)
    )
    return write_table(fact, fresh_folder(spark, "order_fact"))


def delivery_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery_reports.delivery_daily_report(_items(spark, root), _deliveries(spark, root))


def runner_daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return delivery_reports.runner_daily_deliveries(_deliveries(spark, root))


def cancellation_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return delivery_reports.cancellation_breakdown(_items(spark, root), _deliveries(spark, root))


def delivery_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return delivery_reports.delivery_customer_summary(_items(spark, root), _deliveries(spark, root))


def product_customisation_counts(spark: SparkSession, root: str) -> DataFrame:
    return delivery_reports.product_customisation_counts(_items(spark, root), _names(spark, root))


def customer_first_orders(spark: SparkSession, root: str) -> DataFrame:
    return delivery_reports.customer_first_orders(read_table(spark, root, "customer_orders"))


def runner_activity(spark: SparkSession, root: str) -> DataFrame:
    return delivery_reports.runner_activity(
        _deliveries(spark, root), read_table(spark, root, "runners")
    )


# --------------------------------------------------------------------------- diner reports

def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return diner_reports.customer_summary(*_diner(spark, root))


def member_conversion(spark: SparkSession, root: str) -> DataFrame:
    return diner_reports.member_conversion(*_diner(spark, root))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return diner_reports.daily_sales(*_diner(spark, root))


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return diner_reports.product_daily_sales(sales, menu)


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return diner_reports.monthly_spend(sales, menu)


def points_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the points ledger as a table and return the stored rows."""
    return write_table(
        diner_reports.points_ledger(*_diner(spark, root)), fresh_folder(spark, "points_ledger")
    )


def visit_streaks(spark: SparkSession, root: str) -> DataFrame:
    return diner_reports.visit_streaks(read_table(spark, root, "diner_sales"))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return diner_reports.product_affinity(sales, menu)


# --------------------------------------------------------------------------- planning

def delivery_fee_revenue(spark: SparkSession, root: str) -> DataFrame:
    return planning.delivery_fee_revenue(
        *read_tables(spark, root, "customer_orders", "runner_orders", "pizza_prices")
    )


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return planning.customer_retention(read_table(spark, root, "diner_sales"))


def peak_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return planning.peak_deliveries(read_table(spark, root, "runner_orders"))


def pizza_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.pizza_demand_forecast(read_table(spark, root, "customer_orders"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.product_recommendations(*read_tables(spark, root, "diner_sales", "menu"))


def time_to_next_visit(spark: SparkSession, root: str) -> DataFrame:
    return visits.time_to_next_visit(read_table(spark, root, "diner_sales"))


def customer_return_chance(spark: SparkSession, root: str) -> DataFrame:
    return return_chance.customer_return_chance(read_table(spark, root, "diner_sales"))


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Store one sketch of the customers of each day, and count those of every 30 days from these."""
    sketches = visits.store_daily_customers(read_table(spark, root, "diner_sales"), fresh_folder(spark, "daily_customers"))
    return visits.rolling_active_customers(sketches)


def overlapping_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return overlaps.overlapping_deliveries(read_table(spark, root, "runner_orders"))


def extra_topping_rules(spark: SparkSession, root: str) -> DataFrame:
    return patterns.extra_topping_rules(read_table(spark, root, "customer_orders"))


def product_sequences(spark: SparkSession, root: str) -> DataFrame:
    return patterns.product_sequences(*read_tables(spark, root, "diner_sales", "menu"))


# --------------------------------------------------------------------------- repaired tables

def card_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired purchases as a ``diner_sales`` table and return them.

    The loyalty jobs can read the folder that holds it, given the other tables there.
    """
    sales, members = read_tables(spark, root, "diner_sales", "members")
    return write_table(
        repairs.card_code_repair(sales, members), table_path(fresh_folder(spark, "card_code_repair"), "diner_sales")
    )


def delivery_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored tables of accepted and quarantined deliveries of ``root``; returns the rows of both."""
    tables = read_tables(spark, root, "runner_orders", "customer_orders", "runners")
    return reporting_tables.delivery_quarantine(spark, *tables, stable_folder(spark, f"delivery_quarantine/{_digest(root)}"))


def reporting_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Replace the five stored tables that the reports on ``root`` read, all together."""
    names = ("diner_sales", "menu", "members", "customer_orders", "runner_orders", "runners", "pizza_names")
    home = stable_folder(spark, f"reporting_tables/{_digest(root)}")
    return reporting_tables.reporting_tables_build(spark, *read_tables(spark, root, *names), home)


# --------------------------------------------------------------------------- integrity

def diner_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.diner_integrity_report(*_diner(spark, root))


def delivery_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.delivery_integrity_report(
        *read_tables(spark, root, "customer_orders", "runner_orders", "pizza_names")
    )


# --------------------------------------------------------------------------- approximate

def approx_unique_orders(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_orders(read_table(spark, root, "customer_orders"))


def approx_visit_days(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_visit_days(read_table(spark, root, "diner_sales"))


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_distinct_customers(read_table(spark, root, "diner_sales"))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return approx.approx_top_products(sales, menu)


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _diner(spark, root)
    return approx.approx_spend_quantiles(sales, menu)


# --------------------------------------------------------------------------- loads and runs

def _digest(root: str) -> str:
    import hashlib

    return hashlib.sha1(root.encode()).hexdigest()[:16]


def diner_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the diner tables into namespace ``diner`` (repeatable)."""
    return loads.diner_load(
        spark, *_diner(spark, root), namespace="diner", location=stable_folder(spark, "catalog/diner")
    )


def delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the six delivery tables into namespace ``delivery`` (repeatable)."""
    tables = {name: read_table(spark, root, name) for name in DELIVERY_TABLES}
    return loads.delivery_load(
        spark, tables, namespace="delivery", location=stable_folder(spark, "catalog/delivery")
    )


def _report_folder(spark: SparkSession, family: str, root: str, *tables: str) -> str:
    """The folder of a report run: another one as soon as any input file changes."""
    data = contents_digest(spark, [table_path(root, t) for t in tables])
    return stable_folder(spark, f"reports/{family}/{data}")


def loyalty_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write every loyalty query for the tables under ``root``; resumes a stopped run over the same data."""
    out_root = _report_folder(spark, "loyalty", root, "diner_sales", "menu", "members")
    return report_runs.loyalty_report_run(spark, *_diner(spark, root), out_root)


def delivery_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Clean once and write every delivery metric for ``root``; resumes a stopped run over the same data."""
    out_root = _report_folder(spark, "delivery", root, "customer_orders", "runner_orders", "pizza_names")
    return report_runs.delivery_report_run(
        spark,
        *read_tables(spark, root, "customer_orders", "runner_orders", "pizza_names"),
        out_root,
    )


# --------------------------------------------------------------------------- streams
#
# Each stream job reads the table's files as they land under ``root``, keeps
# its checkpoint and sink in a stable folder for that input, runs until it
# has caught up, and returns the sink's rows.  Calling it again resumes from
# the checkpoint: rows already processed are neither lost nor counted twice.


# Buckets of the stream state tables: per-customer, per-courier and per-name
# totals stay small; the (hour, order) state grows with the orders.  Raise
# both in proportion to the state's size (about 1 GB per bucket).
SMALL_STATE_BUCKETS = 8
LARGE_STATE_BUCKETS = 32


def _stream_home(spark: SparkSession, name: str, root: str) -> str:
    return stable_folder(spark, f"streams/{name}/{_digest(root)}")


def _source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's own folder as a stream, or its single file in a folder shared by all tables."""
    if is_folder(spark, table_path(root, name)):
        return stream_table(spark, table_path(root, name), name)
    return stream_table(spark, root, name, file_pattern=f"{name}.parquet")


def stream_diner_ingest(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "diner_ingest", root)
    rows = flows.typed_purchases(_source(spark, root, "diner_sales"))
    run_append(rows, f"{home}/sink", f"{home}/checkpoint")
    return appended_rows(spark, f"{home}/sink", DINER_SALES)


def stream_clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "clean_order_items", root)
    rows = delivery.clean_order_items(_source(spark, root, "customer_orders"))
    run_append(rows, f"{home}/sink", f"{home}/checkpoint")
    return appended_rows(spark, f"{home}/sink", CUSTOMER_ORDERS)


def stream_clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "clean_deliveries", root)
    rows = delivery.clean_deliveries(_source(spark, root, "runner_orders"))
    run_append(rows, f"{home}/sink", f"{home}/checkpoint")
    return appended_rows(spark, f"{home}/sink", flows.CLEAN_DELIVERY_ROW)


def stream_membership_ledger(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "membership_ledger", root)
    _, menu, members = _diner(spark, root)
    rows = flows.membership_ledger_rows(_source(spark, root, "diner_sales"), menu, members)
    run_append(rows, f"{home}/sink", f"{home}/checkpoint")
    return appended_rows(spark, f"{home}/sink", flows.LEDGER_ROW)


def stream_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "customer_spend", root)
    updates = flows.customer_spend_updates(_source(spark, root, "diner_sales"), read_table(spark, root, "menu"))
    run_upserts(updates, f"{home}/sink", f"{home}/checkpoint", ["customer_id"], buckets=SMALL_STATE_BUCKETS)
    return current_state(spark, f"{home}/sink", flows.CUSTOMER_SPEND_STATE)


def stream_loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "loyalty_points", root)
    updates = flows.loyalty_points_updates(_source(spark, root, "diner_sales"), read_table(spark, root, "menu"))
    run_upserts(updates, f"{home}/sink", f"{home}/checkpoint", ["customer_id"], buckets=SMALL_STATE_BUCKETS)
    return current_state(spark, f"{home}/sink", flows.LOYALTY_POINTS_STATE)


def stream_visit_days(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "visit_days", root)
    updates = flows.visit_days_updates(_source(spark, root, "diner_sales"))
    run_upserts(updates, f"{home}/sink", f"{home}/checkpoint", ["customer_id"], buckets=SMALL_STATE_BUCKETS)
    return current_state(spark, f"{home}/sink", flows.VISIT_DAYS_STATE)


def stream_runner_deliveries(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "runner_deliveries", root)
    updates = flows.runner_deliveries_updates(_source(spark, root, "runner_orders"))
    run_upserts(updates, f"{home}/sink", f"{home}/checkpoint", ["runner_id"], buckets=SMALL_STATE_BUCKETS)
    return current_state(spark, f"{home}/sink", flows.RUNNER_DELIVERIES_STATE)


def stream_hourly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    home = _stream_home(spark, "hourly_order_volume", root)
    updates = flows.hourly_order_updates(_source(spark, root, "customer_orders"))
    run_upserts(updates, f"{home}/sink", f"{home}/checkpoint", ["window_start", "order_id"], buckets=LARGE_STATE_BUCKETS)
    state = current_state(spark, f"{home}/sink", flows.HOURLY_ORDER_STATE)
    return flows.hourly_order_volume(state)


def stream_delivered_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Two chained streams: the item-delivery join appends matches, the count reads them."""
    home = _stream_home(spark, "delivered_per_product", root)
    pairs = flows.delivered_item_pairs(
        _source(spark, root, "customer_orders"), _source(spark, root, "runner_orders")
    )
    run_append(pairs, f"{home}/matched", f"{home}/checkpoint_match")
    matched = spark.readStream.schema(flows.DELIVERED_ITEM).parquet(f"{home}/matched")
    updates = flows.delivered_per_product_updates(matched, _names(spark, root))
    run_upserts(updates, f"{home}/sink", f"{home}/checkpoint_count", ["pizza_name"], buckets=SMALL_STATE_BUCKETS)
    return current_state(spark, f"{home}/sink", flows.DELIVERED_PER_PRODUCT_STATE)


def stream_unpicked_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no courier picked up within 45 minutes, so that the shift lead can step in."""
    home = _stream_home(spark, "unpicked_orders", root)
    updates = flows.order_pickup_updates(_source(spark, root, "customer_orders"), _source(spark, root, "runner_orders"))
    run_upserts(updates, f"{home}/sink", f"{home}/checkpoint", ["order_id"], buckets=LARGE_STATE_BUCKETS)
    return flows.unpicked_orders(current_state(spark, f"{home}/sink", flows.ORDER_PICKUP_STATE))


# --------------------------------------------------------------------------- models

def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments(*_diner(spark, root))


def cancellation_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.cancellation_risk(*read_tables(spark, root, "customer_orders", "runner_orders"))


# --------------------------------------------------------------------------- courier and ingredients

def runner_signups_by_week(spark: SparkSession, root: str) -> DataFrame:
    return courier.runner_signups_by_week(read_table(spark, root, "runners"))


def runner_pickup_minutes(spark: SparkSession, root: str) -> DataFrame:
    return courier.runner_pickup_minutes(_items(spark, root), _deliveries(spark, root))


def order_prep_minutes(spark: SparkSession, root: str) -> DataFrame:
    return courier.order_prep_minutes(_items(spark, root), _deliveries(spark, root))


def customer_delivery_distance(spark: SparkSession, root: str) -> DataFrame:
    return courier.customer_delivery_distance(_items(spark, root), _deliveries(spark, root))


def delivery_duration_range(spark: SparkSession, root: str) -> DataFrame:
    return courier.delivery_duration_range(_deliveries(spark, root))


def runner_speeds(spark: SparkSession, root: str) -> DataFrame:
    return courier.runner_speeds(_deliveries(spark, root))


def runner_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return courier.runner_success_rate(_deliveries(spark, root))


def topping_usage(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.topping_usage(
        _items(spark, root),
        _deliveries(spark, root),
        read_table(spark, root, "pizza_recipes"),
        read_table(spark, root, "pizza_toppings"),
    )


def common_extras(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.common_extras(_items(spark, root), read_table(spark, root, "pizza_toppings"))


def common_exclusions(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.common_exclusions(_items(spark, root), read_table(spark, root, "pizza_toppings"))


def order_item_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return kitchen.order_item_descriptions(
        _items(spark, root), _names(spark, root), read_table(spark, root, "pizza_toppings")
    )


def item_ingredients(spark: SparkSession, root: str) -> DataFrame:
    return kitchen.item_ingredients(
        _items(spark, root),
        _names(spark, root),
        read_table(spark, root, "pizza_recipes"),
        read_table(spark, root, "pizza_toppings"),
    )
