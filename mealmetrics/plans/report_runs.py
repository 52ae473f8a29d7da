"""Resumable report runs: every query of a family written to its own folder.

A folder counts as done only once Spark's commit protocol has written its
``_SUCCESS`` marker.  A rerun skips finished folders and rewrites any folder
a stop left half written, so no result is ever missing, partial or doubled.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from mealmetrics.plans import delivery, loyalty
from mealmetrics.sources.storage import is_complete, write_table

RUN_RESULT_SCHEMA = "query_name string, rows_written bigint"


def _write_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result in ``folder``, computing and writing it only if not yet complete."""
    if is_complete(spark, folder):
        return spark.read.parquet(folder)
    return write_table(build(), folder)


# Queries of one run submitted to Spark at the same time; each is its own job,
# so small results do not leave the cluster idle while they finish one by one.
CONCURRENT_QUERIES = 4


def _write_all(
    spark: SparkSession, out_root: str, steps: list[tuple[str, Callable[[], DataFrame]]]
) -> list[tuple[str, int]]:
    def one(step: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = step
        return name, _write_once(spark, f"{out_root}/{name}", build).count()

    with ThreadPoolExecutor(max_workers=CONCURRENT_QUERIES) as pool:
        return list(pool.map(one, steps))


def _run(spark: SparkSession, out_root: str, *waves: list[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Write each wave's queries concurrently; a wave starts once the previous one is stored."""
    written = []
    for steps in waves:
        written.extend(_write_all(spark, out_root, steps))
    return spark.createDataFrame(written, RUN_RESULT_SCHEMA)


def loyalty_report_run(
    spark: SparkSession, sales: DataFrame, menu: DataFrame, members: DataFrame, out_root: str
) -> DataFrame:
    """Write every loyalty query under ``out_root/<query>``; returns rows written per query.

    Queries run a few at a time; the ranking runs last and reads the stored
    ledger rather than recomputing it.
    """
    ledger_folder = f"{out_root}/membership_ledger"
    steps = [
        ("customer_spend", lambda: loyalty.customer_spend(sales, menu)),
        ("visit_days", lambda: loyalty.visit_days(sales)),
        ("first_purchases", lambda: loyalty.first_purchases(sales, menu)),
        ("top_products", lambda: loyalty.top_products(sales, menu)),
        ("favourite_products", lambda: loyalty.favourite_products(sales, menu)),
        ("first_member_purchases", lambda: loyalty.first_member_purchases(sales, menu, members)),
        ("last_pre_member_purchases", lambda: loyalty.last_pre_member_purchases(sales, menu, members)),
        ("pre_member_totals", lambda: loyalty.pre_member_totals(sales, menu, members)),
        ("loyalty_points", lambda: loyalty.loyalty_points(sales, menu)),
        ("member_points", lambda: loyalty.member_points(sales, menu, members)),
        ("promo_points", lambda: loyalty.promo_points(sales, menu, members)),
        ("membership_ledger", lambda: loyalty.membership_ledger(sales, menu, members).orderBy(*loyalty.ledger_order())),
    ]
    ranking = [
        (
            "member_purchase_ranking",
            lambda: loyalty.member_purchase_ranking(spark.read.parquet(ledger_folder)),
        ),
    ]
    return _run(spark, out_root, steps, ranking)


def delivery_report_run(
    spark: SparkSession,
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_names: DataFrame,
    out_root: str,
) -> DataFrame:
    """Clean the two delivery tables once, then write every delivery metric.

    The cleaned tables are staged under ``out_root/_staged`` and every
    metric reads that snapshot, so the raw text is parsed exactly once.
    """
    staged = f"{out_root}/_staged"
    _write_all(
        spark,
        staged,
        [
            ("clean_order_items", lambda: delivery.clean_order_items(customer_orders)),
            ("clean_deliveries", lambda: delivery.clean_deliveries(runner_orders)),
        ],
    )
    items = spark.read.parquet(f"{staged}/clean_order_items")
    deliveries = spark.read.parquet(f"{staged}/clean_deliveries")
    steps = [
        ("items_ordered", lambda: delivery.items_ordered(items)),
        ("unique_orders", lambda: delivery.unique_orders(items)),
        ("deliveries_per_runner", lambda: delivery.deliveries_per_runner(deliveries)),
        ("delivered_per_product", lambda: delivery.delivered_per_product(items, deliveries, pizza_names)),
        ("customer_product_counts", lambda: delivery.customer_product_counts(items, pizza_names)),
        (
            "largest_delivered_orders",
            lambda: delivery.largest_delivered_orders(items, deliveries, pizza_names),
        ),
        ("delivered_change_counts", lambda: delivery.delivered_change_counts(items, deliveries)),
        ("delivered_with_both_changes", lambda: delivery.delivered_with_both_changes(items, deliveries)),
        ("volume_by_hour", lambda: delivery.volume_by_hour(items)),
        ("volume_by_day_of_month", lambda: delivery.volume_by_day_of_month(items)),
        ("volume_by_weekday", lambda: delivery.volume_by_weekday(items)),
    ]
    return _run(spark, out_root, steps)


def _row_counts_sql(statements: dict[str, str], prefix: str = "") -> str:
    parts = [
        f"SELECT '{name}' AS query_name, (SELECT COUNT(*) FROM ({sql.strip()}) q) AS rows_written"
        for name, sql in statements.items()
    ]
    return prefix + "\nUNION ALL ".join(parts)


DELIVERY_REPORT_RUN_SQL = _row_counts_sql(
    {
        "items_ordered": delivery.ITEMS_ORDERED_SQL,
        "unique_orders": delivery.UNIQUE_ORDERS_SQL,
        "deliveries_per_runner": delivery.DELIVERIES_PER_RUNNER_SQL,
        "delivered_per_product": delivery.DELIVERED_PER_PRODUCT_SQL,
        "customer_product_counts": delivery.CUSTOMER_PRODUCT_COUNTS_SQL,
        "largest_delivered_orders": delivery.LARGEST_DELIVERED_ORDERS_SQL,
        "delivered_change_counts": delivery.DELIVERED_CHANGE_COUNTS_SQL,
        "delivered_with_both_changes": delivery.DELIVERED_WITH_BOTH_CHANGES_SQL,
        "volume_by_hour": delivery.VOLUME_BY_HOUR_SQL,
        "volume_by_day_of_month": delivery.VOLUME_BY_DAY_OF_MONTH_SQL,
        "volume_by_weekday": delivery.VOLUME_BY_WEEKDAY_SQL,
    }
)
