"""Incremental refresh of the stored membership ledger and order fact table.

Rather than rebuilding a stored table when rows arrive, only the keys whose
rows change are recomputed and merged in by bucket
(:func:`mealmetrics.operators.merge.merge_into_buckets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmetrics.operators.merge import DEFAULT_BUCKETS, merge_into_buckets, store_bucketed
from mealmetrics.plans import delivery, delivery_reports, loyalty

LEDGER_KEY = "customer_id"
ORDER_FACT_KEY = "order_id"


def store_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame, path: str,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Build the membership ledger and store it bucketed by customer."""
    return store_bucketed(loyalty.membership_ledger(sales, menu, members), path, LEDGER_KEY, buckets)


def refresh_ledger(
    spark: SparkSession,
    path: str,
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    new_sales: DataFrame,
    new_members: DataFrame,
    label: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Bring the stored ledger at ``path`` up to date with arrived rows.

    ``sales`` and ``members`` are the current tables (arrived rows
    included); ``new_sales`` and ``new_members`` are the rows that arrived
    since the ledger was stored, identified by ``label``.

    * A new purchase of a customer without a new enrolment only adds rows,
      flagged against the enrolments already known.
    * A customer with a new enrolment has every row rebuilt from the current
      tables, since the new enrolment pairs with, and may re-flag, all of
      that customer's purchases.  Only those customers' sales are read.
    """
    re_enrolled = new_members.where(F.col(LEDGER_KEY).isNotNull()).select(LEDGER_KEY).distinct()
    added = loyalty.membership_ledger(
        new_sales.join(re_enrolled, on=LEDGER_KEY, how="left_anti"), menu, members
    )
    rebuilt = loyalty.membership_ledger(
        sales.join(re_enrolled, on=LEDGER_KEY, how="left_semi"), menu, members
    )
    return merge_into_buckets(
        spark, path, LEDGER_KEY, re_enrolled, added.unionByName(rebuilt), label, buckets
    )


def store_order_fact(items: DataFrame, deliveries: DataFrame, pizza_names: DataFrame, path: str,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Build the order fact table from cleaned tables and store it bucketed by order."""
    fact = delivery_reports.order_fact(items, deliveries, pizza_names)
    return store_bucketed(fact, path, ORDER_FACT_KEY, buckets)


def refresh_order_fact(
    spark: SparkSession,
    path: str,
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_names: DataFrame,
    new_items: DataFrame,
    new_deliveries: DataFrame,
    label: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Bring the stored order fact table at ``path`` up to date with arrived rows.

    Every order named by an arrived item or delivery row is rebuilt from the
    current raw tables (its rows may gain pairs, or turn delivered or
    cancelled); rows of all other orders keep their stored values.
    """
    changed = (
        new_items.select(ORDER_FACT_KEY).unionByName(new_deliveries.select(ORDER_FACT_KEY)).distinct()
    )

    def only_changed(df: DataFrame) -> DataFrame:
        on = df[ORDER_FACT_KEY].eqNullSafe(changed[ORDER_FACT_KEY])
        return df.join(changed, on=on, how="left_semi")

    rebuilt = delivery_reports.order_fact(
        delivery.clean_order_items(only_changed(customer_orders)),
        delivery.clean_deliveries(only_changed(runner_orders)),
        pizza_names,
    )
    return merge_into_buckets(spark, path, ORDER_FACT_KEY, changed, rebuilt, label, buckets, only_replaced=True)
