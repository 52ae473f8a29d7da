"""Approximate dashboards in bounded memory, using Spark's mergeable sketches.

Theta sketches give distinct counts: every partial aggregate keeps at most
2^lg_k hashes, merges across tasks, and stays exact until that many distinct
values are seen, so small counts come out exact and large ones within a
relative error of about 1/sqrt(2^lg_k).  Frequent-item and quantile sketches
bound the top-products and spend-percentile queries the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.operators.joins import priced_purchases
from mealmetrics.plans.loyalty import customer_spend

# log2 of the sketch size: 2^14 hashes give about 0.8% relative error, so a
# 5% bound sits more than six standard errors away, and counts below 16,384
# are exact.
DISTINCT_LG_K = 14
# Items the frequent-items sketch tracks; counts are exact while the number
# of distinct names stays below it.
TOP_K_TRACKED = 10_000
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: F.Column, lg_k: int = DISTINCT_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col`` (exact while small)."""
    return F.coalesce(
        F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_k)).cast("long"), F.lit(0).cast("long")
    )


def approx_unique_orders(items: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL order ids; one row."""
    return items.agg(approx_distinct(F.col("order_id")).alias("unique_orders"))


def approx_visit_days(sales: DataFrame) -> DataFrame:
    """Estimated distinct visit days per customer; 0 when a customer has no dated row."""
    return sales.groupBy("customer_id").agg(
        approx_distinct(F.unix_date("order_date")).alias("no_of_days_visited")
    )


def approx_daily_distinct_customers(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per non-NULL order date.

    The letter before each id makes an empty id count, which the sketch ignores.
    """
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(approx_distinct(F.concat(F.lit("c"), "customer_id")).alias("customers"))
    )


def approx_top_products(sales: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased non-NULL product names with estimated counts.

    One frequent-items sketch per task, merged into one; its size is fixed
    by :data:`TOP_K_TRACKED`, not by the number of purchases.
    """
    named = priced_purchases(sales, menu).where(F.col("product_name").isNotNull())
    top = named.agg(
        F.expr(f"approx_top_k(product_name, {int(k)}, {TOP_K_TRACKED})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("product_name"), F.col("t.count").cast("long").alias("est_purchases")
    )


def approx_spend_quantiles(
    sales: DataFrame, menu: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate percentiles of total spend per customer; one row per quantile.

    Totals are exact per customer (a partially aggregated sum); only the
    percentile over customers is sketched.
    """
    totals = customer_spend(sales, menu).where(F.col("total_spent").isNotNull())
    qs = [float(q) for q in quantiles]
    values = totals.agg(
        F.percentile_approx("total_spent", qs, QUANTILE_ACCURACY).alias("values")
    )
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.values").cast("long").alias("total_spent"))
