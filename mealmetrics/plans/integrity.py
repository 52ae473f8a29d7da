"""Integrity reports: counts of the data problems the queries are robust to,
so a load can be judged before the metrics run.

All checks of a table come from global aggregates, which return exactly one row
even on empty input, so every report always lists all of its checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.functions.cleaning import is_bad_pickup_time
from mealmetrics.operators.ranking import count_where


def _listed(counts: DataFrame) -> DataFrame:
    """One row per column of a single-row table of counts: check_name, problem_rows."""
    columns = counts.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("problem_rows")) for c in columns])
    return counts.select(F.inline(pairs))


def _sum_where(condition: F.Column, column: str) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def _known(df: DataFrame, column: str, flag: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` as ``flag``, to see in a left join which values exist."""
    return df.where(F.col(column).isNotNull()).select(column, F.lit(True).alias(flag)).distinct()


def diner_integrity_report(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Seven diner checks, one row each: check_name, problem_rows.

    Sales are read once and reduced to one row per customer and product before
    they meet the other tables.
    """
    norm = F.upper(F.trim("customer_id"))
    member_ids = members.where(F.col("customer_id").isNotNull())
    pairs = sales.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("__rows"), count_where(F.col("order_date").isNull()).alias("__undated")
    )
    null_key = F.col("customer_id").isNull() | F.col("product_id").isNull()
    found = (
        pairs.join(_known(menu, "product_id", "__product"), "product_id", "left")
        .join(_known(members, "customer_id", "__member"), "customer_id", "left")
        .withColumn("__norm", norm)
        .join(_known(member_ids.select(norm.alias("__norm")), "__norm", "__similar"), "__norm", "left")
    )
    sales_checks = found.agg(
        _sum_where(F.col("product_id").isNotNull() & F.col("__product").isNull(), "__rows").alias("unknown_product_sales"),
        F.coalesce(F.sum(F.when(null_key, F.col("__rows")).otherwise(F.col("__undated"))), F.lit(0)).alias("null_key_sales"),
        _sum_where(F.col("__member").isNull() & F.col("__similar").isNotNull(), "__rows").alias("unmatched_customer_sales"),
    )
    menu_ids = menu.groupBy("product_id").count().agg(
        count_where(F.col("product_id").isNotNull() & (F.col("count") > 1)).alias("repeated_menu_ids")
    )
    menu_names = menu.groupBy("product_name").agg(F.count_distinct("product_id").alias("ids")).agg(
        count_where(F.col("product_name").isNotNull() & (F.col("ids") > 1)).alias("shared_menu_names")
    )
    member_checks = (
        members.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("join_date").isNull()).alias("undated"))
        .agg(
            count_where(F.col("customer_id").isNotNull() & (F.col("n") > 1)).alias("repeated_members"),
            F.coalesce(F.sum("undated"), F.lit(0)).alias("null_join_dates"),
        )
    )
    return reduce(DataFrame.unionByName, map(_listed, (sales_checks, menu_ids, menu_names, member_checks)))


DINER_INTEGRITY_REPORT_SQL = """
SELECT 'unknown_product_sales' AS check_name, COUNT(*) AS problem_rows FROM diner_sales s
  WHERE s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = s.product_id)
UNION ALL SELECT 'null_key_sales', COUNT(*) FROM diner_sales
  WHERE customer_id IS NULL OR order_date IS NULL OR product_id IS NULL
UNION ALL SELECT 'repeated_menu_ids', COUNT(*) FROM
  (SELECT product_id FROM menu WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'shared_menu_names', COUNT(*) FROM
  (SELECT product_name FROM menu WHERE product_name IS NOT NULL GROUP BY product_name
   HAVING COUNT(DISTINCT product_id) > 1)
UNION ALL SELECT 'repeated_members', COUNT(*) FROM
  (SELECT customer_id FROM members WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'null_join_dates', COUNT(*) FROM members WHERE join_date IS NULL
UNION ALL SELECT 'unmatched_customer_sales', COUNT(*) FROM diner_sales s
  WHERE NOT EXISTS (SELECT 1 FROM members mb WHERE mb.customer_id = s.customer_id)
    AND EXISTS (SELECT 1 FROM members mb WHERE upper(trim(mb.customer_id)) = upper(trim(s.customer_id)))
"""


def delivery_integrity_report(
    customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame
) -> DataFrame:
    """Six delivery checks over the raw tables, one row each: check_name, problem_rows.

    Each large table is read once and reduced to one row per order; both are
    then joined.  Rows without an order are kept together as one order that
    matches nothing.
    """
    unknown = F.col("pizza_id").isNotNull() & F.col("__pizza").isNull()
    items = (
        customer_orders.join(_known(pizza_names, "pizza_id", "__pizza"), "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("__items"),
            count_where(unknown).alias("__unknown"),
            count_where(F.col("pizza_id").isNull()).alias("__no_pizza"),
        )
    )
    deliveries = runner_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__deliveries"),
        count_where(is_bad_pickup_time("pickup_time")).alias("__bad_times"),
    )
    orders = items.join(deliveries, "order_id", "full")
    total = {
        "items_without_delivery": F.when(F.col("__deliveries").isNull(), F.col("__items")),
        "deliveries_without_items": F.when(F.col("__items").isNull(), F.col("__deliveries")),
        "repeated_delivery_orders": F.when(F.col("order_id").isNotNull() & (F.col("__deliveries") > 1), 1),
        "unknown_pizza_items": F.col("__unknown"),
        "null_pizza_items": F.col("__no_pizza"),
        "bad_pickup_times": F.col("__bad_times"),
    }
    return _listed(orders.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in total.items()]))


DELIVERY_INTEGRITY_REPORT_SQL = """
SELECT 'items_without_delivery' AS check_name, COUNT(*) AS problem_rows FROM customer_orders o
  WHERE NOT EXISTS (SELECT 1 FROM runner_orders r WHERE r.order_id = o.order_id)
UNION ALL SELECT 'deliveries_without_items', COUNT(*) FROM runner_orders r
  WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'repeated_delivery_orders', COUNT(*) FROM
  (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'unknown_pizza_items', COUNT(*) FROM customer_orders o
  WHERE o.pizza_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pizza_names n WHERE n.pizza_id = o.pizza_id)
UNION ALL SELECT 'null_pizza_items', COUNT(*) FROM customer_orders WHERE pizza_id IS NULL
UNION ALL SELECT 'bad_pickup_times', COUNT(*) FROM runner_orders
  WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
    AND NOT coalesce(regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND TRY_CAST(replace(pickup_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
"""
