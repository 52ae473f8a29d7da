"""Ingredient metrics: topping quantities used and the most requested changes.

Recipes and changes are comma-separated topping ids.  A pizza's standard
toppings are the distinct ids over its recipe rows; an exclusion removes a
standard topping, and each listed extra adds one portion.  A topping id
listed under two names reports the smaller name.  Recipes and toppings are
fixed-size tables, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.functions.measures import id_list
from mealmetrics.plans.delivery import CLEANED_TABLES_SQL, weighted_delivered_items


def standard_toppings(pizza_recipes: DataFrame) -> DataFrame:
    """(pizza_id, __standard): the distinct topping ids over each pizza's recipe rows."""
    return (
        pizza_recipes.where(F.col("pizza_id").isNotNull())
        .groupBy("pizza_id")
        .agg(F.array_distinct(F.flatten(F.collect_list(id_list("toppings")))).alias("__standard"))
    )


def _topping_names(pizza_toppings: DataFrame) -> DataFrame:
    return (
        pizza_toppings.where(F.col("topping_id").isNotNull())
        .groupBy("topping_id")
        .agg(F.min("topping_name").alias("topping_name"))
    )


def topping_usage(
    items: DataFrame, deliveries: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Portions of each topping in delivered pizzas: standard minus excluded, plus extras."""
    delivered = weighted_delivered_items(items, deliveries).join(
        standard_toppings(pizza_recipes), on="pizza_id", how="left"
    )
    standard = F.coalesce(F.col("__standard"), F.array().cast("array<int>"))
    portions = F.concat(F.array_except(standard, id_list("exclusions")), id_list("extras"))
    used = delivered.select(F.explode(portions).alias("topping_id"), "__deliveries")
    totals = used.groupBy("topping_id").agg(F.sum("__deliveries").cast("long").alias("quantity"))
    return totals.join(_topping_names(pizza_toppings), on="topping_id", how="left").select(
        "topping_id", "topping_name", "quantity"
    )


_LISTS_SQL = """
, parsed AS (
  SELECT i.*,
    list_filter(list_transform(string_split(i.exclusions, ','), lambda t: TRY_CAST(trim(t) AS INTEGER)), lambda t: t IS NOT NULL) AS excl_ids,
    list_filter(list_transform(string_split(i.extras, ','), lambda t: TRY_CAST(trim(t) AS INTEGER)), lambda t: t IS NOT NULL) AS extra_ids
  FROM items i
), names AS (
  SELECT topping_id, min(topping_name) AS topping_name FROM pizza_toppings
  WHERE topping_id IS NOT NULL GROUP BY topping_id
)
"""

TOPPING_USAGE_SQL = CLEANED_TABLES_SQL + _LISTS_SQL + """
, recipe_ids AS (
  SELECT DISTINCT pizza_id, u.t AS topping_id FROM (
    SELECT pizza_id, unnest(list_filter(list_transform(string_split(toppings, ','),
           lambda t: TRY_CAST(trim(t) AS INTEGER)), lambda t: t IS NOT NULL)) AS t
    FROM pizza_recipes WHERE pizza_id IS NOT NULL) u
  WHERE u.t IS NOT NULL
), delivered AS (
  SELECT p.* FROM parsed p JOIN deliveries d ON p.order_id = d.order_id AND d.cancellation IS NULL
), portions AS (
  SELECT r.topping_id FROM delivered x JOIN recipe_ids r ON x.pizza_id = r.pizza_id
  WHERE NOT coalesce(list_contains(x.excl_ids, r.topping_id), false)
  UNION ALL
  SELECT unnest(x.extra_ids) AS topping_id FROM delivered x
)
SELECT p.topping_id, n.topping_name, COUNT(*) AS quantity
FROM portions p LEFT JOIN names n ON p.topping_id = n.topping_id
GROUP BY p.topping_id, n.topping_name
"""


def _common(items: DataFrame, pizza_toppings: DataFrame, column: str) -> DataFrame:
    listed = items.select(F.explode(id_list(column)).alias("topping_id"))
    counts = listed.groupBy("topping_id").agg(F.count(F.lit(1)).alias("times"))
    return counts.join(_topping_names(pizza_toppings), on="topping_id", how="left").select(
        "topping_id", "topping_name", "times"
    )


def common_extras(items: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """How often each topping was asked for as an extra, cancelled orders included."""
    return _common(items, pizza_toppings, "extras")


def common_exclusions(items: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """How often each topping was excluded, cancelled orders included."""
    return _common(items, pizza_toppings, "exclusions")


COMMON_EXTRAS_SQL = CLEANED_TABLES_SQL + _LISTS_SQL + """
SELECT u.topping_id, n.topping_name, COUNT(*) AS times
FROM (SELECT unnest(extra_ids) AS topping_id FROM parsed) u LEFT JOIN names n ON u.topping_id = n.topping_id
GROUP BY u.topping_id, n.topping_name
"""

COMMON_EXCLUSIONS_SQL = CLEANED_TABLES_SQL + _LISTS_SQL + """
SELECT u.topping_id, n.topping_name, COUNT(*) AS times
FROM (SELECT unnest(excl_ids) AS topping_id FROM parsed) u LEFT JOIN names n ON u.topping_id = n.topping_id
GROUP BY u.topping_id, n.topping_name
"""
