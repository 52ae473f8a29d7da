"""Kitchen tickets: each ordered pizza described with its changes and its full ingredient list.

Topping ids in recipes and changes are comma-separated text.  A pizza's
standard toppings are the distinct ids over its recipe rows; exclusions
remove standard toppings and each listed extra adds a portion.  Names come
from the topping table (the smaller name where an id has two); an id with
no name is shown as its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.functions.measures import id_list
from mealmetrics.operators.lookup import name_arrays
from mealmetrics.plans.ingredients import standard_toppings


def _named_pizzas(items: DataFrame, pizza_names: DataFrame) -> DataFrame:
    names = (
        pizza_names.where(F.col("pizza_id").isNotNull())
        .groupBy("pizza_id")
        .agg(F.min("pizza_name").alias("pizza_name"))
    )
    return items.join(names, on="pizza_id", how="left")


def order_item_descriptions(
    items: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """One row per order item: order_id, customer_id, pizza_id and a description such as
    'Meatlovers - Exclude Cheese, Bacon - Extra Bacon'; NULL when the pizza has no name."""
    changes = _named_pizzas(items, pizza_names).select(
        "order_id",
        "customer_id",
        "pizza_id",
        "pizza_name",
        id_list("exclusions").alias("excluded"),
        id_list("extras").alias("extra"),
    )
    named = name_arrays(changes, ["excluded", "extra"], pizza_toppings, "topping_id", "topping_name")

    def part(label: str, column: str) -> F.Column:
        return F.when(F.size(column) > 0, F.concat(F.lit(f" - {label} "), F.array_join(column, ", "))).otherwise("")

    description = F.concat(
        F.col("pizza_name"), part("Exclude", "excluded_names"), part("Extra", "extra_names")
    )
    return named.select("order_id", "customer_id", "pizza_id", description.alias("description"))


def item_ingredients(
    items: DataFrame,
    pizza_names: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """One row per order item with its ingredients in alphabetical order, doubled ones as '2x':
    'Meatlovers: 2xBacon, Beef, Cheese'.  NULL when the pizza has no name."""
    recipes = standard_toppings(pizza_recipes)
    standard = F.coalesce(F.col("__standard"), F.array().cast("array<int>"))
    portions = F.concat(F.array_except(standard, id_list("exclusions")), id_list("extras"))
    with_portions = (
        _named_pizzas(items, pizza_names)
        .join(recipes, on="pizza_id", how="left")
        .select("order_id", "customer_id", "pizza_id", "pizza_name", portions.alias("portions"))
        .withColumn("toppings", F.array_distinct("portions"))
        .withColumn(
            "counts",
            F.transform("toppings", lambda t: F.size(F.filter("portions", lambda p: p == t))),
        )
    )
    named = name_arrays(with_portions, ["toppings"], pizza_toppings, "topping_id", "topping_name")
    labelled = F.array_sort(
        F.transform(
            F.arrays_zip(F.col("toppings_names").alias("name"), F.col("counts").alias("count")),
            lambda z: F.struct(
                z["name"].alias("name"),
                F.when(z["count"] > 1, F.concat(z["count"].cast("string"), F.lit("x"), z["name"]))
                .otherwise(z["name"])
                .alias("label"),
            ),
        )
    )
    ingredients = F.concat(
        F.col("pizza_name"), F.lit(": "), F.array_join(F.transform(labelled, lambda s: s["label"]), ", ")
    )
    return named.select("order_id", "customer_id", "pizza_id", ingredients.alias("ingredients"))
