"""Kitchen tickets checked against a plain-Python construction of the same text."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from mealmetrics.plans import delivery, kitchen
from mealmetrics.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same_bag


def ids(text):
    out = []
    for part in (text or "").split(","):
        part = part.strip(" ")
        if part.lstrip("-").isdigit():
            out.append(int(part))
    return out


def lookup(rows, key, value):
    """id -> smallest non-NULL name (NULL when every name is NULL)."""
    named = {}
    for r in rows:
        k, v = r[key], r[value]
        if k is None:
            continue
        if k not in named or (v is not None and (named[k] is None or v < named[k])):
            named[k] = v if k not in named or v is not None else named[k]
    return named


@pytest.fixture(scope="module")
def tables(spark):
    root = data_dir("odd")
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    items = delivery.clean_order_items(read_table(spark, root, "customer_orders"))
    return {
        "items": items,
        "names": read_table(spark, root, "pizza_names"),
        "recipes": read_table(spark, root, "pizza_recipes"),
        "toppings": read_table(spark, root, "pizza_toppings"),
    }


def expected_rows(tables, build):
    pizza = lookup([r.asDict() for r in tables["names"].collect()], "pizza_id", "pizza_name")
    topping = lookup([r.asDict() for r in tables["toppings"].collect()], "topping_id", "topping_name")
    recipes = {}
    for r in tables["recipes"].collect():
        if r.pizza_id is not None:
            recipes.setdefault(r.pizza_id, [])
            recipes[r.pizza_id] += [t for t in ids(r.toppings) if t not in recipes[r.pizza_id]]

    def label(t):
        return topping.get(t) if topping.get(t) is not None else str(t)

    return [build(r, pizza.get(r.pizza_id), recipes, label) for r in tables["items"].collect()]


def describe(r, name, recipes, label):
    if name is None:
        return (r.order_id, r.customer_id, r.pizza_id, None)
    text = name
    if ids(r.exclusions):
        text += " - Exclude " + ", ".join(label(t) for t in ids(r.exclusions))
    if ids(r.extras):
        text += " - Extra " + ", ".join(label(t) for t in ids(r.extras))
    return (r.order_id, r.customer_id, r.pizza_id, text)


def ingredients(r, name, recipes, label):
    if name is None:
        return (r.order_id, r.customer_id, r.pizza_id, None)
    excluded = set(ids(r.exclusions))
    portions = [t for t in recipes.get(r.pizza_id, []) if t not in excluded] + ids(r.extras)
    counts = Counter(portions)
    labels = sorted((label(t), f"{n}x{label(t)}" if n > 1 else label(t)) for t, n in counts.items())
    return (r.order_id, r.customer_id, r.pizza_id, f"{name}: " + ", ".join(lab for _, lab in labels))


def test_descriptions(tables):
    got = kitchen.order_item_descriptions(tables["items"], tables["names"], tables["toppings"])
    assert_same_bag(got.collect(), expected_rows(tables, describe))


def test_ingredients(tables):
    got = kitchen.item_ingredients(tables["items"], tables["names"], tables["recipes"], tables["toppings"])
    assert_same_bag(got.collect(), expected_rows(tables, ingredients))
