"""Products to suggest to each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_recommendations(sales: DataFrame, menu: DataFrame, suggestions: int = 5) -> DataFrame:
    """Up to ``suggestions`` products that each customer never bought, best first.

    Two products are alike as far as the same customers bought both (the cosine
    of their customers).  A product's score for a customer is its likeness to all that
    they bought, added up; ties go to the product with more customers.

    Columns: customer_id, rank, product_name, score.  A customer is one row with
    the set of names bought, so no set is larger than the menu; equal sets
    are paired up once.  The table of likenesses grows with the menu alone.
    """
    named = menu.where("product_name is not null").select("product_id", "product_name").distinct()
    baskets = (
        sales.where("customer_id is not null")
        .join(named, "product_id")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("product_name")).alias("bought"))
    )
    pairs = (
        baskets.groupBy("bought").agg(F.count(F.lit(1)).alias("customers"))
        .select("bought", "customers", F.explode("bought").alias("product"))
        .select("product", "customers", F.explode("bought").alias("other"))
        .groupBy("product", "other").agg(F.sum("customers").alias("customers"))
    )
    alone = pairs.where("product = other").select("product", F.col("customers").alias("own"))
    # every name on the menu, the most popular first
    ranked = (
        named.select(F.col("product_name").alias("product")).distinct().join(alone, "product", "left")
        .agg(F.array_sort(F.collect_list(F.struct((-F.coalesce("own", F.lit(0))).alias("fewer"), "product"))).alias("all"))
        .select("all.product")
    )
    likeness = (
        pairs.join(alone, "product")
        .join(alone.select(F.col("product").alias("other"), F.col("own").alias("others")), "other")
        .select("product", "other", (F.col("customers") / F.sqrt(F.col("own") * F.col("others"))).alias("alike"))
        .groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("other", "alike"))).alias("alike"))
        .withColumn("names", ranked.scalar())
        .select("product", F.transform("names", lambda p: F.coalesce(F.col("alike")[p], F.lit(0.0))).alias("alike"))
        .agg(F.map_from_entries(F.collect_list(F.struct("product", "alike"))))
    )
    scores = F.aggregate(
        "bought",
        F.transform("names", lambda _: F.lit(0.0)),
        lambda total, product: F.zip_with(total, F.col("alike")[product], lambda a, b: a + b),
    )
    scored = F.transform(F.col("names"), lambda p, i: F.struct((-F.col("scores")[i]).alias("worse"), i.alias("place"), p.alias("name")))
    unbought = F.filter(scored, lambda s: ~F.array_contains("bought", s["name"]))
    return (
        baskets.withColumn("names", ranked.scalar())
        .withColumn("alike", likeness.scalar())
        .select("customer_id", "bought", "names", scores.alias("scores"))
        .select("customer_id", F.posexplode(F.slice(F.array_sort(unbought), 1, suggestions)).alias("at", "best"))
        .select(
            "customer_id", (F.col("at") + 1).alias("rank"), F.col("best.name").alias("product_name"),
            (-F.col("best.worse")).alias("score"),
        )
    )
