"""What customers ask for together, and what they buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.operators.dealing import dealt, tasks_for
from mealmetrics.workspace import cut_lineage

#: Taken off the least share, so that rounding never loses a pattern that just reaches it.
ROUNDING = 1e-9


def extra_topping_rules(customer_orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Which further topping goes with the extra toppings asked for so far.

    A request is the set of topping ids in one order item's ``extras``.  For each
    set of two or more ids in at least ``min_share`` of all requests, and each id in it:
    ``given``, the other ids; ``suggested``, that id; ``requests`` with the whole set;
    ``confidence``, their share of the requests with the given ids; and ``lift``,
    that share against the one among all requests.
    """
    entries = F.transform(F.split("extras", ","), lambda e: F.trim(e))
    ids = F.transform(F.filter(entries, lambda e: e.rlike(r"^[0-9]{1,9}\z")), lambda e: e.cast("int"))
    requests = cut_lineage(
        customer_orders.select(F.array_distinct(ids).alias("items")).where("size(items) > 0")
    )
    total = requests.count()
    if not total:
        schema = "given string, suggested int, requests bigint, confidence double, lift double"
        return customer_orders.sparkSession.createDataFrame([], schema)
    found = FPGrowth(minSupport=min_share * (1 - ROUNDING)).fit(requests).freqItemsets
    common = cut_lineage(found.where(F.col("freq") / total >= min_share).select(F.sort_array("items").alias("items"), "freq"))
    split = common.where("size(items) > 1").select("items", "freq", F.explode("items").alias("suggested"))
    with_others = split.withColumn("others", F.array_remove("items", F.col("suggested")))
    alone = common.where("size(items) = 1").select(F.col("items")[0].alias("suggested"), F.col("freq").alias("__alone"))
    confidence = F.col("freq") / F.col("__given")
    return (
        with_others.join(common.select(F.col("items").alias("others"), F.col("freq").alias("__given")), "others")
        .join(alone, "suggested")
        .select(
            F.array_join(F.col("others").cast("array<string>"), ", ").alias("given"), "suggested",
            F.col("freq").alias("requests"), confidence.alias("confidence"),
            (confidence / (F.col("__alone") / total)).alias("lift"),
        )
    )


def product_sequences(sales: DataFrame, menu: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Products that customers buy on later days after others.

    ``products`` lists two or more names, each bought on a later day than the one
    before it by at least ``min_share`` of all customers; ``customers`` counts them, and
    ``follow_share`` is their share of those who have the sequence without its last name.

    A name that too few customers bought can't be in a sequence and is left out
    first, as are repeats on one day.
    """
    named = menu.where("product_name is not null").select("product_id", "product_name").distinct()
    bought = cut_lineage(
        dealt(sales.where("customer_id is not null and order_date is not null"), tasks_for(sales), "customer_id", "order_date")
        .join(named, "product_id").select("customer_id", "order_date", "product_name").distinct()
    )
    customers = bought.select("customer_id").distinct().count()
    often = (
        bought.select("customer_id", "product_name").distinct().groupBy("product_name").count()
        .where(F.col("count") >= customers * min_share * (1 - ROUNDING)).select("product_name")
    )
    days = bought.join(often, "product_name").groupBy("customer_id", "order_date").agg(F.collect_list("product_name").alias("names"))
    histories = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("order_date", "names"))).alias("days"))
    schema = "products array<string>, customers bigint, follow_share double"
    sequences = cut_lineage(histories.select(F.col("days.names").alias("sequence")))
    if sequences.isEmpty():
        return sales.sparkSession.createDataFrame([], schema)
    # the share is of all customers, those without a frequent name included
    support = min_share * (1 - ROUNDING) * customers / sequences.count()
    mined = PrefixSpan(minSupport=support, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    single = mined.where(F.forall("sequence", lambda names: F.size(names) == 1) & (F.col("freq") / customers >= min_share))
    found = cut_lineage(single.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers")))
    begun = found.select(F.col("products").alias("__begun"), F.col("customers").alias("__customers"))
    return found.join(begun, F.slice("products", F.lit(1), F.size("products") - 1) == F.col("__begun")).select(
        "products", "customers", (F.col("customers") / F.col("__customers")).alias("follow_share")
    )
