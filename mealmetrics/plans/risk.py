"""Cancellation risk: a logistic regression scoring each order's chance of cancellation.

Per order: time of day and week, item count and share of customised items,
and the cancellation history of its customer and of its courier *before
the order's day*.  History is built from per-(customer, day) and
per-(courier, day) totals with a running window over days, so no window
ever holds more than one row per day of one customer or courier.

The model is trained on the labelled orders of the earliest 80% of order
time and evaluated on the rest; every order, labelled or not, is scored.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.operators.ranking import count_where
from mealmetrics.plans.delivery import clean_deliveries, clean_order_items
from mealmetrics.workspace import cut_lineage

FEATURES = (
    "hour_sin",
    "hour_cos",
    "weekday_sin",
    "weekday_cos",
    "items",
    "changed_share",
    "customer_prior_orders",
    "customer_prior_rate",
    "runner_prior_orders",
    "runner_prior_rate",
)
TRAIN_SHARE = 0.8


def _with_prior_history(orders: DataFrame, who: str, prefix: str) -> DataFrame:
    """Add <prefix>_prior_orders and <prefix>_prior_rate: labelled orders and the
    smoothed cancellation rate of ``who`` on days before each order's day."""
    daily = orders.groupBy(who, "order_day").agg(
        F.count("cancelled").alias("__n"),
        count_where(F.col("cancelled") == 1).alias("__c"),
    )
    earlier = Window.partitionBy(who).orderBy("order_day").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        F.col(who).alias("__who"),
        F.col("order_day").alias("__day"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).cast("double").alias(f"{prefix}_prior_orders"),
        ((F.coalesce(F.sum("__c").over(earlier), F.lit(0)) + 1.0)
         / (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) + 2.0)).alias(f"{prefix}_prior_rate"),
    )
    on = F.col(who).eqNullSafe(F.col("__who")) & (F.col("order_day") == F.col("__day"))
    unknown = {f"{prefix}_prior_orders": 0.0, f"{prefix}_prior_rate": 0.5}
    return orders.join(history, on=on, how="left").drop("__who", "__day").fillna(unknown)


def order_features(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per order with its features and label (1 cancelled, 0 delivered, NULL unknown).

    An order without a time has no time of day or week (their features are 0)
    and no earlier days to take a history from.
    """
    items = clean_order_items(customer_orders).where(F.col("order_id").isNotNull())
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    orders = items.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("items"),
        count_where(changed).alias("__changed"),
    )
    outcomes = (
        clean_deliveries(runner_orders)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("runner_id").alias("runner_id"),
            F.max(F.col("cancellation").isNotNull().cast("int")).alias("cancelled"),
        )
    )
    base = orders.join(outcomes, on="order_id", how="left")
    hour = F.hour("order_time") + F.minute("order_time") / 60.0
    weekday = F.dayofweek("order_time") - 1
    return base.select(
        "order_id",
        "customer_id",
        "runner_id",
        "order_time",
        F.to_date("order_time").alias("order_day"),
        "cancelled",
        *[
            F.coalesce(wave(part * (2 * math.pi / length)), F.lit(0.0)).alias(name)
            for name, wave, part, length in (
                ("hour_sin", F.sin, hour, 24),
                ("hour_cos", F.cos, hour, 24),
                ("weekday_sin", F.sin, weekday, 7),
                ("weekday_cos", F.cos, weekday, 7),
            )
        ],
        F.col("items").cast("double").alias("items"),
        (F.col("__changed") / F.col("items")).alias("changed_share"),
    )


def cancellation_risk(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    reg_param: float = 0.01,
    max_iter: int = 100,
) -> DataFrame:
    """Score every order's probability of cancellation.

    Columns: order_id, customer_id, runner_id, order_time,
    cancel_probability, cancelled (the label, NULL when the order has no
    delivery row), split ('train', 'holdout' or 'unlabelled').

    Where the training orders are all cancelled, all delivered or missing,
    every order gets the share of cancelled ones, smoothed by one of each kind.
    """
    features = order_features(customer_orders, runner_orders)
    features = _with_prior_history(features, "customer_id", "customer")
    features = cut_lineage(_with_prior_history(features, "runner_id", "runner"))
    cutoff = features.agg(
        F.percentile_approx(F.unix_date("order_day"), TRAIN_SHARE, 10_000)
    ).first()[0]
    split = (
        F.when(F.col("cancelled").isNull(), "unlabelled")
        .when(F.unix_date("order_day") < F.lit(cutoff), "train")
        .otherwise("holdout")
    )
    features = features.withColumn("split", split).withColumn("label", F.col("cancelled").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="__features",
                labelCol="label",
                probabilityCol="__probability",
                rawPredictionCol="__raw_prediction",
                predictionCol="__prediction",
                regParam=reg_param,
                maxIter=max_iter,
            ),
        ]
    )
    known, cancelled, trained, trained_cancelled = features.agg(
        F.count("label"),
        F.coalesce(F.sum("label"), F.lit(0.0)),
        F.count(F.when(F.col("split") == "train", 1)),
        F.coalesce(F.sum(F.when(F.col("split") == "train", F.col("label"))), F.lit(0.0)),
    ).first()
    if 0 < trained_cancelled < trained:
        model = pipeline.fit(features.where(F.col("split") == "train"))
        scored = model.transform(features).withColumn("__chance", vector_to_array("__probability")[1])
    else:  # nothing tells cancelled orders from others
        scored = features.withColumn("__chance", F.lit((cancelled + 1) / (known + 2)))
    return scored.select(
        "order_id",
        "customer_id",
        "runner_id",
        "order_time",
        F.col("__chance").alias("cancel_probability"),
        F.col("cancelled").cast("int").alias("cancelled"),
        "split",
    )
