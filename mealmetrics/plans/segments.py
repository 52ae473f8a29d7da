"""Customer segmentation: k-means over spend, visit frequency, recency and membership.

Features come from one partially aggregated pass over the purchases
(:func:`mealmetrics.plans.diner_reports.customer_summary`); Spark ML's
distributed k-means then iterates until the centres move less than ``tol``
or ``max_iter`` rounds have run.  Segments are renumbered by ascending mean
spend, so segment 0 is always the lowest-spending group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.plans.diner_reports import customer_summary
from mealmetrics.workspace import cut_lineage

FEATURES = ("log_spend", "log_visits", "recency_days", "member")


def customer_features(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One feature row per customer; recency counts days back from the latest purchase date.

    A customer without a dated purchase gets the longest possible recency
    (the whole span of the data plus one day).
    """
    first_day, last_day = sales.agg(F.min("order_date"), F.max("order_date")).first()
    summary = customer_summary(sales, menu, members)
    if last_day is None:
        recency = F.lit(0)
        longest = 0
    else:
        recency = F.datediff(F.lit(last_day), F.col("last_visit"))
        longest = (last_day - first_day).days + 1
    return summary.select(
        "customer_id",
        "items",
        "total_spent",
        "visit_days",
        F.coalesce(recency, F.lit(longest)).cast("double").alias("recency_days"),
        "is_member",
        F.log1p(F.coalesce(F.col("total_spent"), F.lit(0)).cast("double")).alias("log_spend"),
        F.log1p(F.col("visit_days").cast("double")).alias("log_visits"),
        F.col("is_member").cast("double").alias("member"),
    )


def customer_segments(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    k: int = 4,
    max_iter: int = 100,
    tol: float = 1e-6,
    seed: int = 7,
) -> DataFrame:
    """Assign every diner customer (NULL included) to one of ``k`` segments, fewer if fewer customers differ.

    Columns: customer_id, segment, items, total_spent, visit_days,
    recency_days, is_member.
    """
    features = cut_lineage(customer_features(sales, menu, members))
    k = min(k, features.select(*FEATURES).distinct().limit(k).count())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            KMeans(
                featuresCol="__features",
                predictionCol="__cluster",
                k=k,
                maxIter=max_iter,
                tol=tol,
                seed=seed,
            ),
        ]
    )
    if k > 1:
        assigned = pipeline.fit(features).transform(features)
    else:  # all customers are alike, or there are none
        assigned = features.withColumn("__cluster", F.lit(0))
    # Renumber clusters by mean spend; the lookup holds at most k rows.
    order = (
        assigned.groupBy("__cluster")
        .agg(F.avg("log_spend").alias("__spend"))
        .withColumn("segment", F.row_number().over(Window.orderBy("__spend", "__cluster")) - 1)
    )
    return assigned.join(F.broadcast(order), on="__cluster").select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "items",
        "total_spent",
        "visit_days",
        F.col("recency_days").cast("long").alias("recency_days"),
        "is_member",
    )
