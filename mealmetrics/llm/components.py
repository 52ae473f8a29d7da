"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the least node among them and the node itself.

    With ``larger_only`` a node moves its larger neighbours, else its smaller
    ones and itself.
    """
    both = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected to, for every linked node.

    ``links`` holds pairs of numbers in its two columns, in any order.
    Alternately hooking larger and smaller neighbours to the least one turns
    each component into a star in a number of rounds that grows with the
    logarithm of its size.  Each round is stored in the shared folder.
    """
    spark = links.sparkSession
    x, y = links.columns
    edges = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = write_table(edges, fresh_folder(spark, "components"))
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _hook(_hook(edges, larger_only=True), larger_only=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct()
    )
