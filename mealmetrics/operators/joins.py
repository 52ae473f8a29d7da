"""Joins used across the queries.

No join is hinted: Spark broadcasts a side that its file sizes, or its size at
run time, show to be small, and else shuffles both sides and splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def priced_purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each sale paired with every menu row of equal product_id.

    Columns: customer_id, order_date, product_id, product_name, price.
    NULL ids match nothing, a sale matching two menu rows appears twice and
    unmatched sales drop, as an inner equi-join does.
    """
    return sales.select("customer_id", "order_date", "product_id").join(
        menu.select("product_id", "product_name", "price"), on="product_id", how="inner"
    )


def member_pairs(priced: DataFrame, members: DataFrame, how: str = "inner") -> DataFrame:
    """Priced purchases paired with each enrolment of exactly the same customer_id.

    ``how='left'`` keeps a purchase with no enrolment once, with NULL join_date.
    Members grows with the sales, so the join is left to the planner.
    """
    return priced.join(members.select("customer_id", "join_date"), on="customer_id", how=how)


def delivered_items(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Order items paired with each successful delivery row of the same order.

    ``deliveries`` must carry a cleaned ``cancellation`` column; a row is
    successful when it is NULL.  A repeated delivery row pairs twice.
    """
    successful = deliveries.where(F.col("cancellation").isNull()).select("order_id")
    return items.join(successful, on="order_id", how="inner")
