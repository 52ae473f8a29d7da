"""How often customers come back, and how many are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.operators.dealing import customer_days
from mealmetrics.operators.merge import merge_into_buckets, read_bucketed, store_bucketed


def time_to_next_visit(sales: DataFrame) -> DataFrame:
    """Survival curve of the days until a customer's next visit.

    A visit is a day with a purchase.  The wait after a customer's last visit
    is still open and counts as long as it has lasted, up to the latest visit of all.
    For each number of days that an ended wait took: ``at_risk``, the waits
    that lasted at least so long; ``returned``, those that ended then; and
    ``still_away``, the estimated share of visits without a return by then.

    A customer's window holds one row a day, and the curve one row for each
    length of a wait, so neither grows beyond the calendar.
    """
    visits = customer_days(sales).where("customer_id is not null and order_date is not null")
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    # open waits are counted by their first day, as their length depends on the latest day of all
    waits = (
        visits.withColumn("next", following)
        .groupBy(F.datediff("next", "order_date").alias("days"), F.when(F.col("next").isNull(), F.col("order_date")).alias("since"))
        .agg(F.count(F.lit(1)).alias("waits"))
    )
    calendar = Window.partitionBy(F.lit(0))
    lengths = (
        waits.withColumn("latest", F.max("since").over(calendar))
        .groupBy(F.coalesce("days", F.datediff("latest", "since")).alias("days"))
        .agg(F.sum("waits").alias("waits"), F.coalesce(F.sum(F.when(F.col("since").isNull(), F.col("waits"))), F.lit(0)).alias("returned"))
        .withColumn("at_risk", F.sum("waits").over(calendar.orderBy(F.desc("days"))))
        .where("returned > 0")
    )
    stayed = F.col("at_risk") - F.col("returned")
    upward = calendar.orderBy("days")
    share = F.when(F.min(stayed).over(upward) == 0, 0.0).otherwise(
        F.exp(F.sum(F.when(stayed > 0, F.log(stayed / F.col("at_risk"))).otherwise(0.0)).over(upward))
    )
    return lengths.select("days", "at_risk", "returned", share.alias("still_away"))


#: Binary logarithm of the customers that a sketch keeps; the error is about 1 / sqrt(2 ** SKETCH_SIZE), 0.8 %.
SKETCH_SIZE = 14
#: Files that the stored sketches are spread over, by day.
DAY_BUCKETS = 16


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """One theta sketch of the customers of each day: ``order_date`` and ``customers``.

    The letter before each code makes an empty code count, which the sketch ignores.
    """
    return (
        sales.where("customer_id is not null and order_date is not null")
        .groupBy("order_date")
        .agg(F.theta_sketch_agg(F.concat(F.lit("c"), "customer_id"), SKETCH_SIZE).alias("customers"))
    )


def store_daily_customers(sales: DataFrame, path: str) -> DataFrame:
    """Store the daily sketches under ``path``."""
    return store_bucketed(daily_customer_sketches(sales), path, "order_date", buckets=DAY_BUCKETS)


def add_late_purchases(late_sales: DataFrame, path: str, label: str) -> DataFrame:
    """Merge purchases that came later into the stored sketches of their own days.

    Running it again with the same ``label`` changes nothing.
    """
    late = daily_customer_sketches(late_sales)
    days = late.select("order_date")
    stored = read_bucketed(late.sparkSession, path, late.schema).join(days, "order_date", "left_semi")
    merged = stored.unionByName(late).groupBy("order_date").agg(
        F.theta_union_agg("customers", F.lit(SKETCH_SIZE)).alias("customers")
    )
    return merge_into_buckets(
        late.sparkSession, path, "order_date", days, merged, label, buckets=DAY_BUCKETS, only_replaced=True
    )


def active_customers(sketches: DataFrame, first_day, last_day) -> int:
    """Estimated customers with a purchase from ``first_day`` to ``last_day``, from stored daily sketches alone."""
    period = sketches.where(F.col("order_date").between(F.lit(first_day), F.lit(last_day)))
    return period.agg(F.theta_sketch_estimate(F.theta_union_agg("customers", F.lit(SKETCH_SIZE)))).first()[0] or 0


def rolling_active_customers(sketches: DataFrame, period_days: int = 30) -> DataFrame:
    """For every day from the first to the last, the customers of the ``period_days`` days that end with it.

    ``sketches`` holds one row a day, as from :func:`daily_customer_sketches`.
    Each is sent to the days whose period it is in and merged there.
    """
    span = sketches.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("last is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    reached = sketches.select(
        F.explode(F.sequence("order_date", F.date_add("order_date", period_days - 1))).alias("day"), "customers"
    )
    merged = reached.groupBy("day").agg(
        F.theta_sketch_estimate(F.theta_union_agg("customers", F.lit(SKETCH_SIZE))).alias("active_customers")
    )
    return days.join(merged, "day", "left").select("day", F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"))
