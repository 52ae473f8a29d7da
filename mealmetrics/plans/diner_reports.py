"""Restaurant reports beyond the loyalty questions: profiles, daily totals,
monthly spend, a points ledger, visit streaks and product affinity.

Where a report needs both per-sale counts and menu prices, the menu is first
reduced to one row per product_id (price and points summed over its listing
rows), so the join to the sales is many-to-one: a sale listed twice on the
menu still counts as one item but earns both prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.functions.points import purchase_points
from mealmetrics.operators.dealing import customer_days
from mealmetrics.operators.joins import member_pairs, priced_purchases
from mealmetrics.plans.loyalty import membership_flag, membership_ledger

_PRICED_SQL = "diner_sales s JOIN menu m ON s.product_id = m.product_id"


def menu_by_product(menu: DataFrame) -> DataFrame:
    """(product_id, __price, __points): sums over the product's menu rows; NULL when no price."""
    return (
        menu.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("price").cast("long").alias("__price"),
            F.sum(purchase_points(F.col("price"), F.col("product_name"))).alias("__points"),
        )
    )


def customer_summary(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One profile row per diner customer (NULL is a customer)."""
    enrolled = (
        members.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("__member", F.lit(True))
    )
    profile = (
        sales.join(menu_by_product(menu), on="product_id", how="left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("__price").cast("long").alias("total_spent"),
            F.count_distinct("order_date").alias("visit_days"),
            F.min("order_date").alias("first_visit"),
            F.max("order_date").alias("last_visit"),
            F.sum("__points").cast("long").alias("points"),
        )
    )
    return profile.join(enrolled, on="customer_id", how="left").select(
        "customer_id",
        "items",
        "total_spent",
        "visit_days",
        "first_visit",
        "last_visit",
        F.coalesce(F.col("__member"), F.lit(False)).alias("is_member"),
        "points",
    )


CUSTOMER_SUMMARY_SQL = """
WITH priced AS (
  SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent,
         CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN CAST(m.price AS BIGINT) * 20
                       ELSE CAST(m.price AS BIGINT) * 10 END) AS BIGINT) AS points
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id GROUP BY s.customer_id
), base AS (
  SELECT customer_id, COUNT(*) AS items, COUNT(DISTINCT order_date) AS visit_days,
         min(order_date) AS first_visit, max(order_date) AS last_visit
  FROM diner_sales GROUP BY customer_id
)
SELECT b.customer_id, b.items, p.total_spent, b.visit_days, b.first_visit, b.last_visit,
       EXISTS (SELECT 1 FROM members mb WHERE mb.customer_id = b.customer_id) AS is_member,
       p.points
FROM base b LEFT JOIN priced p ON b.customer_id IS NOT DISTINCT FROM p.customer_id
"""


def member_conversion(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per distinct enrolment: items and spend before joining against on or after.

    Purchases are first reduced to one row per (customer, date), so the join
    to the enrolments carries at most one row per visit day.
    """
    daily = (
        priced_purchases(sales.where(F.col("order_date").isNotNull()), menu)
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("price").alias("__spent"))
    )
    enrolments = (
        members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date").distinct()
    )
    before = F.col("order_date") < F.col("join_date")
    after = F.col("order_date") >= F.col("join_date")

    def total(column: str, when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast("long")

    return (
        enrolments.join(daily, on="customer_id", how="left")
        .groupBy("customer_id", "join_date")
        .agg(
            total("__n", before).alias("pre_items"),
            total("__spent", before).alias("pre_spent"),
            total("__n", after).alias("post_items"),
            total("__spent", after).alias("post_spent"),
        )
    )


MEMBER_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL),
p AS (SELECT s.customer_id, s.order_date, m.price FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
      WHERE s.order_date IS NOT NULL)
SELECT e.customer_id, e.join_date,
       COUNT(CASE WHEN p.order_date < e.join_date THEN 1 END) AS pre_items,
       CAST(COALESCE(SUM(CASE WHEN p.order_date < e.join_date THEN p.price END), 0) AS BIGINT) AS pre_spent,
       COUNT(CASE WHEN p.order_date >= e.join_date THEN 1 END) AS post_items,
       CAST(COALESCE(SUM(CASE WHEN p.order_date >= e.join_date THEN p.price END), 0) AS BIGINT) AS post_spent
FROM e LEFT JOIN p ON e.customer_id = p.customer_id
GROUP BY e.customer_id, e.join_date
"""


def daily_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items, distinct customers, revenue and member items per order date (NULL included).

    A sale is a member item when its customer's earliest enrolment is on or
    before the sale's date; each sale counts once however many enrolments match.
    """
    first_join = (
        members.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("__first_join"))
    )
    by_customer = (
        sales.join(menu_by_product(menu), on="product_id", how="left")
        .groupBy("order_date", "customer_id")
        .agg(F.count(F.lit(1)).alias("__items"), F.sum("__price").alias("__revenue"))
    )
    member = F.col("__first_join") <= F.col("order_date")
    return (
        by_customer.join(first_join, on="customer_id", how="left")
        .groupBy("order_date")
        .agg(
            F.sum("__items").cast("long").alias("items"),
            F.count("customer_id").alias("customers"),
            F.sum("__revenue").cast("long").alias("revenue"),
            F.coalesce(F.sum(F.when(member, F.col("__items"))), F.lit(0)).cast("long").alias("member_items"),
        )
    )


DAILY_SALES_SQL = """
WITH fj AS (SELECT customer_id, min(join_date) AS first_join FROM members GROUP BY customer_id),
rev AS (SELECT s.order_date, CAST(SUM(m.price) AS BIGINT) AS revenue
        FROM diner_sales s JOIN menu m ON s.product_id = m.product_id GROUP BY s.order_date),
base AS (SELECT s.order_date, COUNT(*) AS items, COUNT(DISTINCT s.customer_id) AS customers,
                COUNT(CASE WHEN fj.first_join <= s.order_date THEN 1 END) AS member_items
         FROM diner_sales s LEFT JOIN fj ON s.customer_id = fj.customer_id GROUP BY s.order_date)
SELECT b.order_date, b.items, b.customers, r.revenue, b.member_items
FROM base b LEFT JOIN rev r ON b.order_date IS NOT DISTINCT FROM r.order_date
"""


def product_daily_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per (order date, exact product name)."""
    return (
        priced_purchases(sales, menu)
        .groupBy("order_date", "product_name")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast("long").alias("revenue"))
    )


PRODUCT_DAILY_SALES_SQL = f"""
SELECT s.order_date, m.product_name, COUNT(*) AS units, CAST(SUM(m.price) AS BIGINT) AS revenue
FROM {_PRICED_SQL} GROUP BY 1, 2
"""


def monthly_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and spend per (customer, first day of the calendar month)."""
    return (
        priced_purchases(sales.where(F.col("order_date").isNotNull()), menu)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("long").alias("spent"))
    )


MONTHLY_SPEND_SQL = f"""
SELECT s.customer_id, CAST(date_trunc('month', s.order_date) AS DATE) AS month, COUNT(*) AS items,
       CAST(SUM(m.price) AS BIGINT) AS spent
FROM {_PRICED_SQL} WHERE s.order_date IS NOT NULL GROUP BY 1, 2
"""


def points_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The membership ledger with the points each row earns under the product rule."""
    return membership_ledger(sales, menu, members).withColumn(
        "points", purchase_points(F.col("price"), F.col("product_name"))
    )



def visit_streaks(sales: DataFrame) -> DataFrame:
    """Each customer's longest run of consecutive purchase days and where it starts.

    Gaps and islands over the distinct (customer, day) pairs: within a run,
    day minus its position is constant.  The window holds one row per
    distinct day of a customer, never the customer's raw rows.
    """
    days = customer_days(sales).where(F.col("order_date").isNotNull())
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    runs = (
        days.withColumn("__island", F.date_sub(F.col("order_date"), position))
        .groupBy("customer_id", "__island")
        .agg(F.count(F.lit(1)).alias("__length"), F.min("order_date").alias("__start"))
    )
    best = runs.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("__length")).alias("neg_length"), F.col("__start").alias("start"))).alias(
            "__best"
        )
    )
    return best.select(
        "customer_id",
        (-F.col("__best.neg_length")).cast("long").alias("longest_streak"),
        F.col("__best.start").alias("streak_start"),
    )


VISIT_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM diner_sales WHERE order_date IS NOT NULL),
i AS (SELECT customer_id, order_date,
             order_date - CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS island
      FROM d),
r AS (SELECT customer_id, island, COUNT(*) AS len, min(order_date) AS start FROM i GROUP BY 1, 2)
SELECT customer_id, CAST(len AS BIGINT) AS longest_streak, start AS streak_start FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY len DESC, start) AS k FROM r
) t WHERE k = 1
"""


def product_affinity(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Baskets holding each unordered pair of different product names.

    A basket is a (customer, day).  Each basket is reduced to its sorted set
    of names, identical sets are counted together, and only then are pairs
    formed, once per distinct set, weighted by how many baskets share it.
    A set holds at most one entry per distinct menu name, so its pair list
    is bounded by the menu, not by the data.
    """
    baskets = (
        priced_purchases(
            sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()), menu
        )
        .where(F.col("product_name").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("product_name")).alias("names"))
        .where(F.size("names") >= 2)
    )
    shared_sets = baskets.groupBy("names").agg(F.count(F.lit(1)).alias("__baskets"))
    pairs = shared_sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "names",
                    lambda a, i: F.transform(
                        F.slice("names", i + 2, F.size("names") - i - 1),
                        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
                    ),
                )
            )
        ).alias("pair"),
        "__baskets",
    )
    return pairs.groupBy(
        F.col("pair.product_a").alias("product_a"), F.col("pair.product_b").alias("product_b")
    ).agg(F.sum("__baskets").cast("long").alias("baskets"))


PRODUCT_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT s.customer_id, s.order_date, m.product_name
           FROM {_PRICED_SQL}
           WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL AND m.product_name IS NOT NULL)
SELECT x.product_name AS product_a, y.product_name AS product_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date
                 AND x.product_name < y.product_name
GROUP BY 1, 2
"""
