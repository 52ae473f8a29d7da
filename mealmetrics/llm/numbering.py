"""Gapless row numbers without sorting a whole table, or one frequent group, in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], within: str | None = None, ranges: int = 2048) -> DataFrame:
    """Add ``row_number``, a gapless number from 0 fixed by the rows' contents alone.

    ``keys`` name the columns that tell rows apart; rows equal in all of them
    are interchangeable.  ``within`` names a column without nulls whose values
    are numbered separately.  A hash of the keys deals the rows of each value
    out to ``ranges`` ranges; the ranges' sizes, at most ``ranges`` rows for
    each value, say where each range starts.  ``df`` is read twice and should
    be a stored table.
    """
    spread = df.select(
        "*",
        (F.col(within) if within else F.lit(0)).alias("__group"),
        F.pmod(F.xxhash64(*keys), F.lit(ranges)).cast("int").alias("__range"),
    )
    before = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy("__group", "__range")
        .agg(F.count(F.lit(1)).alias("__size"))
        .select("__group", "__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    )
    own = Window.partitionBy("__group", "__range").orderBy(*keys)
    return (
        spread.withColumn("__own", F.row_number().over(own) - 1)
        .join(F.broadcast(starts), ["__group", "__range"])
        .select(*df.columns, (F.col("__start") + F.col("__own")).cast("long").alias("row_number"))
    )
