"""Top-rank-per-group and top-k without funnelling a large group into one task.

Keeping the rows at a group's first (or last) value is a dense rank of 1.
Instead of a window over each whole group, the extreme value is found with
a partially aggregated ``groupBy`` and the rows are matched back with an
equi-join on (group, value): a group holding a third of the data is then
spread over the tasks by value, not piled into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _renamed(keys: Sequence[str]) -> dict[str, str]:
    return {k: f"__key_{i}" for i, k in enumerate(keys)}


def rows_at_extreme(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    largest: bool = False,
    nulls_first: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the smallest (or largest) in their group.

    NULL keys form their own group.  With ``nulls_first`` a NULL value sorts
    before every value, so a group holding a NULL value keeps only its NULL
    rows; otherwise NULL values never qualify.  Ties and repeated rows are
    all kept, as a dense rank of 1 keeps them.
    """
    pick = F.max(value) if largest else F.min(value)
    if nulls_first:
        pick = F.when(F.bool_or(F.col(value).isNull()), F.lit(None)).otherwise(pick)
    names = _renamed(keys)
    extremes = df.groupBy(*[F.col(k).alias(names[k]) for k in keys]).agg(
        pick.alias("__extreme")
    )
    if not nulls_first:
        extremes = extremes.where(F.col("__extreme").isNotNull())
    cond = [F.col(k).eqNullSafe(F.col(names[k])) for k in keys]
    cond.append(F.col(value).eqNullSafe(F.col("__extreme")))
    joined = df.join(extremes, on=_and_all(cond), how="inner")
    return joined.select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true; 0, never NULL, when none are."""
    return F.count(F.when(predicate, F.lit(1)))


def _and_all(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
