"""Replacing arrays of ids by their names from a dimension table.

Each distinct array is resolved once, by joining its ids to the table, and
matched back to the rows on its value.  Few distinct arrays are in use, however
many rows there are.  They are stored first, so that Spark knows how few and leaves
the rows where they are: shuffled by array, most would meet in one task.  Ids
without a name keep their id as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder


def name_arrays(
    df: DataFrame, id_columns: Sequence[str], names: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Add ``<column>_names`` (array<string>, same order) for each array<int> column in ``id_columns``.

    ``names`` may list an id twice; the smaller name is used.
    """
    pairs = names.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(
        F.min(name_col).alias("__name")
    )
    out = df
    for c in id_columns:
        listed = df.where(F.size(c) > 0).select(F.col(c).alias("__ids")).distinct()
        labels = (
            listed.select("__ids", F.posexplode("__ids").alias("__at", "__id"))
            .join(pairs, on="__id", how="left")
            .groupBy("__ids")
            .agg(
                F.array_sort(
                    F.collect_list(F.struct("__at", F.coalesce("__name", F.col("__id").cast("string")).alias("n")))
                ).alias("__labels")
            )
        )
        named = F.coalesce(F.transform("__labels", lambda s: s["n"]), F.array().cast("array<string>"))
        out = (
            out.join(write_table(labels, fresh_folder(df.sparkSession, "named_arrays")), on=F.col(c) == F.col("__ids"), how="left")
            .withColumn(f"{c}_names", named)
            .drop("__ids", "__labels")
        )
    return out
