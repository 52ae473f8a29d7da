"""Merging changes into a stored table by rewriting only the buckets they touch.

A stored table is partitioned by ``__bucket``, a hash of its key columns, into
a fixed number of buckets.  A merge deletes every row whose key is listed as
replaced, adds the new rows, and reads and rewrites only the buckets those keys
fall in.  Spark lets several tasks write a large bucket.  Each bucket also
holds a marker row, so that one whose last row goes is overwritten like any
other.

The merge is safe to rerun after a stop at any point:

1. the new content of the touched buckets is computed from the *current*
   table and written to ``_staging/<label>`` (a complete staged copy is
   reused, never recomputed from a half-updated table);
2. the staged buckets replace the table's buckets (dynamic partition
   overwrite: untouched buckets stay);
3. ``_applied/<label>`` records that the change is in; a rerun with the same
   label does nothing.  The staged copy is then removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealmetrics.sources.storage import is_complete, path_exists, remove_own_folder

BUCKET = "__bucket"
MARKER = "__marker"
DEFAULT_BUCKETS = 64


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def bucket_of(key: str | Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in _keys(key)]), F.lit(buckets))


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(MARKER, T.BooleanType()), T.StructField(BUCKET, T.LongType())])


def _write_buckets(rows: DataFrame, buckets: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``rows`` (with their ``BUCKET``) and a marker row for each of ``buckets``."""
    marked = rows.withColumn(MARKER, F.lit(False)).unionByName(
        buckets.select(BUCKET, F.lit(True).alias(MARKER)), allowMissingColumns=True
    )
    (
        marked.hint("rebalance", BUCKET)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def store_bucketed(
    df: DataFrame, path: str, key: str | Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` under ``path`` and return its rows."""
    spark = df.sparkSession
    _write_buckets(df.withColumn(BUCKET, bucket_of(key, buckets)), spark.range(buckets).toDF(BUCKET), path)
    return read_bucketed(spark, path, df.schema)


def _read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a bucketed table with their ``BUCKET`` (empty when it holds no file yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _stored_schema(schema)).drop(MARKER)
    return spark.read.schema(_stored_schema(schema)).parquet(path).where(~F.col(MARKER)).drop(MARKER)


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a bucketed table (empty when it holds no file yet)."""
    return _read_stored(spark, path, schema).drop(BUCKET)


def merge_into_buckets(
    spark: SparkSession,
    path: str,
    key: str | Sequence[str],
    replaced_keys: DataFrame,
    new_rows: DataFrame,
    label: str,
    buckets: int = DEFAULT_BUCKETS,
    only_replaced: bool = False,
) -> DataFrame:
    """Delete rows whose key is in ``replaced_keys``, add ``new_rows``, rewrite touched buckets.

    ``replaced_keys`` holds the key columns (NULL is a key value);
    ``new_rows`` has the table's columns.  ``only_replaced`` says that all their
    keys are in ``replaced_keys`` too, so that they need not be computed an
    extra time to find their buckets.  The table may not exist yet.
    Returns the table after the merge.
    """
    keys = _keys(key)
    schema = new_rows.schema
    applied = f"{path}/_applied/{label}"
    staging = f"{path}/_staging/{label}"
    if not is_complete(spark, applied):
        staged_here = not is_complete(spark, staging)
        if staged_here:
            replaced = replaced_keys.select(*[F.col(k).alias(f"__replaced_{k}") for k in keys]).distinct()
            added = new_rows.withColumn(BUCKET, bucket_of(keys, buckets))
            changed = replaced.select(bucket_of([f"__replaced_{k}" for k in keys], buckets).alias(BUCKET))
            if not only_replaced:
                changed = changed.unionByName(added.select(BUCKET))
            touched = sorted(r[0] for r in changed.distinct().collect())
            match = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__replaced_{k}")) for k in keys])
            kept = (
                _read_stored(spark, path, schema)
                .where(F.col(BUCKET).isin(touched))
                .join(replaced, on=match, how="left_anti")
            )
            _write_buckets(
                kept.unionByName(added), spark.createDataFrame([(b,) for b in touched], f"{BUCKET} bigint"), staging
            )
        (
            spark.read.schema(_stored_schema(schema))
            .parquet(staging)
            .hint("rebalance", BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(path)
        )
        spark.createDataFrame([(label,)], "label string").write.mode("overwrite").parquet(applied)
        if staged_here:
            remove_own_folder(spark, staging)
    return read_bucketed(spark, path, schema)
