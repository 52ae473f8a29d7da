"""Reproducible shuffle of a corpus into shards of equal row counts.

Every document gets a global row number.  A Feistel network permutes the
numbers from 0 to n - 1; the permuted number gives shard and slot by division.
The permutation depends on n and the seed only, so the place of any row number
can be computed without looking at data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmetrics.llm.numbering import numbered
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

ROUNDS = 4
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def _network(number: Column, side: int, seed: int, backwards: bool = False) -> Column:
    """One pass of the network: a permutation of the numbers from 0 to side * side - 1."""
    n = F.lit(side).cast("long")

    def halves(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"))

    def forth(s: Column, key: Column) -> Column:
        return halves(s["right"], F.pmod(s["left"] + F.pmod(F.xxhash64(key, s["right"]), n), n))

    def back(s: Column, key: Column) -> Column:
        return halves(F.pmod(s["right"] - F.pmod(F.xxhash64(key, s["left"]), n), n), s["left"])

    keys = [F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)]
    right = F.pmod(number, n)
    return F.aggregate(
        F.array(*(keys[::-1] if backwards else keys)),
        halves(((number - right) / n).cast("long"), right),
        back if backwards else forth,
        lambda s: s["left"] * n + s["right"],
    )


def _passes(spark: SparkSession, rows: int, side: int, seed: int) -> int:
    """Most passes that any row number takes until it is below ``rows`` again.

    Only the numbers from ``rows`` to side * side - 1, at most 2 * side, can
    need another pass, and of these only those that a row number leads to.
    """
    beyond = spark.range(rows, side * side, numPartitions=1).where(
        _network(F.col("id"), side, seed, backwards=True) < rows
    )
    passes = 1
    while not beyond.isEmpty():
        passes += 1
        beyond = beyond.select(_network(F.col("id"), side, seed).alias("id")).where(F.col("id") >= rows)
    return passes


def permuted(spark: SparkSession, number: Column, rows: int, seed: int = 0) -> Column:
    """Where the shuffle of ``rows`` rows puts the row with this number, from 0."""
    side = isqrt(max(rows - 1, 0)) + 1
    more = F.sequence(F.lit(1), F.lit(_passes(spark, rows, side, seed) - 1)) if side * side > rows else None
    first = _network(number, side, seed)
    if more is None:
        return first
    return F.aggregate(more, first, lambda at, _: F.when(at < rows, at).otherwise(_network(at, side, seed)))


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all ``docs`` out to ``shards`` shards whose row counts differ by one at most.

    Returns one row per document: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus ``ROW_BYTES``; a null text has none), ``text_crc32`` (0 for a
    null text), ``shard`` and ``slot``, gapless from 0 in every shard.  Rows
    that agree in id, size and checksum are interchangeable; null ids are an
    id like any other.  No documents give no rows.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
    )
    stored = write_table(sized, fresh_folder(spark, "shards"))
    rows = stored.count()
    if not rows:
        return stored.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    place = permuted(spark, F.col("row_number"), rows, seed)
    return (
        numbered(stored, ["doc_id", "size", "text_crc32"])
        .withColumn("__place", place)
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
            F.expr(f"__place div {shards}").alias("slot"),
        )
    )
