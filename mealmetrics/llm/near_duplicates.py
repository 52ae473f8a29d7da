"""Groups of documents whose SimHash fingerprints differ in a few bits.

Two fingerprints at most four bits apart differ in at most two bits once the
block of bits in which they differ most is left out.  They then meet in the
middle: every fingerprint emits, for each of three blocks left out, all
variants with at most one other bit changed, and a shuffle on the variants
brings both together.  (All variants of the whole fingerprint within two bits
would be 2,081 rows for each document; these are 131.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmetrics.llm.components import components
from mealmetrics.llm.fingerprints import fingerprints
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

BITS = 64
MAX_DISTANCE = 4


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def _blocks() -> list[int]:
    """Masks of the blocks of bits, one of which is left out at a time."""
    edges = [0, 21, 42, BITS]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _rest(fingerprint: Column, block: int) -> Column:
    """``fingerprint`` with a tag in place of ``block``."""
    return fingerprint.bitwiseAND(_signed((1 << BITS) - 1 - block)).bitwiseOR(_signed(block & -block))


def _variants(fingerprint: Column) -> Column:
    """Every variant that ``fingerprint`` emits."""
    flips = [[0, *(1 << b for b in range(BITS) if not block >> b & 1)] for block in _blocks()]
    return F.concat(
        *(
            F.transform(F.array(*map(_signed, masks)), _rest(fingerprint, block).bitwiseXOR)
            for block, masks in zip(_blocks(), flips)
        )
    )


def _meeting_variant(a: Column, b: Column) -> Column:
    """The one variant, of those that both emit, at which a pair is counted."""
    choice = F.lit(None).cast("long")
    for block in reversed(_blocks()):
        kept = _signed((1 << BITS) - 1 - block)
        apart = a.bitwiseXOR(b).bitwiseAND(kept)
        lowest = apart.bitwiseAND(F.bitwise_not(apart) + 1)
        rest = _rest(a, block)
        choice = F.when(
            F.bit_count(apart) <= MAX_DISTANCE // 2,
            F.when(F.bit_count(apart) == 2, rest.bitwiseXOR(lowest)).otherwise(rest),
        ).otherwise(choice)
    return choice


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs of fingerprints at most ``MAX_DISTANCE`` bits apart, as ``a`` < ``b``; hardly any comes twice."""
    emitted = distinct.select("fingerprint", F.explode(_variants(F.col("fingerprint"))).alias("variant"))
    # Spark takes the variants to be no more than the fingerprints and would broadcast them
    left, right = emitted.alias("l"), emitted.alias("r").hint("merge")
    a, b = F.col("l.fingerprint"), F.col("r.fingerprint")
    return left.join(
        right,
        (F.col("l.variant") == F.col("r.variant"))
        & (a < b)
        & (F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE)
        & (F.col("l.variant") == _meeting_variant(a, b)),
    ).select(a.alias("a"), b.alias("b"))


def near_duplicates(docs: DataFrame, words_in_shingle: int = 4) -> DataFrame:
    """Group all ``docs`` by chains of fingerprints at most four bits apart.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``,
    ``fingerprint`` (a signed number), ``component_id``, the smallest
    ``doc_id`` of its group, and ``first``, whether it is the document that
    stands for the group: the one with that id and, if several texts share it,
    the smallest hash.  Texts without words, null ones included, share
    fingerprint zero.  A group whose ids are all null has a null
    ``component_id``.  Rows that repeat both id and text are one document.
    """
    spark = docs.sparkSession
    stored = write_table(fingerprints(docs, words_in_shingle), fresh_folder(spark, "fingerprints"))
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = stored.groupBy("fingerprint").agg(F.min(by_id).alias("least"))
    found = components(linked_fingerprints(distinct.select("fingerprint")))
    rooted = distinct.join(found.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("first"))
    first = rooted.join(smallest.hint("merge"), "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_hash")
    )
    # merged, as there are nearly as many fingerprints as documents: Spark's driver need not hold them
    return stored.join(first.hint("merge"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id",
        (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))).alias("first"),
    )
