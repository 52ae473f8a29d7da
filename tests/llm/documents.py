"""Small tables of odd documents, all invented for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Extra columns carry names that the operators use for their own results.
SCHEMA = "doc_id bigint, text string, n_words int, size string, fingerprint int, shard string, `class` int, line int, words string"


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]], partitions: int = 3) -> DataFrame:
    filled = [(doc, text, 1, "x", 2, "y", 3, 4, "z") for doc, text in rows]
    return spark.createDataFrame(filled, SCHEMA).repartition(partitions)


def prose(rnd: random.Random, words: int, vocabulary: int = 400) -> str:
    made = [f"w{int(vocabulary * rnd.random() ** 2)}" for _ in range(words)]
    return "".join(w + ("\n" if i % 17 == 16 else " ") for i, w in enumerate(made)).strip()


def odd_rows(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Null ids and texts, empty, blank, repeated, near-repeated, non-Latin and very long ones."""
    rnd = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = [(i, prose(rnd, rnd.randint(1, 120))) for i in range(40)]
    first = rows[3][1] or ""
    rows += [(50, None), (51, ""), (52, " \n\t "), (53, first), (54, first), (55, first + " more"), (55, first + " more")]
    rows += [(None, None), (None, first), (None, first), (56, "Ünïcödé 日本語 😀\r\n　é"), (57, "<|endoftext|> a  b")]
    rows += [(58, prose(rnd, 20_000)), (59, "a" * 5_000), (60, "the end")]
    return rows
