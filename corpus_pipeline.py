"""From raw documents to packed training sequences.

The stages reject low-quality documents, take repeated lines out, keep one of
each group of near duplicates, drop documents that hold benchmark passages and
pack the rest.  Each stage's result is stored before the next one reads it, so
a lost executor or a restart costs one stage at most.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/corpus")   # documents, labels and benchmark lie there
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmetrics.llm.contamination import contaminated_documents
from mealmetrics.llm.line_duplicates import without_repeated_lines
from mealmetrics.llm.near_duplicates import near_duplicates
from mealmetrics.llm.packing import pack_documents
from mealmetrics.llm.quality import judge_quality
from mealmetrics.llm.queries import read, tokenizer_json
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the fixed limits and the rules learned from ``labels`` keep."""
    return judge_quality(docs, read(spark, root, "labels")).where("__kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one; one that has no word left goes."""
    cleaned = without_repeated_lines(docs).where((F.col("__n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.char_length("text").cast("long").alias("n_chars")
    return cleaned.select(*[length if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


#: A document's id, which may be null or repeated, and its text, as columns that are never null.
IDENTITY = ["__no_id", "__id", "__hash"]


def _identified(rows: DataFrame, text_hash: Column) -> DataFrame:
    return rows.withColumns(
        {"__no_id": F.col("doc_id").isNull(), "__id": F.coalesce("doc_id", F.lit(0)), "__hash": text_hash}
    )


def _having(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs``, with their ``IDENTITY``, joined with those ``found``."""
    keys = _identified(found, F.col("text_hash")).select(*IDENTITY).distinct()
    return _identified(docs, F.xxhash64("text")).join(keys, IDENTITY, how)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group; a row repeated in full stays once."""
    # merged, as most documents are first: Spark's driver need not hold them, and one exchange of the texts serves both steps
    first = near_duplicates(docs, words_in_shingle=4).where("first").hint("merge")
    return _having(docs, first, "left_semi").dropDuplicates(IDENTITY).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    found = contaminated_documents(docs, read(spark, root, "benchmark"), window=10).where("n_hit > 0")
    # stored first, so that Spark knows how few these are and leaves the texts where they are
    leaks = write_table(found.select("doc_id", "text_hash"), fresh_folder(spark, "benchmark_leaks"))
    return _having(docs, leaks, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_json(), capacity=1024)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, storing each stage's result."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), fresh_folder(spark, f"pipeline/{name.replace(' ', '_')}"))
    return docs
