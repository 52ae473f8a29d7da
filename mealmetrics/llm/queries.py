"""The corpus operators applied to the tables under one folder.

Each function takes ``(spark, root)``, reads the whole tables it needs and
returns the operator's result with the digests that consumers compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmetrics.llm.alignment import link_statistics
from mealmetrics.llm.contamination import contaminated_documents
from mealmetrics.llm.language_model import held_out, score, train
from mealmetrics.llm.line_duplicates import without_repeated_lines
from mealmetrics.llm.near_duplicates import near_duplicates
from mealmetrics.llm.packing import pack_documents
from mealmetrics.llm.page_text import extract_pages
from mealmetrics.llm.personal_data import KINDS, personal_data
from mealmetrics.llm.quality import COUNTS, judge_quality
from mealmetrics.llm.repeated_passages import without_repeated_passages
from mealmetrics.llm.repetitions import without_loops
from mealmetrics.llm.sharding import shard_documents
from mealmetrics.llm.tokens import token_counts
from mealmetrics.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's description, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def piece_model(folder: str | None = None) -> bytes:
    """The piece tokenizer's model, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as f:
        return f.read()


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by kind, and the words nearby that disclose it."""
    found = personal_data(read(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = judge_quality(read(spark, root, "documents"), read(spark, root, "labels"))
    return judged.select(
        "doc_id",
        *[F.col("__statistics")[c].alias(c) for c in COUNTS],
        F.col("__base_failed").alias("base_failed"),
        F.col("__kept").alias("kept"),
        F.col("__rule").alias("rule"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 1,024."""
    return token_counts(read(spark, root, "documents"), tokenizer_json(), limit=1024)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over 40 shards of equal row counts."""
    return shard_documents(read(spark, root, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand anywhere else."""
    return without_repeated_passages(read(spark, root, "documents")).drop("kept")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that nearly repeat an earlier line of the corpus."""
    cleaned = without_repeated_lines(read(spark, root, "documents"))
    return cleaned.select(
        "doc_id", F.col("__n_lines").alias("n_lines"), F.col("__n_removed").alias("n_removed"), "text"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces packed into sequences of 1,024 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizer_json(), capacity=1024)


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in four bits at most."""
    found = near_duplicates(read(spark, root, "documents"), words_in_shingle=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item."""
    found = contaminated_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items", "near_items",
    )


def loop_report(docs: DataFrame) -> DataFrame:
    """The strongest loop of every document, and digests of all its loops and of the text without them."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return without_loops(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How every document's tokens of two tokenizers align, against the links of the whole corpus."""
    return link_statistics(read(spark, root, "documents"), tokenizer_json(), piece_model())


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under a model of six sevenths of them."""
    docs = read(spark, root, "documents")
    model = train(docs.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
