"""Reject low-quality documents by fixed limits and by rules learned from labelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmetrics.llm.decision_list import first_rule, learn_rules

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Words in a passage; one that a text holds twice counts as repetition.
PASSAGE = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Labelled documents that the rules are learned from, at most: the driver holds their statistics.
SAMPLE_ROWS = 15_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(passages: Column, ordered: Column) -> Column:
    """Words in passages that stand at least twice; ``ordered`` has them by (hash, position)."""

    def position_if_repeated(entry: Column, i: Column) -> Column:
        same = [F.get(ordered, i + step)["hash"] == entry["hash"] for step in (-1, 1)]
        return F.when(F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False)), entry["at"])

    positions = F.sort_array(F.filter(F.transform(ordered, position_if_repeated), F.isnotnull))
    return F.aggregate(
        positions,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, at: F.struct(
            (at + PASSAGE).alias("end"), (s["n"] + at + PASSAGE - F.greatest(s["end"], at)).alias("n")
        ),
        lambda s: s["n"],
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``__statistics``: ``COUNTS`` and what else the rules look at.

    Each step is a projection of its own, so that an array used by several
    later columns is built once.  The last one yields its struct as the only
    element of an array, past which no later filter is moved: in there it would
    build the arrays again for every use.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        *own,
        F.filter(F.split(text, BLANKS + "+"), lambda w: w != "").alias("__words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("__symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("__capitals"),
        F.regexp_count(text, F.lit("[!?]")).alias("__shouts"),
    )
    hashed = words.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    starts = F.when(F.size("__words") >= PASSAGE, F.sequence(F.lit(1), F.size("__words") - PASSAGE + 1))
    passages = hashed.withColumn(
        "__passages", F.transform(starts, lambda i: F.xxhash64(F.slice("__hashes", i, F.lit(PASSAGE))))
    )
    ordered = passages.withColumn(
        "__ordered",
        F.when(
            F.size(F.array_distinct("__passages")) < F.size("__passages"),
            F.sort_array(F.transform("__passages", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    return ordered.select(
        *own,
        F.explode(F.array(F.struct(
            F.size("__words").cast("long").alias("n_words"),
            F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            F.col("__symbols").cast("long").alias("n_symbols"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated_words(F.col("__passages"), F.col("__ordered")), F.lit(0))
            .cast("long").alias("n_repeat_words"),
            F.size("__lines").alias("n_lines"),
            F.size(F.array_distinct("__hashes")).alias("n_distinct"),
            F.col("__capitals").alias("n_capitals"),
            F.col("__shouts").alias("n_shouts"),
        ))).alias("__statistics"),
    )


def _features(statistics: str) -> dict[str, Column]:
    """The shares that rules compare with thresholds."""
    s = F.col(statistics)
    words = F.greatest(s["n_words"], F.lit(1))
    return {
        "words": s["n_words"].cast("double"),
        "chars_per_word": s["word_chars"] / words,
        "symbols_per_word": s["n_symbols"] / words,
        "capitals_per_char": s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
        "shouts_per_word": s["n_shouts"] / words,
        "distinct_words": s["n_distinct"] / words,
        "repeated_words": s["n_repeat_words"] / words,
        "repeated_lines": s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
    }


def base_failed() -> Column:
    """Whether the fixed limits speak against a document."""
    s = F.col("__statistics")
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def rules_from_labels(docs: DataFrame, labels: DataFrame) -> list:
    """Rules for low quality, learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    They are for documents that the fixed limits pass, and learned from such.
    A sample of ``SAMPLE_ROWS`` labelled documents, fixed by their ids, is
    enough for thresholds on eight shares.  Of several texts with one id, the
    one with the smallest hash counts, so that the driver never gets more rows
    than labels.  Labels of null or without a document are passed over; without
    both kinds there are no rules.
    """
    sample = (
        labels.where("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("__id"), (F.col("quality") == 0).alias("__low"))
        .distinct()
        .orderBy(F.xxhash64("__id"), "__low")
        .limit(SAMPLE_ROWS)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("__id"))
        .groupBy("__id", "__low")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    )
    features = _features("__statistics")
    rows = with_statistics(labelled).where(~base_failed()).select("__id", "__low", *[f.alias(n) for n, f in features.items()]).collect()
    rows.sort(key=lambda r: (hash(r["__id"]) * 0x9E3779B1 % (1 << 32), tuple(r)))
    return learn_rules([({n: r[n] for n in features}, r["__low"]) for r in rows])


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``__statistics``, ``__base_failed``, ``__rule`` and ``__kept``.

    ``__base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated passages.  ``__rule``
    is the number of the first learned rule that a document meets, if any.  A
    document is kept if neither speaks against it.  A null text has no words
    and fails; every row is judged by itself, repeated ones alike.
    """
    rules = rules_from_labels(docs, labels)
    return (
        with_statistics(docs)
        .withColumn("__base_failed", base_failed())
        .withColumn("__rule", first_rule(rules, _features("__statistics")))
        .withColumn("__kept", ~F.col("__base_failed") & F.col("__rule").isNull())
    )
