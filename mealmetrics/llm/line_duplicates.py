"""Remove lines that nearly repeat an earlier line, with an exact set-similarity join.

A line is the set of its words.  Two sets with eight tenths in common share
one of their rarest words, so each distinct set is indexed under a short prefix
of its words, rarest first.  Pairs that meet there must also fit in length,
position and a 128-bit parity sketch before their words are compared.

Words are compared by their 32-bit hashes: fewer than one in a million pairs
of lines has two different words with the same hash.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

#: Sets of fewer words are similar only if they are equal, which their hash tells; they are not indexed.
MIN_INDEXED = 4
#: Word frequencies are summed in this many slots; a frequent word makes its slot-mates seem frequent.
SLOTS = 1 << 14

# Sets of a and b words with c in common are similar if c / (a + b - c) >= 4 / 5, that is 9 c >= 4 (a + b).


def _lines(docs: DataFrame) -> DataFrame:
    """The set of hashed ``words`` of every line, with its ``doc_id``, ``text_hash`` and ``number`` from 0.

    ``line`` is its place among the lines of all texts with that ``doc_id``:
    the number counted on from half the text's hash, which can't overflow.
    """
    words = F.array_remove(F.split("content", r"[\x20\x09-\x0D]+"), "")
    # the hash comes first, so that no line takes its whole text along
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    numbered = hashed.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("number", "content"))
    return numbered.select(
        "doc_id", "text_hash", "number", (F.shiftright("text_hash", 1) + F.col("number")).alias("line"),
        F.sort_array(F.array_distinct(F.transform(words, lambda w: F.hash(w)))).alias("words"),
    )


def _slot(word: Column) -> Column:
    return F.pmod(word, F.lit(SLOTS))


def _frequency_levels(lines: DataFrame) -> Column:
    """An array constant: for every slot, how frequent its words are in all lines, in powers of two."""
    counts = (
        lines.select(F.explode("words").alias("word")).groupBy(_slot(F.col("word")).alias("slot")).count().collect()
    )
    levels = [0] * SLOTS
    for r in counts:
        levels[r["slot"]] = int(log2(r["count"]))
    return F.split(F.lit(" ".join(map(str, levels))), " ").cast("array<int>")


def _classes(lines: DataFrame, levels: Column) -> DataFrame:
    """One row per distinct set of words.

    ``doc`` and ``line`` say where it stands first, which also identifies it;
    ``lines`` how many lines have it.  Of its ``size`` words only the
    ``prefix``, the rarest ones under which it is indexed, goes along.
    """
    # one number each, as these sort fastest: the level above the word's 32 bits
    rarest_first = F.sort_array(
        F.transform("words", lambda w: F.get(levels, _slot(w)) * F.lit(1 << 32) + w.cast("long") + F.lit(1 << 31))
    )
    size = F.size("words")
    described = lines.where(size > 0).select(
        F.xxhash64("words").alias("set_hash"),
        F.struct(_place(F.col("doc_id")).alias("doc"), "line").alias("place"),
        F.struct(
            size.alias("size"),
            _parities(0).alias("sketch"),
            _parities(1).alias("sketch_2"),
            F.transform(
                F.slice(rarest_first, F.lit(1), size - F.ceil(size * 4 / 5).cast("int") + 1),
                lambda p: (p.bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int"),
            ).alias("prefix"),
        ).alias("set"),
    )
    return (
        described.groupBy("set_hash")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"), F.first("set").alias("set"))
        .select("first.*", "set_hash", "lines", "set.*")
    )


def _parities(half: int) -> Column:
    """One half of a sketch of 128 bits, each of which every word that falls to it flips."""

    def flip(sketch: Column, word: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(word, 14), F.lit(64)))
        return F.when(F.pmod(F.shiftright(word, 20), F.lit(2)) == half, sketch.bitwiseXOR(bit)).otherwise(sketch)

    return F.aggregate("words", F.lit(0).cast("long"), flip)


def _place(doc_id: Column) -> Column:
    """Ids as places in the corpus: a null id comes before all others."""
    return F.coalesce(doc_id, F.lit(-(1 << 63)).cast("long"))


def _postings(classes: DataFrame) -> DataFrame:
    """The index: each class under its rarest words, with what the filters need.

    It has no lambda functions, and says itself that nothing in it is null, so
    that Spark sees where a plan uses it again and exchanges it once.
    """
    index = classes.select("doc", "line", "size", "sketch", "sketch_2", F.posexplode("prefix").alias("at", "word"))
    return index.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in (*_INDEXED[:-1], "word")]))


_INDEXED = ("doc", "line", "size", "sketch", "sketch_2", "at")


def _columns(prefix: str) -> dict[str, Column]:
    return {c: F.col(prefix + c) for c in _INDEXED}


def _earlier(a: dict[str, Column], b: dict[str, Column]) -> Column:
    return (a["doc"] < b["doc"]) | ((a["doc"] == b["doc"]) & (a["line"] < b["line"]))


def _may_match(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Length, positional and sketch filters for two sets that share the words at their positions ``at``.

    They have at most the fewer words before that one in common, and the fewer
    from it on; and every word in only one of them flips one bit of the sketch.
    """
    total = a["size"] + b["size"]
    common = F.least(a["at"], b["at"]) + F.least(a["size"] - a["at"], b["size"] - b["at"])
    flipped = sum(F.bit_count(a[s].bitwiseXOR(b[s])) for s in ("sketch", "sketch_2"))
    return (
        (5 * F.least(a["size"], b["size"]) >= 4 * F.greatest(a["size"], b["size"]))
        & (9 * common >= 4 * total)
        & (9 * flipped <= total)
    )


def _pair(later: str, earlier: str) -> list[Column]:
    return [
        F.col(f"{later}doc").alias("doc"), F.col(f"{later}line").alias("line"),
        F.col(f"{earlier}doc").alias("earlier_doc"), F.col(f"{earlier}line").alias("earlier_line"),
    ]


def _met(later: DataFrame, index: DataFrame) -> DataFrame:
    """Pairs of a class in ``later`` and an earlier one that meet in the index and may match."""
    a, b = _columns("a."), _columns("b.")
    met = (F.col("a.word") == F.col("b.word")) & _earlier(b, a) & _may_match(a, b)
    return later.alias("a").join(index.alias("b"), met).select(*_pair("a.", "b."))


def _first_candidates(index: DataFrame) -> DataFrame:
    """Pairs to compare first; ``more`` marks those whose later class may have others.

    A class that may match the earliest one under a word is compared with that
    one alone, so that a large group of near copies gives few pairs.
    """
    # over all rows, so that the first is looked up once for each word
    bucket = Window.partitionBy("word").orderBy("doc", "line").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own, lead = _columns(""), _columns("lead_")
    led = index.select("*", *[F.first(c).over(bucket).alias(f"lead_{c}") for c in _INDEXED]).withColumn(
        "led", _earlier(lead, own) & _may_match(own, lead)
    )
    leads = led.where("led").select(*_pair("", "lead_"), F.lit(1).alias("more"))
    others = _met(led.where("not led"), index).withColumn("more", F.lit(0))
    return leads.union(others).groupBy(*leads.columns[:-1]).agg(F.max("more").alias("more"))


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs``, a stored table, with ``similar``: whether their words are the same in at least four of five cases.

    The words are read again from the texts that hold these lines, so that
    those of all other lines never leave their task.
    """
    spark = docs.sparkSession
    ends = write_table(
        pairs.select("doc", "line").union(pairs.select("earlier_doc", "earlier_line")).distinct(),
        fresh_folder(spark, "lines_to_compare"),
    )
    texts = write_table(ends.select("doc").distinct(), fresh_folder(spark, "texts_to_compare"))
    holding = docs.join(texts, _place(F.col("doc_id")) == F.col("doc"), "left_semi")
    own = write_table(
        _lines(holding).withColumn("doc", _place(F.col("doc_id"))).join(ends, ["doc", "line"])
        .select("doc", "line", "words").dropDuplicates(["doc", "line"]),
        fresh_folder(spark, "compared_lines"),
    )
    a, b = own.alias("a"), own.alias("b")
    common = F.size(F.array_intersect("a.words", "b.words"))
    return (
        pairs.alias("p")
        .join(a, (F.col("p.doc") == F.col("a.doc")) & (F.col("p.line") == F.col("a.line")))
        .join(b, (F.col("p.earlier_doc") == F.col("b.doc")) & (F.col("p.earlier_line") == F.col("b.line")))
        .select("p.*", (9 * common >= 4 * (F.size("a.words") + F.size("b.words"))).alias("similar"))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Numbers (from 0) of the lines of ``docs`` that nearly repeat an earlier one.

    Returns ``doc_id``, ``text_hash`` and ``repeated``, an ascending array, for
    every document with such lines.  Lines come in the order of ``doc_id``
    (nulls first), of the text's hash where texts share an id, and of their
    place in the text.  A line goes if any earlier line, removed or not, has at
    least four fifths of all their words in common with it; copies of a line
    keep the first.  Lines without words, and null texts, are left alone.  Rows
    that repeat both ``doc_id`` and text are one document: equal line numbers
    don't repeat each other.
    """
    spark = docs.sparkSession
    lines = _lines(docs)
    classes = write_table(_classes(lines, _frequency_levels(lines)), fresh_folder(spark, "line_classes"))
    comparable = classes.where(F.col("size") >= MIN_INDEXED)
    index = _postings(comparable)
    candidates = write_table(_first_candidates(index), fresh_folder(spark, "line_candidates"))
    compared = write_table(_compared(candidates, docs), fresh_folder(spark, "line_pairs"))
    left = write_table(
        compared.groupBy("doc", "line").agg(F.max("similar").alias("similar"), F.max("more").alias("more"))
        .where("more = 1 and not similar").select("doc", "line"),
        fresh_folder(spark, "line_classes_left"),
    )
    # stored first, so that Spark knows how few these are and leaves the index where it is
    open_postings = write_table(
        _postings(comparable.join(left, ["doc", "line"], "left_semi")), fresh_folder(spark, "line_postings_left")
    )
    others = write_table(
        _met(open_postings, index).distinct().withColumn("more", F.lit(0)), fresh_folder(spark, "other_line_candidates")
    )
    similar = compared.where("similar").union(_compared(others, docs).where("similar"))
    decided = (
        classes.select("set_hash", "doc", "line", "lines").join(similar.select("doc", "line", F.lit(True).alias("all")).distinct(), ["doc", "line"], "left")
        .where("all or lines > 1")
        .select("set_hash", "doc", F.col("line").alias("first_line"), "all")
    )
    first = (_place(F.col("doc_id")) == F.col("doc")) & (F.col("line") == F.col("first_line"))
    return (
        lines.select("doc_id", "text_hash", "number", "line", F.xxhash64("words").alias("set_hash"))
        .join(decided, "set_hash")
        .where(F.col("all").isNotNull() | ~first)
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("number")).alias("repeated"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All ``docs`` with their columns, repeated lines taken out of ``text``.

    ``__n_lines`` and ``__n_removed`` are added: lines before, and removed.
    """
    found = repeated_lines(docs).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("repeated").alias("__repeated")
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    # used in several columns, so that Spark splits a text once and not for every line
    lines = F.col("__lines")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__repeated"))
    kept = F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")
    return docs.join(found, same, "left").withColumn("__lines", F.split("text", "\n")).select(
        *[
            F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
            for c in docs.columns
        ],
        F.coalesce(F.size(lines), F.lit(0)).alias("__n_lines"),
        F.coalesce(F.size("__repeated"), F.lit(0)).alias("__n_removed"),
    )
