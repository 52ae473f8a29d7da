"""Find benchmark passages in training documents with a positional inverted index.

The texts are read once.  The index holds, for every block of documents, where
each word of the benchmark stands in it.  Every window of benchmark words is
then looked up in all blocks: the places of its rarest word are intersected
with those of its other words, rarest first, each moved by its offset in the
window.  What is left are exact phrases; with some play instead of fixed
offsets, the same steps find the window's words close together.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.llm.batches import map_batches
from mealmetrics.llm.term_index import FILTER_BITS, KNOWN_WORDS, filter_of, words_of
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

#: Benchmark windows that are sent to the tasks at once; more are looked up in several passes over the index.
WINDOWS_AT_ONCE = 100_000
#: Places of rarest words that a task intersects at once.
PLACES_AT_ONCE = 1 << 20
#: Longer words are not remembered, so that a task's memory stays bounded.
LONGEST_KNOWN = 64


def _term(word: bytes) -> int:
    """The number under which a word is indexed: 63 bits of its hash."""
    return xxhash.xxh64_intdigest(word) >> 1


class _Terms(dict):
    """Numbers of the words that pass a filter, and -1 for all others."""

    def __init__(self, bits: bytes):
        self.bits = np.unpackbits(np.frombuffer(bits, np.uint8))

    def __missing__(self, word: bytes) -> int:
        term = _term(word) if self.bits[zlib.crc32(word) % FILTER_BITS] else -1
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = term
        return term


def _item_words(benchmark: DataFrame) -> DataFrame:
    """One row per word of each distinct benchmark item, with the item's number of words."""

    def work(rows):
        out = defaultdict(list)
        for item, text in zip(rows["item_id"], rows["text"]):
            words = words_of(text)
            out["item_id"] += [item] * len(words)
            out["item_crc"] += [zlib.crc32(text or b"")] * len(words)
            out["n_item"] += [len(words)] * len(words)
            out["at"] += range(len(words))
            out["word"] += words
            out["term"] += map(_term, words)
        return out

    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    return map_batches(
        items, ["item_id", "text"],
        "item_id string, item_crc bigint, n_item int, at int, word binary, term bigint", lambda: work, as_bytes=["text"],
    )


def _index(docs: DataFrame, words: DataFrame, window: int) -> DataFrame:
    """The positional index of ``words``, one row per block of documents.

    The block's documents stand one after the other, ``window - 1`` places
    apart.  ``positions`` has the places of the first of the ascending
    ``terms``, as many as ``counts`` says, then those of the next.
    """
    shared = filter_of(words.select(F.col("word").alias("term")))

    def start():
        known = _Terms(shared.value)

        def work(rows):
            terms, positions, sizes, at = [], [], [], window - 1
            for text in rows["text"]:
                own = words_of(text)
                found = np.fromiter(map(known.__getitem__, own), np.int64, len(own))
                kept = np.flatnonzero(found >= 0)
                terms.append(found[kept])
                positions.append((kept + at).astype(np.int32))
                sizes.append(len(own))
                at += len(own) + window - 1
            terms = np.concatenate(terms or [np.zeros(0, np.int64)])
            order = np.argsort(terms, kind="stable")
            distinct, counts = np.unique(terms[order], return_counts=True)
            return {
                "doc_ids": [rows["doc_id"]], "text_hashes": [rows["text_hash"]], "sizes": [sizes], "terms": [distinct],
                "counts": [counts], "positions": [np.concatenate(positions)[order].tobytes() if positions else b""],
            }

        return work

    return map_batches(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), ["doc_id", "text", "text_hash"],
        "doc_ids array<bigint>, text_hashes array<bigint>, sizes array<bigint>, "
        "terms array<bigint>, counts array<bigint>, positions binary",
        start, as_bytes=["text"],
    )


def _windows(words: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """Every window of each item: its ``words`` from the rarest in ``index`` on, with their places in the window."""
    counts = (
        index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
        .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n"))
    )
    ahead = Window.partitionBy("item_id", "item_crc").orderBy("at").rowsBetween(0, window - 1)
    return (
        words.join(counts, "term", "left")
        .withColumn("words", F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "at")).over(ahead))
        .where(F.col("at") <= F.greatest(F.col("n_item") - window, F.lit(0)))
        .select("item_id", "item_crc", "at", F.sort_array("words").alias("words"))
    )


@dataclass
class _Queries:
    """Windows as arrays with a row for each; short ones repeat their rarest word."""

    items: list[str | None]
    item: np.ndarray
    size: np.ndarray
    vocabulary: np.ndarray
    word: np.ndarray
    offset: np.ndarray


def _queries(windows: DataFrame, window: int) -> _Queries:
    rows = windows.select("item_id", "at", "words.term", F.col("words.at").alias("places")).collect()
    items = list({r.item_id: None for r in rows})
    number = {item: i for i, item in enumerate(items)}
    filled = [r.term + r.term[:1] * (window - len(r.term)) for r in rows]
    vocabulary, word = np.unique(np.array(filled, np.int64), return_inverse=True)
    places = [r.places + r.places[:1] * (window - len(r.places)) for r in rows]
    at = np.array([r["at"] for r in rows], np.int64)
    return _Queries(
        items, np.array([number[r.item_id] for r in rows], np.int64), np.array([len(r.term) for r in rows], np.int64),
        vocabulary, word.reshape(-1, window), np.array(places, np.int64).reshape(-1, window) - at[:, None],
    )


def _intersected(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, queries: _Queries):
    """Yield (windows, places): first whole phrases and where they begin, then words close together and the rarest's place."""
    window = queries.word.shape[1]
    if not len(terms) or not len(queries.word):
        return
    begins = np.cumsum(counts) - counts
    postings = np.append(np.repeat(np.arange(len(terms)) << 32, counts) + positions, np.iinfo(np.int64).max)
    slots = np.minimum(np.searchsorted(terms, queries.vocabulary), len(terms) - 1)
    word = np.where(terms[slots] == queries.vocabulary, slots, -1)[queries.word]

    def stand(term, first, last):
        """Whether each term has a posting between two places."""
        return postings[np.searchsorted(postings, (term << 32) + first)] <= (term << 32) + last

    present = np.flatnonzero((word >= 0).all(axis=1))
    shares = np.cumsum(counts[word[present, 0]]) // PLACES_AT_ONCE
    for some in np.split(present, np.flatnonzero(np.diff(shares)) + 1):
        rarest = word[some, 0]
        n = counts[rarest]
        row = np.repeat(some, n)
        at = positions[np.repeat(begins[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())].astype(np.int64)
        for k in range(1, window):
            near = stand(word[row, k], at - window + 1, at + window - 1)
            row, at = row[near], at[near]
        phrase, begin = row, at - queries.offset[row, 0]
        for k in range(1, window):
            place = begin + queries.offset[phrase, k]
            exact = stand(word[phrase, k], place, place)
            phrase, begin = phrase[exact], begin[exact]
        yield phrase, begin, row, at


def _runs(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the union of stretches."""
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate((begin + size)[order])
    new = np.flatnonzero(np.append(True, begin[1:] > end[:-1])) if len(begin) else np.zeros(0, np.int64)
    return begin[new], end[np.append(new[1:], len(begin)) - 1] - 1 if len(new) else new


def passage_matches(index: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Documents of ``index`` that hold some of the ``windows``, which must be few enough to go to every task.

    ``spans`` are the first and last word numbers of all stretches that phrases
    cover, ``items`` the ids of their items, and ``near_items`` those with all
    words of a window within ``window - 1`` places of its rarest word.
    """
    shared = index.sparkSession.sparkContext.broadcast(_queries(windows, window))
    columns = index.columns

    def block(queries, doc_ids, text_hashes, sizes, terms, counts, positions):
        found = list(_intersected(np.array(terms, np.int64), np.array(counts, np.int64), np.frombuffer(positions, np.int32), queries))
        if not found:
            return
        phrase, begin, row, at = map(np.concatenate, zip(*found))
        starts = np.cumsum(np.array(sizes) + window - 1) - np.array(sizes)

        def document(place):
            return np.searchsorted(starts, place, "right") - 1

        def items(rows, places):
            held = defaultdict(list)
            for pair in np.unique(document(places) * len(queries.items) + queries.item[rows]).tolist():
                doc, item = divmod(pair, len(queries.items))
                held[doc].append(queries.items[item])
            return held

        spans = defaultdict(list)
        first, last = _runs(begin, queries.size[phrase])
        docs = document(first)
        for doc, f, l in zip(docs.tolist(), (first - starts[docs]).tolist(), (last - starts[docs]).tolist()):
            spans[doc].append({"first": f, "last": l})
        exact = items(phrase, begin)
        for doc, near in items(row, at).items():
            yield doc_ids[doc], text_hashes[doc], spans[doc], *([i for i in x if i is not None] for x in (exact[doc], near))

    def work(rows):
        found = [match for values in zip(*(rows[c] for c in columns)) for match in block(shared.value, *values)]
        return dict(zip(("doc_id", "text_hash", "spans", "items", "near_items"), zip(*found)))

    return map_batches(
        index, columns,
        "doc_id bigint, text_hash bigint, spans array<struct<first: int, last: int>>, "
        "items array<string>, near_items array<string>",
        lambda: work,
    )


def _covered(spans: Column) -> Column:
    """Number of words in the union of sorted (first, last) spans."""
    return F.aggregate(
        spans,
        F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["last"]).alias("end"),
            (s["n"] + F.greatest(x["last"] - F.greatest(s["end"], x["first"] - 1), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Look for every ``window`` consecutive words of each benchmark item in all ``docs``.

    Returns one row per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words
    inside any match), ``items`` (sorted ids of the items found, as strings)
    and ``near_items`` (ids of items found by proximity only: every word of one
    of their windows stands within ``window - 1`` places of its rarest word, in
    any order).  An item of fewer words is one window; one without words, null
    included, is never found.  An item without an id counts as hits but is in
    neither list.  Repeated documents each get their row.
    """
    spark = docs.sparkSession
    words = write_table(_item_words(benchmark), fresh_folder(spark, "benchmark_words"))
    index = write_table(_index(docs, words, window), fresh_folder(spark, "positional_index"))
    windows = write_table(_windows(words, index, window), fresh_folder(spark, "benchmark_windows"))
    passes = windows.count() // WINDOWS_AT_ONCE + 1
    part = F.pmod(F.xxhash64("item_id", "item_crc", "at"), F.lit(passes))
    matches = reduce(
        DataFrame.union,
        [
            write_table(passage_matches(index, windows.where(part == i), window), fresh_folder(spark, f"benchmark_matches_{i}"))
            for i in range(passes)
        ],
    )

    def all_of(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column))))

    found = matches.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).agg(
        _covered(all_of("spans")).alias("n_hit"), all_of("items").alias("items"), all_of("near_items").alias("all_items")
    )
    documents = index.select(F.explode(F.arrays_zip("doc_ids", "text_hashes", "sizes")).alias("doc")).select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.text_hashes").alias("text_hash"), F.col("doc.sizes").alias("n_words")
    )
    none = F.array().cast("array<string>")
    return documents.join(
        found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("all_items", "items"), none).alias("near_items"),
    )
