"""Words of texts, and corpus-wide counts of the words that somebody asks for."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.llm.batches import map_batches

#: A to Z in lower case, digits and everything beyond ASCII form words; the rest separates them.
_LETTERS = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)
#: Bits of the filter that tasks use to pass over words which nobody asks for.
FILTER_BITS = 1 << 20
KNOWN_WORDS = 300_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


class Wanted:
    """Membership test for words, of fixed size; it may pass some unwanted words."""

    def __init__(self, bits: bytes):
        self.bits = np.unpackbits(np.frombuffer(bits, np.uint8))
        self.known: dict[bytes, bool] = {}

    def __call__(self, words: list[bytes]) -> list[bool]:
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            self.known.update((w, bool(self.bits[zlib.crc32(w) % FILTER_BITS])) for w in set(words))
            found = list(map(self.known.__getitem__, words))
        return found


def filter_of(terms: DataFrame):
    """Broadcast a filter of ``FILTER_BITS`` bits that lets every ``term`` pass."""
    slots = terms.select((F.crc32("term") % FILTER_BITS).cast("int").alias("slot")).distinct()
    bits = np.zeros(FILTER_BITS, np.uint8)
    bits[[r["slot"] for r in slots.collect()]] = 1
    return terms.sparkSession.sparkContext.broadcast(np.packbits(bits).tobytes())


class _Counts:
    """Counts of the wanted words in one task's texts, given out once, or whenever there are very many."""

    def __init__(self, bits: bytes, once_per_document: bool):
        self.wanted, self.once_per_document = Wanted(bits), once_per_document
        self.counts: Counter[bytes] = Counter()

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        batch: Counter[bytes] = Counter()
        for text in rows["text"]:
            words = words_of(text)
            batch.update(set(words) if self.once_per_document else words)
        for word in compress(batch, self.wanted(list(batch))):
            self.counts[word] += batch[word]
        return self.rest() if len(self.counts) > KNOWN_WORDS else {}

    def rest(self) -> dict[str, list]:
        counts, self.counts = self.counts, Counter()
        return {"term": list(counts), "n": list(counts.values())}


def term_counts(docs: DataFrame, terms: DataFrame, once_per_document: bool = False) -> DataFrame:
    """``n``, how often each of the ``terms`` (and a few others) stands in all ``docs``, or in how many of them."""
    shared = filter_of(terms)
    partial = map_batches(docs, ["text"], "term binary, n bigint", lambda: _Counts(shared.value, once_per_document), as_bytes=["text"])
    return partial.groupBy("term").agg(F.sum("n").alias("n"))
