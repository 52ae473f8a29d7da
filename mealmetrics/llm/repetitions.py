"""Stretches of text that repeat themselves over and over, and texts with each cut to its first turn.

Loops such as "thank you thank you thank you ..." or a table row copied a
hundred times teach a language model to loop.  They are the runs of the text's
words: stretches with a period, found from the Lyndon words in them.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from mealmetrics.llm.batches import map_batches
from mealmetrics.llm.lyndon import runs

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _repeated_stretches(words: list[bytes], size: int) -> list[tuple[int, int]]:
    """Stretches covered by strings of ``size`` words that stand in ``words`` more than once."""
    if len(words) <= size:
        return []
    one = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    starts = len(words) - size + 1
    strings = one[:starts].copy()
    for i in range(1, size):
        strings = strings * _ODD + one[i : i + starts]
    order = np.argsort(strings)
    same = np.diff(strings[order]) == 0
    if not same.any():
        return []
    change = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[repeated] += 1
    change[repeated + size] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def text_runs(words: list[bytes], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Runs of ``words`` as (start, length, period), by start, then period.

    Every word of such a run is in a string of a few words that comes again one
    period on or back, so only stretches of repeated strings are searched.
    """
    size = min(max(min_length, min_exponent * q) - q for q in range(1, min_length + 1))
    found = []
    for start, end in _repeated_stretches(words, size):
        ids: dict[bytes, int] = {}
        symbols = np.array([ids.setdefault(w, len(ids)) for w in words[start:end]])
        found += [(start + at, length, period) for at, length, period in runs(symbols, min_length, min_exponent)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_loops(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Find the runs of every document and keep the first turn of each.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of at least ``min_length`` words, and of at least ``min_exponent``
    (2 or more) times its smallest period, that no neighbouring word continues.

    Returns, for each row of ``docs`` (repeated rows each for themselves):
    ``doc_id``; ``runs``, all runs as (start, length, period), by start, then
    period; ``strongest``, the run with the greatest length / period (of ties
    the one that starts first, then the shortest period), null without runs; and
    ``collapsed``, the words joined by one blank without those that any run
    holds after its first period.  A null text has no words.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"
    names = ("start", "length", "period")

    def work(rows):
        made = {"doc_id": rows["doc_id"], "runs": [], "strongest": [], "collapsed": []}
        for text in rows["text"]:
            words = (text or b"").split()
            found = text_runs(words, min_length, min_exponent)
            best = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
            if found:
                change = np.zeros(len(words) + 1, np.int64)
                for start, length, period in found:
                    change[start + period] += 1
                    change[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            made["runs"].append([dict(zip(names, r)) for r in found])
            made["strongest"].append(best and dict(zip(names, best)))
            made["collapsed"].append(b" ".join(words).decode())
        return made

    schema = f"doc_id bigint, runs array<{run}>, strongest {run}, collapsed string"
    return map_batches(docs, ["doc_id", "text"], schema, lambda: work, as_bytes=["text"])
