"""SimHash fingerprints of whole texts."""

from __future__ import annotations

from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.llm.batches import map_batches

#: Shingles whose bits are counted at once; bounds the memory of a very long text.
SHINGLES_AT_ONCE = 1 << 14
SEED = 42


def fingerprint(text: bytes | None, words_in_shingle: int) -> int:
    """64-bit SimHash over the word shingles of a UTF-8 text, as a signed number.

    A to Z are lower-cased and words are separated by ASCII white space.  A
    bit is set if over half of the shingles' hashes have it.  A text with fewer
    words is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(words_in_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    while len(hashes := np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, SHINGLES_AT_ONCE)), "<u8")):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_in_shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every row of ``docs``."""

    def work(rows):
        return {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "fingerprint": [fingerprint(t, words_in_shingle) for t in rows["text"]],
        }

    return map_batches(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), ["doc_id", "text", "text_hash"],
        "doc_id bigint, text_hash bigint, fingerprint bigint", lambda: work, as_bytes=["text"],
    )
