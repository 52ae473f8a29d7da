"""Packing and sharding as exact round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from mealmetrics.llm.packing import fill_patterns, pack_documents
from mealmetrics.llm.queries import tokenizer_json
from mealmetrics.llm.sharding import shard_documents
from tests.llm.documents import odd_rows, table


def test_patterns_hold_every_piece_with_little_padding():
    rnd = random.Random(1)
    for n in (0, 1, 30, 3_000, 100_000):
        counts = Counter(64 if rnd.random() < 0.3 else rnd.randint(1, 64) for _ in range(n))
        patterns = fill_patterns(counts, 64)
        held = Counter()
        for pattern, times in patterns:
            assert sum(pattern) <= 64
            for length in pattern:
                held[length] += times
        assert held == counts
        least = -(-sum(length * k for length, k in counts.items()) // 64)
        assert sum(times for _, times in patterns) <= 1.02 * least + 3


def test_packed_pieces_give_the_documents_back(spark):
    rows = odd_rows()
    encode = Tokenizer.from_str(tokenizer_json()).encode
    ids = [(doc, [*encode(text or "", add_special_tokens=False).ids, 0]) for doc, text in rows]
    got = pack_documents(table(spark, rows), tokenizer_json(), capacity=128).collect()
    expected = Counter(
        (doc, at, len(own[at : at + 128]), zlib.crc32(np.array(own[at : at + 128], "<u4").tobytes()), len(own))
        for doc, own in ids for at in range(0, len(own), 128)
    )
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    assert pack_documents(table(spark, []), tokenizer_json()).collect() == []


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = odd_rows()
    got = shard_documents(table(spark, rows), shards=7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (doc, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for doc, text in rows
    )
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    again = shard_documents(table(spark, rows[::-1], partitions=1), shards=7).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert shard_documents(table(spark, []), shards=7).collect() == []
    assert [tuple(r)[3:] for r in shard_documents(table(spark, [(1, "a")]), shards=7).collect()] == [(0, 0)]
