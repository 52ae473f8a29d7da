"""Loops, aligned tokens and the language model against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mealmetrics.llm import alignment
from mealmetrics.llm.alignment import aligned_groups, link_statistics
from mealmetrics.llm.language_model import score, train
from mealmetrics.llm.lyndon import lyndon_groups, runs
from mealmetrics.llm.monotone import decode, encode
from mealmetrics.llm.queries import piece_model, tokenizer_json
from mealmetrics.llm.repetitions import without_loops
from tests.llm.documents import odd_rows, prose, table




def longest_lyndon_word(symbols: list[int], i: int) -> int:
    end = i + 1
    while end < len(symbols) and symbols[end:] > symbols[i:]:
        end += 1
    return end - i


def all_runs(symbols: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(symbols)):
        i = 0
        while i + period < len(symbols):
            end = i
            while end + period < len(symbols) and symbols[end] == symbols[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(min_length, min_exponent * period):
                found.setdefault((i, length), period)
            i = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_lyndon_words_and_runs_equal_brute_force():
    rnd = random.Random(3)
    for _ in range(1500):
        letters, size = rnd.randint(1, 4), rnd.randint(1, 40)
        symbols = [rnd.randrange(letters) for _ in range(size)]
        if rnd.random() < 0.5:
            period = rnd.randint(1, min(size, 6))
            symbols = [symbols[i % period] if rnd.random() < 0.97 else symbols[i] for i in range(size)]
        lengths = lyndon_groups(np.array(symbols))[1].tolist()
        assert lengths == [longest_lyndon_word(symbols, i) for i in range(size)]
        for limits in ((6, 4), (2, 2), (3, 3)):
            assert sorted(runs(np.array(symbols), *limits), key=lambda r: (r[0], r[2])) == all_runs(symbols, *limits)


def test_loops_of_documents(spark):
    loops = ["a b " * 9 + "a c", "x " * 5, "x " * 6, "one two three four " * 4, "q " * 7 + "r s " * 5 + "r", "no loop here"]
    rows = [*odd_rows(), *((100 + i, t) for i, t in enumerate(loops)), (110, prose(random.Random(2), 300) + " over and over" * 900)]
    got = without_loops(table(spark, rows)).collect()
    assert len(got) == len(rows)
    expected = Counter()
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split(None)]
        found = all_runs(words, 6, 4) if len(words) < 5_000 else []
        dropped = {i for start, length, q in found for i in range(start + q, start + length)}
        expected[doc_id, str(found), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    assert Counter((r.doc_id, str([tuple(x) for x in r.runs]), r.collapsed) for r in got) == expected
    best = {r.doc_id: r.strongest and tuple(r.strongest) for r in got}
    assert best[100] == (0, 19, 2) and best[101] is None and best[102] == (0, 6, 1) and best[104] == (0, 7, 1)


def by_offsets(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Shared ends and overlapping places, pair by pair."""
    starts = [0, *a_ends], [0, *b_ends]
    linked = [
        (i, j)
        for i in range(len(a_ends))
        for j in range(max(0, i - 9 * len(b_ends)), len(b_ends))
        if starts[0][i] < b_ends[j] and starts[1][j] < a_ends[i]
    ]
    return sorted({*a_ends} & {*b_ends}), linked


def test_aligned_words_are_remembered_within_bounds(monkeypatch):
    """A word that every batch uses stays known while those used once go."""
    monkeypatch.setattr(alignment, "CACHED_BYTES", 100_000)
    align, learned = alignment.Aligner(tokenizer_json(), piece_model()), []
    learn = align._learn
    monkeypatch.setattr(align, "_learn", lambda words: (learned.extend(words), learn(words)))
    for batch in range(40):
        align(["usual " + " ".join(f"rare{batch}x{i}" for i in range(50)) + " usual"])
        assert len(align.known) + len(align.earlier) < 500
    assert learned.count("usual") == 1


def test_batches_of_aligned_documents_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BATCHES_IN_TASK", 1)
    docs = table(spark, [(i, f"some words {i}") for i in range(60)], partitions=6)
    got = link_statistics(docs, tokenizer_json(), piece_model())
    assert got.rdd.getNumPartitions() >= 6 and got.count() == 60


def test_link_counts_are_not_gathered_in_memory(spark):
    """Lists of them fill a task's heap; as rows they can be sorted on disk."""
    got = link_statistics(table(spark, [(1, "some words")]), tokenizer_json(), piece_model())
    assert "collect_list" not in got._jdf.queryExecution().executedPlan().toString()


def test_aligned_tokens(spark):
    odd = ["a  b", " a", "a\nb", "a;\r\nb {\r\n", "　x　y", "a\xa0b", "ﬁ①é", "a▁b", "a <s></s><|endoftext|>x",
           "x\x00y", "a \n b ", " ", "\n\n\na", "日本語 日本\n語", "it's  we're\n\n  x", "", None]
    rows = [(i, t) for i, t in [*enumerate(odd), *((50 + i, t) for i, (_, t) in enumerate(odd_rows())) ] if len(t or "") < 3_000]
    a_library = Tokenizer.from_str(tokenizer_json())
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    a_symbols = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def piece(i: int) -> bytes:
        text = b_library.id_to_piece(i)
        return bytes([int(text[3:-1], 16)]) if b_library.is_byte(i) else text.replace("▁", " ").encode()

    expected, counts = {}, Counter()
    for doc_id, text in rows:
        expected[doc_id] = ("", [], 0, 0)
        a = a_library.encode(" " + (text or ""), add_special_tokens=False)
        a_parts, b = [bytes(a_symbols[c] for c in t) for t in a.tokens], b_library.encode(text or "")
        b_parts = list(map(piece, b))
        if text and b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            a_ends, b_ends = np.cumsum(list(map(len, a_parts))).tolist(), np.cumsum(list(map(len, b_parts))).tolist()
            cuts, linked = by_offsets(a_ends, b_ends)
            groups, start = [], 0
            for cut in cuts:
                groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= cut) for ids, ends in ((a.ids, a_ends), (b, b_ends))))
                start = cut
            expected[doc_id] = (";".join(groups), [(a.ids[i], b[j]) for i, j in linked], len(a.ids), len(b))
            counts.update(expected[doc_id][1])
    most: dict[int, int] = {}
    for (_, b_id), n in counts.items():
        most[b_id] = max(n, most.get(b_id, 0))

    docs = table(spark, rows)
    assert {r.doc_id: r.groups for r in aligned_groups(docs, tokenizer_json(), piece_model()).collect()} == {i: e[0] for i, e in expected.items()}
    got = {r.doc_id: r for r in link_statistics(docs, tokenizer_json(), piece_model()).collect()}
    assert set(got) == set(expected)
    for doc_id, (groups, links, n_a, n_b) in expected.items():
        r = got[doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (n_a, n_b, len(links), groups.count("|"))
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_monotone_codes_are_exact():
    rnd = np.random.default_rng(5)
    for top in (1, 7, 1 << 20, (1 << 63) - 1):
        for size in (0, 1, 2, 999):
            values = np.sort(rnd.integers(0, top, size))
            assert decode(encode(values)).tolist() == values.tolist()


@pytest.mark.parametrize("tokens_a_shard", [4_000_000, 900])
def test_text_probabilities_equal_brute_force(spark, tokens_a_shard):
    rows = odd_rows() + [(70 + i, "to be or not to be") for i in range(300)]
    learned = [(i, t) for i, t in rows if i is not None and i % 5]
    prior = 50.0
    model = train(table(spark, learned), prior=prior, tokens_a_shard=tokens_a_shard)
    def tokens(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    words, pairs, before = Counter(), Counter(), Counter()
    for _, text in learned:
        ended = tokens(text)
        words.update(ended)
        pairs.update(zip([b"", *ended], ended))
        before.update([b"", *ended[:-1]])
    size = words.total() + len(words) + 1
    assert (model.tokens, model.words) == (words.total(), len(words))
    expected = []
    for doc_id, text in rows:
        ended = tokens(text)
        own = [(words[w] + 1) / size for w in ended]
        full = [math.log10((pairs[v, w] + prior * p) / (before[v] + prior)) for v, w, p in zip([b"", *ended], ended, own)]
        expected.append((doc_id is None, doc_id or 0, len(ended), sum(words[w] > 0 for w in ended), sum(map(math.log10, own)), sum(full)))
    got = [(r.doc_id is None, r.doc_id or 0, *r[1:]) for r in score(table(spark, rows), model).collect()]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got), sorted(expected)):
        assert g[:4] == e[:4]
        assert g[4] == pytest.approx(e[4], abs=1e-6) and g[5] == pytest.approx(e[5], abs=2e-4 * e[2])


def test_empty_tables(spark):
    none = table(spark, [])
    assert without_loops(none).count() == 0
    assert link_statistics(none, tokenizer_json(), piece_model()).count() == 0
    model = train(none)
    assert score(none, model).count() == 0
    assert score(table(spark, [(1, "a b")]), model).first().n_known == 0
