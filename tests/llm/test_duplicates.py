"""Near duplicates, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import xxhash

from mealmetrics.llm.components import components
from mealmetrics.llm.line_duplicates import without_repeated_lines
from mealmetrics.llm.near_duplicates import linked_fingerprints, near_duplicates
from mealmetrics.llm.repeated_passages import FILTER_BITS, _Runs, without_repeated_passages
from mealmetrics.llm.suffix_runs import common_prefix, front_coded, merged
from tests.llm.documents import odd_rows, prose, table

BLANKS = "\x20\x09-\x0D"


def words(text):
    return re.findall(f"[^{BLANKS}]+", text or "")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def fingerprint(text):
    own = words(lowered(text))
    shingles = [own[i : i + 4] for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_every_pair_within_four_bits_is_linked(spark):
    rnd = random.Random(5)
    found = {rnd.getrandbits(64) for _ in range(30)} | {0, (1 << 64) - 1, 1 << 63}
    for base in list(found):
        for flips in range(1, 7):
            found.add(base ^ sum(1 << b for b in rnd.sample(range(64), flips)))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    numbers = sorted(map(signed, found))
    got = linked_fingerprints(spark.createDataFrame([(x,) for x in numbers], "fingerprint bigint")).collect()
    near = [(a, b) for i, a in enumerate(numbers) for b in numbers[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    assert {tuple(r) for r in got} == set(near)


def test_variants_are_never_broadcast(spark):
    """They are 131 times as many as the fingerprints, so even those of a small table don't fit one process."""
    plan = linked_fingerprints(spark.range(100).toDF("fingerprint"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_rings(spark):
    rnd = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(3, 4), (4, 5), (5, 3), (9, 9)]
    links = [(a, b) if rnd.random() < 0.5 else (b, a) for a, b in links]
    nodes = {n for a, b in links for n in (a, b) if a != b}
    both = {*links, *((b, a) for a, b in links)}
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert dict(map(tuple, got)) == roots(nodes, lambda a, b: (a, b) in both) and len(got) == len(nodes)


def test_near_duplicate_groups(spark):
    rows = odd_rows()
    got = near_duplicates(table(spark, rows), words_in_shingle=4).collect()
    prints = [(doc, fingerprint(text)) for doc, text in rows]
    group = roots({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for doc, p in prints:
        if doc is not None:
            least[group[p]] = min(doc, least.get(group[p], doc))
    expected = Counter((doc, p, least.get(group[p])) for doc, p in prints)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == expected
    assert near_duplicates(table(spark, [])).collect() == []


def varied(rnd, line):
    changed = line.split(" ")
    for _ in range(rnd.randint(0, 4)):
        changed[rnd.randrange(len(changed))] = f"v{rnd.randrange(50)}"
    return " ".join(changed)


def test_lines_that_nearly_repeat_an_earlier_one(spark):
    rnd = random.Random(8)
    base = [prose(rnd, rnd.randint(4, 40)).replace("\n", " ") for _ in range(12)]
    rows = [(i, "\n".join(varied(rnd, rnd.choice(base)) for _ in range(rnd.randint(1, 6)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (93, "a b c d e\n\n a  b\tc d e \nx\nx")]
    seen, expected = [], {}
    for doc, text in rows:
        kept = []
        for line in text.split("\n") if text is not None else []:
            own = set(words(line))
            if not own or not any(5 * len(own & s) >= 4 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        expected[doc] = None if text is None else "\n".join(kept)
    docs = table(spark, rows)
    got = without_repeated_lines(docs)
    assert got.columns[: len(docs.columns)] == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected
    assert without_repeated_lines(table(spark, [])).collect() == []


def test_short_lines_repeat_too(spark):
    rows = [(1, "All rights reserved.\none two three four five\n著作権所有\nOK"), (2, "All rights reserved.\n著作権所有\nfine"),
            (3, "one two three four\n\nOK then"), (4, "one two three\nOK")]
    got = {r.doc_id: r.text for r in without_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "fine", 3: "\nOK then", 4: "one two three"}


def test_one_text_of_many_repeated_lines(spark):
    line = "the same line again and again"
    docs = table(spark, [(1, "\n".join([line] * 100_000 + ["another one here"]))])
    assert without_repeated_lines(docs).first().text == f"{line}\nanother one here"


def test_lines_of_texts_that_share_an_id(spark):
    known = "one two three four five six"
    for doc in (None, 7):
        rows = [(-5 if doc else None, f"{known}\nunique to the first"), (doc, f"a b c\n{known}"), (doc, "d e f\nonly here"), (doc, f"g h i\n{known}")]
        got = [r.text for r in without_repeated_lines(table(spark, rows)).collect()]
        assert sorted(line for text in got for line in text.split("\n")) == sorted({line for _, t in rows for line in t.split("\n")})


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rnd = random.Random(2)
    for _ in range(300):
        runs = [
            sorted(bytes(rnd.choice(b"ab") for _ in range(rnd.randint(0, 9))) for _ in range(rnd.randint(0, 8)))
            for _ in range(rnd.randint(1, 9))
        ]
        got = list(merged([front_coded(run) for run in runs]))
        strings = [s for _, _, s in got]
        assert strings == sorted(s for run in runs for s in run)
        assert [shared for shared, _, _ in got] == [common_prefix(a, b) for a, b in zip([b"", *strings], strings)]
        assert all([s for _, r, s in got if r == i] == run for i, run in enumerate(runs))


def test_passages_are_exchanged_compressed():
    rnd = random.Random(6)
    texts = [prose(rnd, 300).encode() for _ in range(60)]
    runs = _Runs(b"\xff" * (FILTER_BITS // 8), parts=1)
    runs({"doc_id": list(range(60)), "text": texts})
    passages = sum(len(suffix) + len(before) for _, suffix, before in runs.owners)
    packed = runs.rest()
    assert 2 * sum(len(packed[c][0]) for c in ("rests", "before", "owners")) < passages


def test_repeated_passages_go_to_the_byte(spark):
    rnd = random.Random(4)
    base = "".join(rnd.choice("abcdef ") for _ in range(3_000))
    rows = []
    for doc in range(60):
        at = rnd.randint(0, 2_500)
        text = base[at : at + rnd.randint(100, 900)]
        cut = rnd.randrange(len(text))
        text = text[:cut] + "é" + text[cut + 1 :] + "a" * rnd.choice((0, 0, 150, 400))
        rows.append((doc, text))
    rows += [(70, None), (71, ""), (72, rows[0][1]), (73, "x" * 199), (74, "y" * 200), (75, "z" * 201), (None, base[:300])]
    texts = {doc: (text or "").encode() for doc, text in rows}
    counts = Counter(t[s : s + 200] for t in texts.values() for s in range(len(t) - 199))
    expected = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for s in range(len(text) - 199):
            if counts[text[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected[doc] = (len(text), len(text) - len(kept), len(re.findall(b"\1+", bytes(gone))), kept)
    got = without_repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in got} == expected and len(got) == len(rows)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in got)
    assert without_repeated_passages(table(spark, [])).collect() == []
