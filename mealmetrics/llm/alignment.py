"""Which tokens of two tokenizers cover the same bytes of a text.

The byte-level tokenizer (A) splits a blank and the text, the piece tokenizer
(B) the text, before which it puts that blank itself.  Groups of tokens end
where tokens of both end; two tokens are linked where their bytes overlap.  The
links counted over a whole corpus say which token of A stands for one of B,
for instance to carry embeddings over from one vocabulary to the other.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmetrics.llm.batches import map_batches
from mealmetrics.llm.tokens import _IRREGULAR, SPACE, WordIds, _byte_of_symbol, word_text
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

#: Bytes of words and their alignments that a worker process remembers, roughly.
CACHED_BYTES = 110_000_000
#: Links that are gathered before their documents are passed on together.
LINKS_AT_ONCE = 1_000_000
#: Such batches of documents, of a few megabytes each, that a task gets when their links are rated.
BATCHES_IN_TASK = 8

_WORD_STARTS = re.compile(f"(?<=[^{SPACE}])(?=[ \n])")


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_texts: np.ndarray, b_texts: np.ndarray) -> np.ndarray:
    """Divide texts tokenized twice at every offset where tokens of both end.

    ``a_ends`` and ``b_ends`` are the end offsets of all tokens, the texts put
    together, and ``a_texts`` and ``b_texts`` say how many tokens there are up
    to each text's end.  Returns the same for each cut, as two rows.

    An interval is cut at a common end near its middle, found by bisection, and
    so are both halves; one without a common end inside stays whole.  All open
    intervals are worked on together.
    """
    cuts = [np.array([a_texts, b_texts])]
    open_ = np.array([np.append(0, a_texts[:-1]), a_texts - 1, np.append(0, b_texts[:-1]), b_texts - 1])
    distance = np.zeros(len(a_texts), np.int64)
    while True:
        a_from, a_last, b_from, b_last = open_
        undecided = (b_from < b_last) & (distance <= a_last - a_from)
        open_, distance = open_[:, undecided], distance[undecided]
        if not len(distance):
            return np.sort(np.concatenate(cuts, axis=1), axis=1)
        a_from, a_last, b_from, b_last = open_
        a = (a_from + a_last) // 2 + np.where(distance % 2, 1, -1) * ((distance + 1) // 2)
        inside = (a_from <= a) & (a < a_last)
        b = np.searchsorted(b_ends, a_ends[np.where(inside, a, a_from)])
        cut = inside & (b < b_last) & (b_ends[b] == a_ends[np.where(inside, a, a_from)])
        a, b = a[cut] + 1, b[cut] + 1
        cuts.append(np.array([a, b]))
        left = np.array([a_from[cut], a - 1, b_from[cut], b - 1])
        right = np.array([a, a_last[cut], b, b_last[cut]])
        open_ = np.concatenate([open_[:, ~cut], left, right], axis=1)
        distance = np.concatenate([distance[~cut] + 1, np.zeros(2 * len(a), np.int64)])


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte, by the token of A."""
    first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), side="right")
    times = np.searchsorted(b_ends, a_ends) - first + 1
    a = np.repeat(np.arange(len(a_ends)), times)
    return a, first[a] + np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times)


class Aligner:
    """Aligned tokens of whole texts.

    Both tokenizers cut a text before a blank or line end that follows a word,
    so each distinct word, with the white space before it, is aligned once.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.a = WordIds(byte_level_json, special_as_text=True)
        symbols = _byte_of_symbol()
        described = json.loads(byte_level_json)
        special = {t["content"] for t in described["added_tokens"]}
        self.a_bytes = [b""] * (1 + max(described["model"]["vocab"].values()))
        for token, i in described["model"]["vocab"].items():
            if token not in special:
                self.a_bytes[i] = bytes(symbols[c] for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("the piece tokenizer joins words, which are aligned one by one here")
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_length, self.b_length = (np.array(list(map(len, known))) for known in (self.a_bytes, self.b_bytes))
        #: The ids as text, first those before another id of the same tokenizer, then those at its end of a group.
        self.written = [f"{i}{end}" for known, last in ((self.a_bytes, "|"), (self.b_bytes, ";"))
                        for end in (",", last) for i in range(len(known))]
        #: Words used lately, and those used before them, which go unless they are used again.
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}
        self.earlier: dict[str, tuple[str, bytes, int, int] | None] = {}
        self.size = 0

    def _encode(self, texts: list[str], words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = self.a.ids_of_words(words)
        # the blank that B puts before a text is the word's own, or else stands alone before a line end
        b = self.b.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        alone = [self.b.piece_to_id("▁")]  # B gives nothing for an empty text
        return a, [alone if t == " " else ids if t[:1] == " " else ids[1:] for t, ids in zip(texts, b)]

    def _given_back(self, text: str, a: list[int], b: list[int]) -> bool:
        return b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == text.encode()

    def _remember(self, word: str, aligned: tuple[str, bytes, int, int] | None) -> None:
        self.known[word] = aligned
        self.size += 300 + len(word) + (len(aligned[0]) + len(aligned[1]) if aligned else 0)

    def _learn(self, words: list[str]) -> None:
        """Align new words, all together.  A word that a tokenizer does not give back byte for byte gets none."""
        texts = list(map(word_text, words))
        a, b = self._encode(texts, words)
        if not self._given_back("".join(texts), [*chain(*a)], [*chain(*b)]):
            right = list(map(self._given_back, texts, a, b))
            for word in compress(words, (not r for r in right)):
                self._remember(word, None)
            words, a, b = (list(compress(values, right)) for values in (words, a, b))
            if not words:
                return
        n_a, n_b = list(map(len, a)), list(map(len, b))
        a, b = np.array([*chain(*a)]), np.array([*chain(*b)])
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_texts = np.cumsum(n_a)
        a_cuts, b_cuts = shared_cuts(a_ends, b_ends, a_texts, np.cumsum(n_b))

        # each group's ids of A, then those of B
        written = np.concatenate([a, 2 * len(self.a_bytes) + b])
        written[a_cuts - 1] += len(self.a_bytes)
        written[len(a) + b_cuts - 1] += len(self.b_bytes)
        group = np.concatenate([np.searchsorted(a_cuts, np.arange(len(a)), "right"), np.searchsorted(b_cuts, np.arange(len(b)), "right")])
        parts = list(map(self.written.__getitem__, written[np.argsort(group, kind="stable")].tolist()))
        from_a, from_b = overlaps(a_ends, b_ends)
        links = (a[from_a] << 32 | b[from_b]).astype("<i8").tobytes()
        link_ends = (8 * np.searchsorted(from_a, a_texts)).tolist()
        part = link = 0
        for word, a_size, b_size, link_end in zip(words, n_a, n_b, link_ends):
            self._remember(word, ("".join(parts[part : part + a_size + b_size]), links[link:link_end], a_size, b_size))
            part, link = part + a_size + b_size, link_end

    def __call__(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int]]:
        """Of each text the groups as ``a1,a2|b1;a3|b2``, the links, and how many tokens A and B have.

        A text that a tokenizer does not give back byte for byte has no tokens.
        """
        split = []
        for text in texts:
            if text and _IRREGULAR.search(" " + text):
                split.append([" " + w for w in _WORD_STARTS.split(" " + text)])
            else:
                split.append(text.replace("\n", " \n").split(" ") if text else [])
        if self.size > CACHED_BYTES // 2:
            self.known, self.earlier, self.size = {}, self.known, 0
        new = set().union(*split).difference(self.known)
        for word in new & self.earlier.keys():
            self._remember(word, self.earlier.pop(word))
            new.remove(word)
        if new:
            self._learn(list(new))
        aligned = []
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                aligned.append(("", b"", 0, 0))
            else:
                groups, links, a, b = zip(*found)
                aligned.append(("".join(groups)[:-1], b"".join(links), sum(a), sum(b)))
        return aligned


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(byte_level_json, piece_model)


def aligned_groups(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """``doc_id`` and ``groups`` of every row: the ids of A and B between two shared ends, as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have none ('').
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def start():
        align = _aligner(*shared.value)
        return lambda rows: {"doc_id": rows["doc_id"], "groups": [groups for groups, *_ in align(rows["text"])]}

    return map_batches(docs, ["doc_id", "text"], "doc_id bigint, groups string", start)


class _Gathered:
    """Documents put together until they have many links, with the distinct pairs listed once.

    ``used`` holds, for each link, its pair's place in that list, in as few bytes as that needs.
    """

    COUNTS = ("n_a", "n_b", "n_groups", "n_links")

    def __init__(self, align: Aligner):
        self.align = align
        self.clear()

    def clear(self) -> None:
        self.rows = {c: [] for c in ("doc_id", *self.COUNTS, "groups_sha256")}
        self.links: list[bytes] = []
        self.size = 0

    def rest(self) -> dict[str, list]:
        if not self.rows["doc_id"]:
            return {}
        pairs, used, times = np.unique(np.frombuffer(b"".join(self.links), "<i8"), return_inverse=True, return_counts=True)
        made = {name: [values] for name, values in self.rows.items()}
        made |= {"batch": [uuid.uuid4().int >> 65], "pairs": [pairs], "times": [times]}
        made["used"] = [used.astype(np.min_scalar_type(len(pairs))).tobytes()]
        self.clear()
        return made

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        full: dict[str, list] = {}
        for doc_id, (groups, links, a, b) in zip(rows["doc_id"], self.align(rows["text"])):
            digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
            values = (doc_id, a, b, groups.count(";") + bool(groups), len(links) // 8, digest)
            for name, value in zip(self.rows, values):
                self.rows[name].append(value)
            self.links.append(links)
            self.size += len(links) // 8
            if self.size >= LINKS_AT_ONCE:
                for name, value in self.rest().items():
                    full.setdefault(name, []).extend(value)
        return full


def _rated(batch: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one batch, with the corpus counts of its pairs summed over each document's links."""
    [row] = batch.select(["used", "n_pairs"]).to_pylist()
    places = np.frombuffer(row["used"], np.min_scalar_type(row["n_pairs"]))
    made = {c: batch[c].combine_chunks().flatten() for c in ("doc_id", *_Gathered.COUNTS)}
    n_links = made["n_links"].to_numpy()
    ends = np.cumsum(n_links)
    for name, answer in (("n_best", "best"), ("count_sum", "total")):
        values = np.zeros(row["n_pairs"], np.int64)
        values[answers["place"].to_numpy()] = answers[answer].to_numpy()
        summed = np.concatenate([[0], np.cumsum(values[places])])
        made[name] = pa.array(summed[ends] - summed[ends - n_links], pa.int64())
    return pa.table(made | {"groups_sha256": batch["groups_sha256"].combine_chunks().flatten()})


def link_statistics(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """How every document's tokens align, and how usual its links are in the whole corpus.

    Returns, for each row of ``docs`` (repeated rows each for themselves):
    ``doc_id``; the numbers of tokens, groups and links, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``; ``n_best``, the links to the token of A that
    the token of B is linked to most often in the corpus, ties included;
    ``count_sum``, the links' corpus counts added up; and ``groups_sha256``, a
    digest of what ``aligned_groups`` returns, '' without tokens.  Null and empty texts,
    and those that a tokenizer does not give back, have no tokens.

    Documents travel in batches of about a million links, whose distinct pairs
    are counted in ordinary aggregations; a frequent pair is one row a batch.
    The counts come back as plain rows, which Spark can sort outside its memory.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_level_json, piece_model))
    per_doc = ("doc_id", *_Gathered.COUNTS)
    lists = ", ".join(f"{c} array<bigint>" for c in per_doc)
    schema = f"batch bigint, {lists}, groups_sha256 array<string>, pairs array<bigint>, times array<bigint>, used binary"
    batches = write_table(
        map_batches(docs, ["doc_id", "text"], schema, lambda: _Gathered(_aligner(*shared.value))),
        fresh_folder(spark, "token_alignment"),
    )
    listed = batches.select("batch", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "link")).select(
        "batch", "place", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    counted = listed.groupBy("pair").agg(F.sum("times").alias("total"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    rated = counted.withColumn("best", F.col("total") == F.max("total").over(of_b))
    answers = listed.select(F.col("batch").alias("asked_by"), "place", "pair").join(rated, "pair").drop("pair")
    # so many tasks that none gets a large share of the batches
    tasks = batches.count() // BATCHES_IN_TASK + 1
    own = batches.select("batch", *per_doc, "groups_sha256", "used", F.size("pairs").alias("n_pairs"))
    counts = ", ".join(f"{c} bigint" for c in (*per_doc, "n_best", "count_sum"))
    return (
        own.repartition(tasks, "batch").groupBy("batch").cogroup(answers.groupBy("asked_by"))
        .applyInArrow(_rated, f"{counts}, groups_sha256 string")
    )
