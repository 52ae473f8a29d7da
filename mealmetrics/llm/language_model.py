"""A word-pair language model of a corpus, and how probable it finds every document.

The model is a trie of two levels, the words and under each the words seen
before it.  It is cut into shards, one row each of a stored table, whose levels
are Elias-Fano codes of rising numbers.  Documents send their word pairs to
those shards and get sums back, so no task holds the whole model.

A word's probability after another one is ``(pairs + prior * p) / (before +
prior)``: ``pairs`` and ``before`` count the pair and the word before it, and
``p``, the word's own probability, is ``(count + 1) / (tokens + words + 1)``.
In logarithms this is a sum of a term for each word and a gain for each known
pair; the trie keeps the gain in 16 bits.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from mealmetrics.llm.batches import map_batches
from mealmetrics.llm.monotone import decode, encode
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

#: Stand for the end of a text, a token, and for its beginning, which is only a context.
END, BEGIN = 0, 1
#: Tokens that a task gathers before it passes their pairs on.
TOKENS_AT_ONCE = 2_000_000
#: Tokens for each shard of the model.
TOKENS_A_SHARD = 4_000_000
#: Words with at least this share of all tokens are known to every task: as many at most as one over the share.
FREQUENT = 1 / 65_536
#: How strongly the words' own probabilities count against the pairs, in tokens.
PRIOR = 200.0
#: Steps of the stored gains in one power of ten.
STEPS = 4096

_LEVELS = "words binary, first binary, contexts binary, counts binary"
_DOC = np.dtype([("doc", "<u2"), ("known", "<i8"), ("base", "<f8"), ("score", "<f8")])


def word_ids(text: bytes | None) -> np.ndarray:
    """The tokens of a text: a 63-bit hash of each lower-cased word, then the end."""
    words = (text or b"").lower().split()
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append((ids >> np.uint64(1)).astype(np.int64), END)


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted number among rising ``values``, and whether it is there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return places, values[places] == wanted


@dataclass(frozen=True)
class Model:
    """A trained model: its shards are the rows of ``trie``."""

    trie: DataFrame | None
    shards: int
    tokens_a_shard: int
    tokens: int
    words: int
    texts: int
    prior: float
    frequent: np.ndarray
    frequent_counts: np.ndarray


class _Vocabulary:
    """What every task knows of the words."""

    def __init__(self, model: Model):
        self.shards, self.tokens_a_shard, self.prior = model.shards, model.tokens_a_shard, model.prior
        self.tokens, self.words = model.tokens, model.words
        self.frequent, self.counts = model.frequent, model.frequent_counts

    def frequent_count(self, ids: np.ndarray) -> np.ndarray:
        """Counts of the frequent words among ``ids``, 0 for others."""
        places, there = _find(self.frequent, ids)
        return np.where(there, self.counts[places], 0) if len(self.counts) else np.zeros(len(ids), np.int64)

    def home(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first shard of each pair, and how many shards from there on share its occurrences.

        A rare word's pairs are all in one shard, a frequent word's are dealt
        out.  A pair of two words that are each too many for a shard has copies.
        """
        count = self.frequent_count(words)
        mixed = words.astype(np.uint64) ^ np.where(count > 0, before, 0).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        copies = 1 + np.minimum(count, self.frequent_count(before)) // self.tokens_a_shard
        return ((mixed >> np.uint64(33)) % np.uint64(self.shards)).astype(np.int64), np.minimum(copies, self.shards)

    def own_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.words + 1)


def _levels(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Two levels of distinct pairs in rising order; contexts are numbered relative to their word's rank."""
    begins = np.diff(words, prepend=-1) != 0
    first = np.flatnonzero(begins)
    return {
        "words": encode(words[first]),
        "first": encode(np.append(first, len(words))),
        "contexts": encode((np.cumsum(begins) - 1 << 32) | contexts),
        "counts": encode(np.cumsum(counts)),
    }


def _pairs(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, contexts and counts that ``_levels`` has packed."""
    words = np.repeat(decode(row["words"]), np.diff(decode(row["first"])))
    return words, decode(row["contexts"]) & 0xFFFFFFFF, np.diff(decode(row["counts"]), prepend=0)


class _Gathered:
    """Texts put together until they have many tokens."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.ids: list[int | None] = []
        self.texts: list[np.ndarray] = []
        self.size = 0

    def rest(self) -> dict[str, list]:
        made = self.passed_on() if self.texts else {}
        self.clear()
        return made

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        full: dict[str, list] = {}
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            self.ids.append(doc_id)
            self.texts.append(word_ids(text))
            self.size += len(self.texts[-1])
            if self.size >= TOKENS_AT_ONCE or len(self.ids) == 1 << 16:
                for name, values in self.rest().items():
                    full.setdefault(name, []).extend(values)
        return full


class _WordCounts(_Gathered):
    def passed_on(self) -> dict[str, list]:
        words, counts = np.unique(np.concatenate(self.texts), return_counts=True)
        return {"word": words, "count": counts}


class _Pairs(_Gathered):
    """Sends the distinct pairs of many texts to their shards, with the texts' numbers if they are to be scored."""

    def __init__(self, vocabulary: _Vocabulary, scored: bool):
        super().__init__()
        self.vocabulary, self.scored = vocabulary, scored

    def passed_on(self) -> dict[str, list]:
        tokens = np.concatenate(self.texts)
        before = np.append(BEGIN, tokens[:-1])
        lengths = np.array(list(map(len, self.texts)))
        before[np.cumsum(lengths)[:-1]] = BEGIN
        distinct, ranks = np.unique(tokens, return_inverse=True)
        keys = (ranks << 32) | (before & 0xFFFFFFFF)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        times = np.diff(first, append=len(keys))
        pairs = order[first]
        words, contexts = tokens[pairs], before[pairs] & 0xFFFFFFFF
        shard, copies = self.vocabulary.home(words, before[pairs])
        batch = uuid.uuid4().int >> 65
        if self.scored:
            shard = (shard + batch % copies) % self.vocabulary.shards
            which = np.arange(len(shard))
        else:
            which = np.repeat(np.arange(len(shard)), copies)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(copies) - copies, copies)
            shard = (shard[which] + nth) % self.vocabulary.shards
        docs = np.repeat(np.arange(len(lengths)), lengths).astype("<u2")[order]
        by_shard = np.argsort(shard, kind="stable")
        made: dict[str, list] = {c: [] for c in ("shard", "batch", "words", "first", "contexts", "counts", "docs", "owned")}
        ends = np.searchsorted(shard[by_shard], np.arange(self.vocabulary.shards + 1))
        for number, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            own = range(number, len(self.ids), self.vocabulary.shards) if self.scored else []
            if start == end and not own:
                continue
            part = which[by_shard[start:end]]
            for name, value in _levels(words[part], contexts[part], times[part]).items():
                made[name].append(value)
            made["shard"].append(number)
            made["batch"].append(batch)
            if self.scored:
                size = times[part]
                places = np.arange(size.sum()) + np.repeat(first[part] - np.cumsum(size) + size, size)
                made["docs"].append(docs[places].tobytes())
                made["owned"].append([{"doc": i, "doc_id": self.ids[i], "n_tokens": int(lengths[i])} for i in own])
        return made if self.scored else {name: made[name] for name in ("shard", "words", "first", "contexts", "counts")}


def _record(schema: str):
    fields = to_arrow_schema(_parse_datatype_string(schema))
    return lambda columns: pa.table([pa.array(columns.get(f.name, []), type=f.type) for f in fields], schema=fields)


def train(docs: DataFrame, prior: float = PRIOR, tokens_a_shard: int = TOKENS_A_SHARD) -> Model:
    """Learn a model from all texts of ``docs``; a null text is empty and has its end only."""
    spark = docs.sparkSession
    counted = map_batches(docs, ["doc_id", "text"], "word bigint, count bigint", _WordCounts, as_bytes=["text"])
    vocabulary = write_table(counted.groupBy("word").agg(F.sum("count").alias("count")), fresh_folder(spark, "word_counts"))
    tokens, words, texts = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("word"), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("count"))), F.lit(0))
    ).first()
    found = vocabulary.where(F.col("count") >= tokens * FREQUENT).orderBy("word").toArrow()
    frequent, counts = (found.column(c).to_numpy().astype(np.int64) for c in ("word", "count"))
    shards = 1 + tokens // tokens_a_shard
    model = Model(None, shards, tokens_a_shard, tokens, words, texts, prior, frequent, counts)
    known = spark.sparkContext.broadcast(_Vocabulary(model))

    pairs = map_batches(
        docs, ["doc_id", "text"], f"shard int, {_LEVELS}", lambda: _Pairs(known.value, scored=False), as_bytes=["text"]
    )
    schema = f"shard int, {_LEVELS}, gains binary"
    record = _record(schema)

    def build(rows: pa.Table) -> pa.Table:
        vocabulary = known.value
        words, contexts, counts = map(np.concatenate, zip(*map(_pairs, rows.to_pylist())))
        order = np.lexsort((contexts, words))
        words, contexts = words[order], contexts[order]
        first = np.flatnonzero((np.diff(words, prepend=-1) != 0) | (np.diff(contexts, prepend=-1) != 0))
        counts = np.add.reduceat(counts[order], first)
        words, contexts = words[first], contexts[first]
        begins = np.flatnonzero(np.diff(words, prepend=-1))
        totals = np.maximum(np.add.reduceat(counts, begins), vocabulary.frequent_count(words[begins]))
        own = np.repeat(vocabulary.own_probability(totals), np.diff(begins, append=len(words)))
        gains = np.round(STEPS * np.log10(1 + counts / (vocabulary.prior * own))).clip(0, 65535).astype("<u2")
        levels = _levels(words, contexts, counts) | {"counts": encode(np.cumsum(totals)), "gains": gains.tobytes()}
        return record({"shard": rows.column("shard")[:1].to_pylist()} | {name: [value] for name, value in levels.items()})

    trie = write_table(pairs.groupBy("shard").applyInArrow(build, schema), fresh_folder(spark, "language_model"))
    return replace(model, trie=trie)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """How probable ``model`` finds every text.

    Returns, for each row of ``docs`` (repeated rows each for themselves):
    ``doc_id``; ``n_tokens``, its words and the end; ``n_known``, those that
    the model has seen; ``base_score``, the sum of the decimal logarithms of the tokens'
    own probabilities; and ``score``, the logarithm of the text's probability
    under the model.  A null text is empty.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(_Vocabulary(model))
    asked = map_batches(
        docs, ["doc_id", "text"],
        f"shard int, batch bigint, {_LEVELS}, docs binary, owned array<struct<doc: int, doc_id: bigint, n_tokens: bigint>>",
        lambda: _Pairs(known.value, scored=True), as_bytes=["text"],
    )
    schema = "batch bigint, sums binary, owned array<struct<doc: int, doc_id: bigint, n_tokens: bigint>>"
    record = _record(schema)

    def answer(asked: pa.Table, trie: pa.Table) -> pa.Table:
        vocabulary, made = known.value, {"batch": [], "sums": [], "owned": []}
        shard = trie.to_pylist()[0] if trie.num_rows else dict.fromkeys(("words", "contexts", "counts", "gains"), b"")
        seen, children = decode(shard["words"]), decode(shard["contexts"])
        totals = np.append(np.diff(decode(shard["counts"]), prepend=0), 0)
        gains = np.append(np.frombuffer(shard["gains"], "<u2"), 0) / STEPS
        for batch in asked.to_batches(max_chunksize=1):
            row = batch.to_pylist()[0]
            words, contexts, times = _pairs(row)
            rank, there = _find(seen, words)
            count = np.where(there, totals[rank], vocabulary.frequent_count(words))
            child, paired = _find(children, (rank << 32) | contexts)
            base = np.log10(vocabulary.own_probability(count))
            as_context = np.where(words == END, 0, np.log10(vocabulary.prior / (count + vocabulary.prior)))
            full = base + as_context + np.where(there & paired, gains[child], 0)
            texts = np.frombuffer(row["docs"], "<u2")
            present = np.unique(texts)
            sums = np.empty(len(present), _DOC)
            sums["doc"] = present
            for name, value in (("known", count > 0), ("base", base), ("score", full)):
                sums[name] = np.bincount(texts, np.repeat(value, times))[present]
            made["batch"].append(row["batch"])
            made["sums"].append(sums.tobytes())
            made["owned"].append(row["owned"])
        return record(made)

    out = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = _record(out)
    begin = float(np.log10(model.prior / (model.texts + model.prior)))

    def together(rows: pa.Table) -> pa.Table:
        parts = rows.to_pylist()
        sums = np.concatenate([np.frombuffer(p["sums"], _DOC) for p in parts])
        texts = sorted((o["doc"], o["doc_id"], o["n_tokens"]) for p in parts for o in p["owned"])
        return scored({
            "doc_id": [t[1] for t in texts],
            "n_tokens": [t[2] for t in texts],
            "n_known": np.bincount(sums["doc"], sums["known"]).astype(np.int64),
            "base_score": np.bincount(sums["doc"], sums["base"]),
            "score": np.bincount(sums["doc"], sums["score"]) + begin,
        })

    answered = asked.groupBy("shard").cogroup(model.trie.groupBy("shard")).applyInArrow(answer, schema)
    return answered.groupBy("batch").applyInArrow(together, out)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in seven, by the checksum of its id; never one without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))
