"""Remove every passage that stands anywhere else in the corpus, to the byte.

A passage of ``LENGTH`` bytes is looked up by the suffix that starts at its
anchor: the place in it where a hash of the next ``GRAM`` bytes is least.
Equal passages have equal anchors, and neighbouring passages mostly share one,
so one suffix in about 70 is enough.  Suffixes whose first bytes are nowhere
else are left out.  The others are sorted by each task into runs, exchanged
front-coded, and merged.  In the merged order, passages that begin ``d`` bytes
before their anchor are equal if the suffixes between them share
``LENGTH - d`` bytes and the ``d`` bytes before the anchors are equal too.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmetrics.llm.batches import map_batches
from mealmetrics.llm.suffix_runs import front_coded, merged
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

LENGTH = 200
GRAM = 64
#: Bytes whose anchors are found at once; bounds the memory of a very long text.
CHUNK = 1 << 20
#: Bits of the filter of anchors that occur repeatedly.  Its size is fixed: with more anchors it lets more through.
FILTER_BITS = 1 << 26
#: Suffixes that a task sorts into one run, and that it then merges in one part.
RUN_ROWS = 60_000
PART_ROWS = 60_000

_rng = np.random.default_rng(1)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.concatenate(([np.uint64(1)], np.full(CHUNK + LENGTH, _ODD))).cumprod(dtype=np.uint64)
_INVERSE = np.concatenate(([np.uint64(1)], np.full(CHUNK + LENGTH, pow(int(_ODD), -1, 1 << 64), np.uint64))).cumprod(
    dtype=np.uint64
)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every place on."""
    sums = np.concatenate(([np.uint64(0)], (_BYTE_CODES[data] * _POWERS[: len(data)]).cumsum(dtype=np.uint64)))
    return _mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSE[: len(data) - GRAM + 1])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, anchor, first, last): passages that start from ``first`` to ``last`` have this anchor."""
    found = []
    places = LENGTH - GRAM + 1
    for begin in range(0, len(text) - LENGTH + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + LENGTH - 1, len(text) - begin), begin)
        hashes = _gram_hashes(data)
        # the least hash, and of equal ones the first, among the places of each passage
        keys = (hashes & ~np.uint64((1 << 21) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(keys) // places) * places, np.iinfo(np.uint64).max)
        padded[: len(keys)] = keys
        blocks = padded.reshape(-1, places)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(keys) - places + 1
        at = (np.minimum(behind[:starts], ahead[places - 1 : places - 1 + starts]) & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.concatenate((first[1:], [starts])) - 1
        found.append((hashes[at[first]], at[first] + begin, first + begin, last + begin))
    if not found:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    return tuple(np.concatenate(x) for x in zip(*found))


def _document_key(doc_id: int | None, text: bytes) -> tuple[int, int]:
    """Tells documents apart; those that agree in it are the same in full."""
    return doc_id or 0, zlib.crc32(text) + ((doc_id is None) << 32)


def _repeated_anchors(docs: DataFrame):
    """Broadcast the filter of anchors that occur more than once, and say how many these are."""

    def work(rows):
        hashes = [anchors(t)[0] for t in rows["text"] if t]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
        return {"hash": values.view(np.int64), "n": counts}

    slots = (
        map_batches(docs, ["text"], "hash bigint, n bigint", lambda: work, as_bytes=["text"])
        .groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
        .select((F.shiftrightunsigned("hash", 64 - FILTER_BITS.bit_length() + 1) + 1).alias("slot"), "n")
    )
    packed = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"), F.sum("n").alias("n")
    )
    bits, total = np.zeros(FILTER_BITS // 8, np.uint8), 0
    for r in packed.toLocalIterator():
        part = np.frombuffer(r["bits"], np.uint8)
        bits[(r["bucket"] - 1) * len(part) : r["bucket"] * len(part)] = part
        total += r["n"]
    return docs.sparkSession.sparkContext.broadcast(bits.tobytes()), total


class _Runs:
    """Collects a task's suffixes and gives them out as sorted, front-coded runs, one for each part.

    Suffixes that agree in all their passages are kept once, with all owners.
    """

    def __init__(self, repeated: bytes, parts: int):
        self.repeated, self.parts = np.frombuffer(repeated, np.uint8), parts
        self.owners: dict[tuple[int, bytes, bytes], list[tuple[int, int, int]]] = defaultdict(list)

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            if not text or len(text) < LENGTH:
                continue
            hashes, at, first, last = anchors(text)
            slots = hashes >> np.uint64(64 - FILTER_BITS.bit_length() + 1)
            kept = np.flatnonzero(self.repeated[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
            parts = (hashes[kept] % np.uint64(self.parts)).tolist()
            key = _document_key(doc_id, text)
            for part, a, f, l in zip(parts, at[kept].tolist(), first[kept].tolist(), last[kept].tolist()):
                self.owners[part, text[a : l + LENGTH], text[f:a]].append((*key, a))
        return self.rest() if len(self.owners) > RUN_ROWS else {}

    def rest(self) -> dict[str, list]:
        out = defaultdict(list)
        by_part = defaultdict(list)
        for (part, suffix, before), owners in self.owners.items():
            by_part[part].append((suffix, before, owners))
        for part, entries in by_part.items():
            entries.sort(key=lambda e: e[0])
            shared, rests = zip(*front_coded(e[0] for e in entries))
            out["part"].append(part)
            out["shared"].append(bytes(shared))
            out["rests"].append(_packed(b"".join(rests)))
            out["sizes"].append(bytes(map(len, rests)))
            out["before"].append(_packed(b"".join(e[1] for e in entries)))
            out["before_sizes"].append(bytes(len(e[1]) for e in entries))
            out["n_owners"].append(np.array([len(e[2]) for e in entries], np.int32).tobytes())
            out["owners"].append(_packed(np.array([o for e in entries for o in e[2]], np.int64).T.tobytes()))
        self.owners.clear()
        return out


_RUN = (
    "part int, shared binary, rests binary, sizes binary, before binary, before_sizes binary, "
    "n_owners binary, owners binary"
)


def _packed(data: bytes) -> bytes:
    """Compressed for the exchange, as text packs much better by this than by Spark's fast codec."""
    return pa.compress(data, codec="zstd", asbytes=True) if data else data


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else data


def _pieces(packed: bytes, sizes: bytes) -> Iterator[bytes]:
    data, at = _unpacked(packed, sum(sizes)), 0
    for size in sizes:
        yield data[at : at + size]
        at += size


def _repeated_starts(shared: np.ndarray, suffixes: np.ndarray, before: list[bytes], several: np.ndarray) -> np.ndarray:
    """For merged suffixes, which passages are repeated: a row for each, a column for the bytes before the anchor.

    ``suffixes`` has the suffixes' lengths, ``before`` the bytes before their
    anchors, ``several`` whether a suffix has more than one owner.
    """
    n, most = len(shared), LENGTH - GRAM + 1
    sizes = np.fromiter(map(len, before), np.int64, n)
    backwards = np.frombuffer(b"".join(b[::-1].ljust(most, b"\0") for b in before), np.uint8).reshape(n, most)
    repeated = np.zeros((n, most), bool)
    known = np.zeros(n, np.uint64)
    after = np.append(shared[1:], 0)
    for d in range(most):
        if d:
            known = _mixed((known ^ _BYTE_CODES[backwards[:, d - 1]]) * _ODD)
        own = (sizes >= d) & (suffixes >= LENGTH - d)
        repeated[:, d] = own & several
        met = np.flatnonzero(own & ((shared >= LENGTH - d) | (after >= LENGTH - d)))
        if len(met):
            group = np.cumsum(shared < LENGTH - d)[met].astype(np.uint64)
            keys = _mixed(group * _ODD) ^ known[met]
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            repeated[met[order[1:][same]], d] = True
            repeated[met[order[:-1][same]], d] = True
    return repeated


def _merge(table: pa.Table) -> pa.Table:
    """Merge the runs of one part and find the spans of repeated bytes in each document."""
    runs = table.to_pylist()
    coded = [zip(r["shared"], _pieces(r["rests"], r["sizes"])) for r in runs]
    befores = [_pieces(r["before"], r["before_sizes"]) for r in runs]
    counts = [iter(np.frombuffer(r["n_owners"], np.int32).tolist()) for r in runs]
    totals = [int(np.frombuffer(r["n_owners"], np.int32).sum()) for r in runs]
    owners = [np.frombuffer(_unpacked(r["owners"], 24 * n), np.int64).reshape(3, n).T for r, n in zip(runs, totals)]
    used = [0] * len(runs)
    shared, suffixes, before, held = [], [], [], []
    for common, run, suffix in merged(coded):
        n = next(counts[run])
        shared.append(common)
        suffixes.append(len(suffix))
        before.append(next(befores[run]))
        held.append(owners[run][used[run] : used[run] + n])
        used[run] += n
    sizes = np.fromiter(map(len, held), np.int64, len(held))
    repeated = _repeated_starts(np.array(shared), np.array(suffixes), before, sizes > 1)
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, nearest = np.nonzero(edges == 1)
    farthest = np.nonzero(edges == -1)[1] - 1
    # a passage that begins d bytes before the anchor ends LENGTH - d bytes after it
    whose = np.concatenate([np.zeros((0, 3), np.int64), *(held[r] for r in row.tolist())])
    times = sizes[row]
    return pa.table(
        {
            "key": whose[:, 0],
            "crc": whose[:, 1],
            "first": whose[:, 2] - np.repeat(farthest, times),
            "end": whose[:, 2] - np.repeat(nearest, times) + LENGTH,
        }
    )


def _without(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """``text`` without the union of ``spans``, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for span in sorted(spans or [], key=lambda s: s["first"]):
        if span["first"] > at or not runs:
            kept.append(text[at : span["first"]])
            runs += 1
        at = max(at, span["end"])
    return b"".join([*kept, text[at:]]), runs


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take every byte out of ``docs`` that lies in a passage of ``LENGTH`` bytes standing anywhere else too.

    All texts are judged as they come in, as UTF-8 bytes; passages don't reach
    across documents, may overlap, and all their copies go.  Returns one row
    per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the bytes left.  A null text counts as empty.
    Repeated rows are copies of each other and lose such passages both.
    """
    spark = docs.sparkSession
    repeated, suffixes = _repeated_anchors(docs)
    parts = suffixes // PART_ROWS + 1
    runs = map_batches(docs, ["doc_id", "text"], _RUN, lambda: _Runs(repeated.value, parts), as_bytes=["text"])
    spans = runs.groupBy("part").applyInArrow(_merge, "key bigint, crc bigint, first bigint, end bigint")
    found = write_table(
        spans.groupBy("key", "crc").agg(F.collect_list(F.struct("first", "end")).alias("spans")),
        fresh_folder(spark, "repeated_passages"),
    )
    key: Column = F.coalesce("doc_id", F.lit(0))
    crc = F.crc32(F.coalesce("text", F.lit(""))) + F.when(F.col("doc_id").isNull(), F.lit(1 << 32)).otherwise(F.lit(0))
    joined = docs.select("doc_id", "text", key.alias("key"), crc.alias("crc")).join(found, ["key", "crc"], "left")

    def work(rows):
        texts = [t or b"" for t in rows["text"]]
        kept, n_spans = zip(*map(_without, texts, rows["spans"])) if texts else ((), ())
        return {
            "doc_id": rows["doc_id"],
            "n_bytes": list(map(len, texts)),
            "n_removed": [len(t) - len(k) for t, k in zip(texts, kept)],
            "n_spans": n_spans,
            "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
            "kept": kept,
        }

    return map_batches(
        joined, ["doc_id", "text", "spans"],
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
        lambda: work, as_bytes=["text"],
    )
