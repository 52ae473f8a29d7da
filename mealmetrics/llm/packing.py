"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are cut into pieces of the sequence length; each one's rest is a
shorter piece.  Packing looks only at how many pieces have each length: going
from long to short, it puts pieces into the emptiest sequences that still hold
them, for all sequences of one fill pattern at once.  The patterns then tell
each piece, by its rank among those of its length, its sequence and offset.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.llm.batches import map_batches
from mealmetrics.llm.numbering import numbered
from mealmetrics.llm.tokens import word_ids
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
#: Ranges for numbering the pieces of one length; times the lengths, a bound on their sizes table.
RANGES = 32


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize every document, append ``end_id`` and cut it into pieces of at most ``capacity`` ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def start():
        encode = word_ids(shared.value)

        def work(rows):
            out = defaultdict(list)
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encode(text) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    out["doc_id"].append(doc_id)
                    out["start"].append(at // 4)
                    out["length"].append(len(piece) // 4)
                    out["ids_crc32"].append(zlib.crc32(piece))
                    out["doc_tokens"].append(len(ids) // 4)
            return out

        return work

    return map_batches(docs, ["doc_id", "text"], PIECE, start)


def fill_patterns(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` pieces of each length; returns fill patterns and how many sequences have each.

    The work depends on the number of lengths, not on the number of pieces.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r in by_room if r >= length), default=None)
            if room is None:
                pattern, free, room = (), left, capacity
            else:
                pattern, free = by_room[room].popitem()
                if not by_room[room]:
                    del by_room[room]
            # as many of this length as each sequence holds, if enough are left for all of them
            each = max(1, min(room // length, left // free))
            used = min(free, left)
            if used < free:
                by_room[room][pattern] = free - used
            grown = pattern + (length,) * each
            rest = by_room[room - each * length]
            rest[grown] = rest.get(grown, 0) + used
            left -= used * each
    return [(pattern, n) for patterns in by_room.values() for pattern, n in patterns.items()]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of the first rank, offset) for every slot of every pattern."""
    places, used, sequence = [], defaultdict(int), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            places.append((length, used[length], used[length] + n - 1, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return places


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``doc_tokens`` (with the end id), ``sequence_id`` and
    ``offset`` in the sequence.  A null or empty text is the end id alone.
    Repeated rows are packed each for themselves; no documents give no rows.
    """
    spark = docs.sparkSession
    pieces = write_table(token_pieces(docs, tokenizer_json, capacity, end_id), fresh_folder(spark, "pieces"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        _places(fill_patterns(counts, capacity)),
        "length bigint, first bigint, last bigint, sequence bigint, offset bigint",
    )
    ranked = numbered(pieces, ["doc_id", "start", "ids_crc32", "doc_tokens"], within="length", ranges=RANGES)
    return (
        ranked.alias("p")
        .join(
            F.broadcast(places).alias("s"),
            (F.col("p.length") == F.col("s.length")) & F.col("p.row_number").between(F.col("s.first"), F.col("s.last")),
        )
        .select(
            *[F.col(f"p.{c}") for c in pieces.columns],
            (F.col("s.sequence") + F.col("p.row_number") - F.col("s.first")).alias("sequence_id"),
            F.col("s.offset"),
        )
    )
