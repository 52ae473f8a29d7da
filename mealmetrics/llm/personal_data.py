"""Find personal data in texts, and the words that would still give it away.

Addresses and numbers are found by their form.  Each distinct one is an entity
to protect.  A word near it discloses it if it tells much about which entity
is meant: if, over the whole corpus, most documents with that word have the
entity.  Such words are marked too, wherever they stand, to be generalised or
removed.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmetrics.llm.batches import map_batches
from mealmetrics.llm.term_index import Wanted, filter_of, term_counts, words_of
from mealmetrics.sources.storage import write_table
from mealmetrics.workspace import fresh_folder

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: Words that stand wholly within this many characters of an entity are near it.
NEAR_CHARS = 60
#: Distinct texts in which a word must stand near an entity before it can disclose it.
MIN_TEXTS = 3
#: How probable a word may make an entity before it is generalised (one bit short of certainty), and before it is removed.
GENERALISE_AT = 0.5
REMOVE_AT = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, so that a long run of letters is read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in code points, by kind and start."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NO_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _near(text: str, spans: list[tuple[str, int, int]]) -> set[tuple[str, bytes]]:
    """(entity, word) for every word near an entity that is no part of one."""
    taken = sorted((a, b) for _, a, b in spans)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    found = set()
    for kind, a, b in spans:
        begin, end = max(0, a - NEAR_CHARS), min(len(text), b + NEAR_CHARS)
        close = taken[bisect_right(ends, begin) : bisect_left(starts, end)]
        for m in _WORD.finditer(text, begin, end):
            x, y = m.span()
            whole = (x > begin or not x or not _WORD.match(text[x - 1])) and (
                y < end or y == len(text) or not _WORD.match(text[y])
            )
            if whole and all(y <= p or x >= q for p, q in close):
                found.add((f"{kind}:{text[a:b].lower()}", words_of(m[0].encode())[0]))
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """One row per document with its personal data and the words near it."""

    def work(rows):
        out = defaultdict(list)
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            text = text or ""
            spans = personal_spans(text)
            out["doc_id"].append(doc_id)
            out["text_crc"].append(zlib.crc32(text.encode()))
            out["spans"].append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            out["near"].append([dict(zip(("entity", "term"), n)) for n in _near(text, spans)])
        return out

    return map_batches(
        docs, ["doc_id", "text"],
        "doc_id bigint, text_crc bigint, spans array<struct<kind:string,start:int,end:int>>, "
        "near array<struct<entity:string,term:binary>>",
        lambda: work,
    )


def _disclosing(scanned: DataFrame, docs: DataFrame) -> DataFrame:
    """``entity``, ``term`` and ``disclosure`` of the words that reveal too much.

    The disclosure is how probable the word makes the entity: the share of the
    word's documents in which it stands near the entity, however large the
    corpus.  An entity in more than half of all documents holds less than one
    bit of information, and no word discloses it.
    """
    near = scanned.select("text_crc", F.explode("near").alias("pair")).select("text_crc", "pair.*")
    together = write_table(
        near.groupBy("entity", "term", "text_crc")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("entity", "term")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("rows").alias("n_both"))
        .where(F.col("texts") >= MIN_TEXTS),
        fresh_folder(docs.sparkSession, "near_entities"),
    )
    entities = (
        scanned.select(F.explode(F.array_distinct("near.entity")).alias("entity"))
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("n_entity"))
    )
    information = F.log2(F.lit(max(scanned.count(), 1)) / F.col("n_entity"))
    disclosure = F.col("n_both") / F.col("n")
    return (
        together.join(entities, "entity")
        .join(term_counts(docs, together.select("term"), once_per_document=True), "term")
        .where(information >= 1)
        .select("entity", "term", disclosure.alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_AT)
    )


def _places(text: str, wanted: Wanted) -> list[tuple[bytes, int, int]]:
    """(word, start, end) of every wanted word in ``text`` that is no part of personal data."""
    words = words_of(text.encode())
    chosen = wanted(words)
    if not any(chosen):
        return []
    taken = sorted((a, b) for _, a, b in personal_spans(text))
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    found = []
    for word, m in compress(zip(words, _WORD.finditer(text)), chosen):
        before = bisect_left(starts, m.end())
        if not before or ends[before - 1] <= m.start():
            found.append((word, *m.span()))
    return found


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``text_crc``, ``term``, ``start`` and ``end`` wherever one of ``terms`` (or a few others) stands."""
    shared = filter_of(terms)

    def start():
        wanted = Wanted(shared.value)

        def work(rows):
            found = [
                (doc_id, zlib.crc32(text.encode()), *place)
                for doc_id, text in zip(rows["doc_id"], rows["text"]) if text
                for place in _places(text, wanted)
            ]
            return dict(zip(("doc_id", "text_crc", "term", "start", "end"), zip(*found)))

        return work

    return map_batches(
        docs, ["doc_id", "text"], "doc_id bigint, text_crc bigint, term binary, start int, end int", start
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and disclosing words in every text of ``docs``.

    Returns one row per document: ``doc_id``, ``text_crc`` (checksum of the
    text) and ``spans``, an array of ``kind`` (one of ``KINDS``, or ``TERM``
    for a disclosing word), ``start`` and ``end`` in code points, and
    ``action`` (replace, generalise or remove), ordered by kind and start.  A
    null text counts as empty and has no spans; repeated rows have the same.
    """
    scanned = write_table(_scan(docs), fresh_folder(docs.sparkSession, "personal_data"))
    terms = write_table(
        _disclosing(scanned, docs).groupBy("term").agg(F.max("disclosure").alias("disclosure")),
        fresh_folder(docs.sparkSession, "disclosing_terms"),
    )
    words = (
        _occurrences(docs, terms).join(terms, "term")
        .groupBy(F.col("doc_id").alias("d"), F.col("text_crc").alias("c"), "start", "end")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("d", "c")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.lit(TERM).alias("kind"), "start", "end",
                        F.when(F.col("disclosure") >= REMOVE_AT, "remove").otherwise("generalise").alias("action"),
                    )
                )
            ).alias("words")
        )
    )
    found = F.transform(
        "spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                    F.lit("replace").alias("action"))
    )
    return scanned.join(
        words, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_crc") == F.col("c")), "left"
    ).select("doc_id", "text_crc", F.when(F.col("words").isNull(), found).otherwise(F.concat(found, "words")).alias("spans"))


def _sanitised(text: str | None, spans: list[dict] | None) -> str | None:
    parts, at = [], 0
    for span in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
        if span["end"] <= at:
            continue
        parts.append(text[at : max(at, span["start"])])
        if span["start"] >= at and span["action"] != "remove":
            parts.append("[number]" if text[span["start"] : span["end"]].isdigit() and span["kind"] == TERM
                         else f"[{'word' if span['kind'] == TERM else span['kind']}]")
        at = span["end"]
    return "".join(parts) + text[at:] if parts or at else text


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all ``docs`` with what ``personal_data`` found in them taken out.

    Personal data gives way to its kind in brackets, a disclosing word to
    ``[word]`` or ``[number]``, or to nothing if it reveals nearly everything.
    """
    checked = docs.select("doc_id", "text", F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc"))
    spans = found.where(F.size("spans") > 0).select(
        F.col("doc_id").alias("d"), F.col("text_crc").alias("c"), "spans"
    ).dropDuplicates(["d", "c"])
    joined = checked.join(spans, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_crc") == F.col("c")), "left")

    def work(rows):
        return {"doc_id": rows["doc_id"], "text": [_sanitised(t, s) for t, s in zip(rows["text"], rows["spans"])]}

    return map_batches(joined, ["doc_id", "text", "spans"], "doc_id bigint, text string", lambda: work)
