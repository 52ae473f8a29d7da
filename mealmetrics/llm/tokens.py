"""Byte-level BPE token ids and token counts of whole documents.

A byte-level BPE tokenizer with the usual split pattern never joins text
across the start of a white-space run, so a document's ids are the ids of its
words (each with the white space before it) put together.  Tasks therefore
encode every distinct word once and keep the result in a bounded cache.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mealmetrics.llm.batches import map_batches

#: How the tokenizer splits text into pieces before merging bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the tokenizer's pattern knows it (Unicode White_Space).
_RARE_SPACE = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = f"\t-\r {_RARE_SPACE}"
_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_LEADING = re.compile(f"[{SPACE}]*")
#: Any white space but single blanks and line ends between words.
_IRREGULAR = re.compile(f"[{SPACE}][{SPACE}]|[\t\x0b-\r{_RARE_SPACE}]")
#: Scripts whose letters and digits every Unicode version classes alike.
_LATIN = re.compile("[\x00-\u024f]*")

#: Words that a worker process remembers, over all its tasks.
CACHED_WORDS = 1_000_000


def words_of(text: str) -> list[str]:
    """Keys of the words of ``text`` that are tokenized independently of each other.

    A word takes the white space before it along.  Nearly all follow one blank
    and are keyed without it; the others have one blank before their text.
    """
    if _IRREGULAR.search(text):
        return [" " + w for w in _WORD.findall(text)]
    first, *rest = text.replace("\n", " \n").split(" ")
    return [" " + first, *rest] if first else rest


def word_text(key: str) -> str:
    """The text of a word with its white space."""
    return key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key


class _Words:
    """What ``encode`` gives for each word key, kept until there are too many."""

    def __init__(self, encode):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def joined(self, keys: list[str]) -> bytes:
        found = list(map(self.known.get, keys))
        if None in found:
            new = {k for k, v in zip(keys, found) if v is None}
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = set(keys)
            self.known.update(self.encode(list(new)))
            found = map(self.known.__getitem__, keys)
        return b"".join(found)


def _byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds:
    """Token ids of documents, as little-endian unsigned 32-bit numbers.

    With ``special_as_text`` the strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        import tiktoken

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = special_as_text
        described = json.loads(tokenizer_json)
        special = [t["content"] for t in described["added_tokens"]]
        self.special = [] if special_as_text else special
        symbols = _byte_of_symbol()
        ranks = {
            bytes(symbols[c] for c in token): i
            for token, i in described["model"]["vocab"].items()
            if token not in special
        }
        self.fast = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.begins_word = np.zeros(max(ranks.values()) + 1, bool)
        self.begins_word[[i for token, i in ranks.items() if token[:1] in b" \n"]] = True
        self.cache = _Words(self._encode)

    def _by_library(self, word: str) -> bytes:
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode(self, keys: list[str]) -> dict[str, bytes]:
        """Latin words are encoded in one call and cut apart where a token begins with white space."""
        plain = [k for k in keys if k[:1] not in ("", " ") and k != "\n" and _LATIN.fullmatch(k)]
        if any(s in k for s in self.special for k in plain):
            plain = [k for k in plain if not any(s in k for s in self.special)]
        found: dict[str, bytes] = {}
        if plain:
            ids = np.array(self.fast.encode_ordinary("".join(map(word_text, plain))), "<u4")
            cuts = [*(4 * np.flatnonzero(self.begins_word[ids])).tolist(), 4 * len(ids)]
            if len(cuts) == len(plain) + 1:
                whole = ids.tobytes()
                found = {k: whole[a:b] for k, a, b in zip(plain, cuts, cuts[1:])}
        for k in keys:
            if k not in found:
                found[k] = self._by_library(word_text(k))
        return found

    def ids_of_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each of ``words``, which are not remembered."""
        found = self._encode(words)
        return [np.frombuffer(found[w], "<u4").tolist() for w in words]

    def __call__(self, text: str | None) -> bytes:
        return self.cache.joined(words_of(text or ""))


class PrefixCounts:
    """Exact token counts of every prefix of a text, by dynamic programming.

    The encoding of a prefix is the encoding of a shorter prefix followed by
    one token: the only token that ends there and that merging would leave
    apart from the token before it.  So one pass over a word's bytes gives the
    count at each of them.  Results are kept as steps: one signed byte for each
    character, the change in the token count that it brings.
    """

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        self.splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self.special = [t["content"] for t in described["added_tokens"]]
        symbols = _byte_of_symbol()
        as_bytes = {t: bytes(symbols[c] for c in t) for t in described["model"]["vocab"] if t not in self.special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.rank = {(as_bytes[a], as_bytes[b]): i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b, i) for (a, b), i in self.rank.items()}
        #: Every beginning of a token, and whether it is a token itself.
        self.begins = {t[:n]: False for t in as_bytes.values() for n in range(1, len(t))}
        self.begins.update((t, True) for t in as_bytes.values())
        self.pieces = regex.compile(PIECES)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.cache = _Words(lambda keys: {k: self._steps(word_text(k)) for k in keys})

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of ``token`` while it is merged, and until which merge."""
        edge = [(token, len(self.rank))]
        while token in self.parts:
            *halves, rank = self.parts[token]
            token = halves[side]
            edge.append((token, rank))
        return edge

    def _stay_apart(self, before: bytes, token: bytes) -> bool:
        """Whether merging leaves ``before`` and ``token`` side by side as they are.

        Merges come in the order of their rank, so each side's edge grows at
        known times; the two join if what meets at the border merges before
        either grows on.
        """
        left, right = self._edge(before, 1), self._edge(token, 0)
        i, j = len(left) - 1, len(right) - 1
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            rank = self.rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if i == j == 0:
                return True
            if a_until <= b_until and i:
                i -= 1
            else:
                j -= 1

    def _piece(self, piece: str) -> list[int]:
        """Token counts after each character of one piece."""
        text = piece.encode()
        size = len(text)
        last: list[bytes | None] = [b"", *[None] * size]
        counts = [0] * (size + 1)
        begins, apart = self.begins.get, self.apart
        for begin in range(size):
            before, count = last[begin], counts[begin] + 1
            for end in range(begin + 1, size + 1):
                token = text[begin:end]
                whole = begins(token)
                if whole is None:
                    break
                if whole and last[end] is None:
                    fits = not begin or apart.get((before, token))
                    if fits is None:
                        fits = apart[before, token] = self._stay_apart(before, token)
                    if fits:
                        last[end], counts[end] = token, count
        if len(apart) > CACHED_WORDS:
            apart.clear()
        if size == len(piece):
            return counts[1:]
        return [counts[i + 1] for i in range(size) if i + 1 == size or text[i + 1] & 0xC0 != 0x80]

    def _split(self, text: str) -> list[str]:
        if _LATIN.fullmatch(text):
            return self.pieces.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _plain(self, text: str) -> list[int]:
        """Token counts after each character of a word without special strings."""
        counts: list[int] = []
        blank = _LEADING.match(text).end()
        if blank > 1:  # a prefix that ends in white space keeps all of it in one piece
            counts = self._piece(text[:blank])
        at, before = 0, 0
        for piece in self._split(text):
            own = self._piece(piece)
            total = own[-1]
            if len(piece) == 3 and piece in ("'re", "'ve", "'ll"):
                own[1] = 2  # cut short, the letter stands alone
            counts += [before + n for n in own[max(0, len(counts) - at) :]]
            at, before = at + len(piece), before + total
        return counts

    def _steps(self, word: str) -> bytes:
        counts: list[int] = []
        before = 0
        parts = self.specials.split(word) if self.specials and any(s in word for s in self.special) else [word]
        for text, special in zip(parts[::2], [*parts[1::2], ""]):
            if special:  # its beginnings are ordinary text, the whole is one token
                whole = self._plain(text)[-1] if text else 0
                own = self._plain(text + special[:-1]) + [whole + 1]
            else:
                own = self._plain(text) if text else []
            counts += [before + n for n in own]
            before = counts[-1] if counts else 0
        return bytes([(n - m) & 255 for m, n in zip([0, *counts], counts)])

    def __call__(self, text: str | None) -> np.ndarray:
        """The steps of ``text``: their running sum is the count at every prefix."""
        return np.frombuffer(self.cache.joined(words_of(text or "")), np.int8)


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One encoder for all tasks of a worker process."""
    return WordIds(tokenizer_json)


@lru_cache(maxsize=1)
def prefix_counts(tokenizer_json: str) -> PrefixCounts:
    return PrefixCounts(tokenizer_json)


def longest_prefix(steps: np.ndarray, limit: int) -> int:
    """Characters of the longest prefix with at most ``limit`` tokens."""
    within = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= limit)
    return int(within[-1]) + 1 if len(within) else 0


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int, keep_steps: bool = False) -> DataFrame:
    """Count the tokens of every document and cut it to a token budget.

    Returns, for each row of ``docs`` (repeated rows each for themselves):
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``n_chars_within`` (characters of the longest prefix
    within the limit).  ``keep_steps`` adds ``prefix_steps``, one signed byte
    for each character, whose running sum is the exact token count of every
    prefix.  A null text counts as empty: no bytes, no tokens.
    """
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, n_chars_within bigint"
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        count = prefix_counts(shared.value)

        def work(rows):
            texts = [t or "" for t in rows["text"]]
            steps = [count(t) for t in texts]
            totals = [int(s.sum(dtype=np.int64)) for s in steps]
            return {
                "doc_id": rows["doc_id"],
                "n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": totals,
                "over_limit": [n > limit for n in totals],
                "n_chars_within": [
                    len(t) if n <= limit else longest_prefix(s, limit) for t, s, n in zip(texts, steps, totals)
                ],
                "prefix_steps": [s.tobytes() for s in steps] if keep_steps else None,
            }

        return work

    return map_batches(docs, ["doc_id", "text"], schema + ", prefix_steps binary" * keep_steps, start)
