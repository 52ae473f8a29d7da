"""Token ids and prefix counts against the tokenizer library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mealmetrics.llm.queries import tokenizer_json
from mealmetrics.llm.tokens import PrefixCounts, WordIds, longest_prefix, token_counts
from tests.llm.documents import odd_rows, table

PIECES = [
    " ", "  ", "\n", "\t", "\xa0", "'", "'re", "'ll", "'s", "s", "re", "the", "Hello", "12", "3", "!", "--", "-" * 40,
    "é", "ß", "日本", "<|endoftext|>", "<|", "😀", "\x1c", "a", "B", "'v", "ve", "\r\n",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_and_counts_of_every_prefix(library):
    ids, counts = WordIds(tokenizer_json()), PrefixCounts(tokenizer_json())
    rnd = random.Random(3)
    for _ in range(700):
        text = "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 9)))
        assert np.frombuffer(ids(text), "<u4").tolist() == library(text)
        assert np.cumsum(counts(text), dtype=int).tolist() == [len(library(text[: n + 1])) for n in range(len(text))]


def test_counts_and_budget_of_odd_documents(spark, library):
    rows = odd_rows()
    got = token_counts(table(spark, rows), tokenizer_json(), limit=50, keep_steps=True).collect()
    expected = sorted((len((t or "").encode()), len(library(t or ""))) for _, t in rows)
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == expected
    texts = dict(r for r in rows if r[0] is not None)
    for r in got:
        steps = np.frombuffer(r.prefix_steps, np.int8)
        assert r.over_limit == (r.n_tokens > 50) and r.n_tokens == steps.sum(dtype=int)
        if r.over_limit and r.doc_id is not None:
            assert r.n_chars_within == longest_prefix(steps, 50)
            assert len(library(texts[r.doc_id][: r.n_chars_within])) <= 50


def test_no_documents(spark):
    assert token_counts(table(spark, []), tokenizer_json(), limit=5).collect() == []
