"""Counts after edits must equal those of encoding the whole new text."""

from __future__ import annotations

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from hexpulse.llm import token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXT = st.text(st.sampled_from("ab'sé1 \n\t\x1c\xa0.,今。"), max_size=60)


@settings(max_examples=150, deadline=None)
@given(TEXT, st.integers(0, 80), st.lists(st.tuples(st.integers(-5, 5000), st.integers(-2, 900), TEXT), max_size=5))
def test_edits_keep_counts_exact(part, times, edits):
    encoding, text = token_counts.rank_encoding(RANKS), part * times
    tree = token_counts.CountTree.of(text, encoding)
    for at, removed, inserted in edits:
        text, _ = tree.edit(text, at, removed, inserted, encoding)
        assert tree.tokens == len(encoding.encode_ordinary(text))
        assert tree.sums[1, 0] == len(text)


def test_many_edits_stay_cheap():
    encoding = token_counts.rank_encoding(RANKS)
    for part, place in ((" thirty characters of new text", len), (" thirty characters of new text", lambda text: 900), ("今天天气很好，我们去公园。", len)):
        text = part * 40
        tree = token_counts.CountTree.of(text, encoding)
        encoded = []
        for _ in range(1000):
            text, n = tree.edit(text, place(text), 0, part, encoding)
            encoded.append(n)
        assert tree.tokens == len(encoding.encode_ordinary(text))
        assert max(encoded) < 4 * token_counts.LEAF


def test_edited_documents(spark):
    rng = random.Random(1)
    long = " ".join(rng.choice(["some", "words", "here"]) for _ in range(20_000))
    rows = [(1, long, [(500, 4, "new"), (90_000, 0, " end")]), (2, None, [(0, 0, "text")]), (3, "abc", None), (4, "", []),
            (None, "abc def", [(None, None, None)]), (3, "abc", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    found = token_counts.apply_edits(token_counts.index_documents(df, RANKS), RANKS).collect()
    encoding = token_counts.rank_encoding(RANKS)
    assert len(found) == len(rows) and all(r.n_tokens == len(encoding.encode_ordinary(r.text)) for r in found)
    assert max(r.encoded_chars for r in found) < 4000
    assert {r.text for r in found if r.doc_id == 2} == {"text"}
    assert token_counts.index_documents(df.limit(0), RANKS).collect() == []
