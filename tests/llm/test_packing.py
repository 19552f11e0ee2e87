"""Packed pieces must give back each document's tokens."""

from __future__ import annotations

import os
import struct

from tokenizers import Tokenizer

from hexpulse.llm import packing

TEXTS = [None, "", "Hello,  WORLD's 10 cats! a0 0 ***", "word " * 9000, "Éa ΑΣ. x́ <|endoftext|> <|ENDOFTEXT|> a<|b", "same", "same"]


def test_round_trip(documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(list(enumerate(TEXTS)) + [(None, "no id")])
    pieces = packing.pack_documents(docs, path, end_id=2, longest=4096)
    rows = pieces.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for r in own for i in struct.unpack(f"<{r.length}I", r.tokens)] == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 4096 and r.offset == 0 and r.doc_tokens == len(ids) for r in own)
    assert packing.pack_documents(docs.limit(0), path, 2).collect() == []
    saved = packing.write_buckets(pieces, str(tmp_path / "buckets"))
    assert "length=4096" in os.listdir(saved)


def test_lengths_are_binary_digits():
    assert packing.piece_lengths(4096 * 2 + 13) == [4096, 4096, 8, 4, 1]
