"""Removal of long repeats against a version that looks up every string."""

from __future__ import annotations

import random

import pytest

from hexpulse.llm import long_repeats


def plain_removal(rows, length):
    """{(doc_id, text): (removed stretches, kept bytes)}"""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if (string := data[i:i + length]) in seen:
                gone[i:i + length] = [True] * length
            seen.add(string)
        edges = [i for i in range(len(data) + 1) if (i > 0 and gone[i - 1]) != (i < len(data) and gone[i])]
        found[doc_id, text] = (list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g))
    return found


def made_up_texts(rng, passages):
    """Texts of loose words and passages, some cut short, changed in one letter or repeated on the spot."""
    for doc_id in range(160):
        parts = []
        for _ in range(rng.randint(0, 6)):
            passage = rng.choice(passages)
            parts.append(rng.choice([passage, passage[rng.randrange(60):], passage.replace("ü", "u", 1), passage[:50] * 5, "x" * rng.randrange(300),
                                     " ".join(str(rng.random()) for _ in range(rng.randrange(20)))]))
        yield doc_id, rng.choice(["", " "]).join(parts)


@pytest.mark.parametrize("largest", [long_repeats.LARGEST_GROUP, 3])
def test_removal_equals_brute_force(documents, monkeypatch, largest):
    monkeypatch.setattr(long_repeats, "LARGEST_GROUP", largest)
    monkeypatch.setattr(long_repeats, "BYTES_AT_ONCE", 1000)
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdefgh ü") for _ in range(rng.randint(90, 400))) for _ in range(12)]
    rows = [*made_up_texts(rng, passages), (900, None), (901, ""), (902, passages[0]), (903, passages[0] * 30)]
    want = plain_removal(rows, 100)
    assert sum(bool(spans) for spans, _ in want.values()) > 60
    found = long_repeats.remove_long_repeats(documents(rows)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: ([tuple(s) for s in r.removed], bytes(r.kept)) for r in found}
    assert {d: by_id[d] for d, _ in rows} == {d: v for (d, _), v in want.items()}


def test_odd_rows(documents):
    text = "made up words, " * 20
    rows = [(None, text), (1, text), (1, text), (2, text[:99]), (2**60 + 1, text[:100])]
    found = long_repeats.remove_long_repeats(documents(rows))
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in found.collect()) == [
        (0, 300, 15), (1, 300, 0), (1, 300, 0), (2, 99, 99), (2**60 + 1, 100, 0)]
    assert long_repeats.remove_long_repeats(documents(rows).where("false")).collect() == []
