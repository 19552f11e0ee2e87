"""Fingerprints and near-duplicate groups against a brute-force version."""

from __future__ import annotations

import random

import xxhash

from hexpulse.llm import simhash


def plain_fingerprint(text, shingle):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    lowest = dict.fromkeys(prints)
    for start in sorted(prints):
        if lowest[start] is None:
            open_ = [start]
            while open_:
                at = open_.pop()
                lowest[at] = start
                open_ += [x for x in prints if lowest[x] is None and bin(prints[x] ^ prints[at]).count("1") <= max_bits]
    return lowest


def test_groups_equal_brute_force(documents, monkeypatch):
    rng = random.Random(3)
    words = [f"Word{i}é" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "two words", "three short words here", "x " * 3000]
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 300))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(6)):  # near copies
            text = list(text)
            text[rng.randrange(len(text))] = "changed"
            texts.append("\t".join(text))
    docs = documents(list(enumerate(texts, 10)))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts, 10)}
    assert {i: r.fingerprint % 2 ** 64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, 4)


def test_large_cells_are_searched_in_blocks(spark, monkeypatch):
    rng = random.Random(5)
    centre = rng.getrandbits(64)  # made-up fingerprints, most of them around one point
    prints = {centre ^ sum(1 << b for b in rng.sample(range(0, 64, 5), rng.randrange(6))) for _ in range(500)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    monkeypatch.setattr(simhash, "CELL_BLOCK", 40)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    df = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    links = simhash.close_fingerprints(df, 4).collect()
    assert all(bin(signed[a] ^ signed[b]).count("1") <= 4 for a, b in links)
    groups = simhash.connected_components(spark.createDataFrame(links, "left long, right long"))
    component = {r.node: r.component for r in groups.collect()}
    expected = plain_groups(signed, 4)
    together = {}
    for s in signed:
        together.setdefault(expected[s], set()).add(component.get(s, s))
    assert all(len(c) == 1 for c in together.values())
    assert len({next(iter(c)) for c in together.values()}) == len(together)


def test_one_document_of_each_group_stays(documents):
    docs = documents([(1, "a b c d e f"), (2, "a b c d e f"), (3, "something else"), (3, "something else"), (None, "a b c d e f")])
    kept = simhash.keep_one_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    assert simhash.near_duplicates(docs.limit(0), 4, 4).collect() == []


def test_different_texts_with_one_doc_id_stay(documents):
    docs = documents([(1, "a b c d e f"), (1, "quite another text than that"), (2, "a b c d e f"), (2, "something else again")])
    kept = simhash.keep_one_of_each_group(docs, 4, 4).collect()
    assert sorted((r.doc_id, r.text[:5]) for r in kept) == [(1, "a b c"), (1, "quite"), (2, "somet")]
