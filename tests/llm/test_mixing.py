"""Capped water-filling against a plain loop, and how near the sampled words come to the targets."""

from __future__ import annotations

import random

import pytest

from hexpulse.llm import mixing


def plain_targets(sizes, weights, total, epochs):
    target, open_ = {}, set(sizes)
    while open_:
        left = total - sum(target.values())
        weight = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / weight > epochs * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / weight for s in open_}
        target |= {s: epochs * sizes[s] for s in over}
        open_ -= over
    return target


def test_targets_and_taken_words(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "b"), (5001, "", "nothing"), (None, "one two", "c"), (7, rows[7][1], rows[7][2])]
    docs = documents(rows)
    mix = mixing.mix_sizes(docs, [3, 1, 2], 1.5, 2)
    found = mix.collect()
    assert sorted(map(str, found)) == sorted(map(str, mix.collect()))
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted(s for s in sizes if s is not None) + [None]
    weights = {s: [3, 1, 2][i % 3] for i, s in enumerate(names)}
    expected = plain_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    by_source = {}
    for r in found:
        by_source.setdefault(r.source_size, [r.target, 0])[1] += r.size * r.repeats
        assert 0 <= r.repeats <= 2
    assert len(found) == len(rows)
    for source, size in sizes.items():
        target, taken = by_source[size]
        assert target == pytest.approx(expected[source])
        assert abs(taken - target) <= 60
    assert mixing.mix_sizes(docs.limit(0), [3, 1, 2], 1.5, 2).collect() == []


def test_documents_repeat_as_planned(documents):
    docs = documents([(1, "a b c", "x"), (2, "d e f", "y"), (3, None, "z")])
    mixed = mixing.mixed_documents(docs, [1], 2, 2)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [1, 1, 2, 2]


def test_rest_smaller_than_any_document(spark):
    sizes = spark.range(20_000).selectExpr("id as doc_id", "'s' as source", "10L as size")
    plan = mixing.plan_mix(sizes, [1], 1.00001, 2)  # one pass over all documents and 2 words more
    assert {r.repeats for r in mixing.with_repeats(sizes, plan).collect()} == {1}
