"""Runs of repeated words against a version that tries every period at every place."""

from __future__ import annotations

import random

from hexpulse.llm import repetitions


def plain_runs(words, rounds=4, least=6):
    found = []
    for period in range(1, len(words) // rounds + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, run = end - at + period, words[at:end + period]
            if end > at and length >= max(least, rounds * period) and not any(run[d:] == run[:-d] for d in range(1, period)):
                found.append((at, length, period))
            at = max(at + 1, end)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Blocks repeated a few times, at times with few distinct words, between loose words."""
    words = []
    for _ in range(rng.randint(0, 5)):
        distinct = rng.choice([2, 3, 50])
        block = [str(rng.randrange(distinct)) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 20, 33, 40]))]
        words += (block * rng.randint(1, 7))[:rng.randint(1, 200)]
        words += [str(rng.randrange(distinct)) for _ in range(rng.randint(0, 6))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    texts = [made_up_words(rng) for _ in range(400)]
    want = [plain_runs(t) for t in texts]
    assert sum(map(len, want)) > 400 and max(r[2] for runs in want for r in runs) > 32
    assert repetitions.find_runs(texts) == want
    assert [repetitions.find_runs([t])[0] for t in texts[:50]] == want[:50]


def test_long_periods_and_long_texts():
    rng = random.Random(2)
    block = [str(rng.randrange(10**6)) for _ in range(5000)]
    assert repetitions.find_runs([["a"] + block * 4 + ["b"], ["x"] * 100_000]) == [[(1, 20_000, 5000)], [(0, 100_000, 1)]]
    assert repetitions.find_runs([block * 3 + block[:-1]]) == [[]]


def test_odd_rows_and_collapsed_texts(documents):
    rows = [(1, "go on " * 4 + "then\tstop"), (1, "go on " * 4 + "then\tstop"), (None, "é é é é é é"), (2, None), (3, ""), (4, " \n"), (5, "a b\x85c a b\x85c")]
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                    for r in repetitions.collapse_repetitions(documents(rows)).collect()))
    assert found == [(0, 6, [(0, 6, 1)], "é"), (1, 10, [(0, 8, 2)], "go on then stop"), (1, 10, [(0, 8, 2)], "go on then stop"),
                     (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 4, [], "a b\x85c a b\x85c")]
    assert repetitions.collapse_repetitions(documents([(1, "a")]).where("false")).collect() == []
