"""Text counts against a plain version, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re

from hexpulse.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs, covered = {}, set()
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in runs.values():
        if len(places) > 1:
            covered.update(p + j for p in places for j in range(8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(documents):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "x " * 7, "x " * 8, "x " * 9, "x\n" * 40, "é\x0b# ñ\r\n# ñ\r\n", "a\x00b \x85 c"]
    good = [" ".join(rng.choice("ab cd ef gh ij kl mn op".split()) + rng.choice("xyz") for _ in range(rng.randrange(30, 99))) for _ in range(200)]
    bad = [" ".join(w + "$$$" for w in g.split()) for g in good[:30]]
    rows = list(enumerate(texts + good + bad + [good[0] + " " + good[0]]))
    found = {r.doc_id: r for r in quality_rules.judge_documents(documents(rows)).collect()}
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
    first = len(texts)
    assert all(found[i].good_probability > 0.5 for i in range(first, first + 200))
    assert all(found[i].good_probability < 0.5 for i in range(first + 200, first + 230))
    assert quality_rules.judge_documents(documents(rows).limit(0)).collect() == []
