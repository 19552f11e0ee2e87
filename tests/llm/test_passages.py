"""Repeated passages: the earliest stays, later ones go, offsets fit the original text."""

from __future__ import annotations

import random
import re

from hexpulse.llm import passages

rng = random.Random(6)


def prose(words):
    made_up = ["".join(rng.choice("aeioumnrst") for _ in range(6)) for _ in range(words)]
    return " ".join(made_up).capitalize() + "."


SHARED = " ".join(prose(18) for _ in range(3))


def test_shared_passages_are_cut_from_later_documents(documents):
    own = {i: (prose(30) + "\n" + prose(9).rstrip("."), prose(40).lower()) for i in range(1, 6)}
    texts = {i: a + " " + SHARED + " " + b for i, (a, b) in own.items()}
    texts[4] = own[4][0] + " " + SHARED.upper().replace(" ", "  ") + " " + own[4][1]  # other case and spacing
    texts |= {6: prose(60), 7: None, 8: "", 9: "Released under the MIT License.", 10: "Released under the MIT License."}
    docs = documents([*texts.items(), (None, SHARED), (2, texts[2])])
    found = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} >= {2, 3, 5} and {r.doc_id for r in found} <= {2, 3, 4, 5}
    for r in found:
        assert r.first_doc_id == 1
        assert texts[r.doc_id][r.start:r.end].lower().split() == SHARED.lower().split() or r.doc_id == 4
    cleaned = passages.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    after = {r.doc_id: r.text for r in cleaned.collect()}
    assert SHARED in after[1] and all(SHARED not in after[i] for i in (2, 3, 5))
    assert all(after[i] == texts[i] for i in (1, 6, 7, 8, 9, 10))
    assert own[3][0] in after[3] and own[3][1] in after[3]
    assert passages.repeated_passages(docs.limit(0)).collect() == []


def test_texts_that_share_a_doc_id_are_cut_by_their_own_offsets(documents):
    own = [prose(35), prose(50), prose(70)]
    docs = documents([(1, SHARED), (2, own[0] + " " + SHARED), (2, own[1]), (2, own[2] + " " + SHARED)])
    after = sorted(r.text.strip() for r in passages.remove_repeats(docs).collect())
    assert after == sorted([SHARED, *own])


def cleaned_texts(documents, texts):
    return {r.doc_id: r.text for r in passages.remove_repeats(documents([*texts.items()])).collect()}


def test_passages_full_of_capitalised_words_are_cut(documents):
    shared = ("Der Bauer brachte Milch, Butter und Käse zum Markt in Bremen, wo seine Schwester Anna Brot und Kuchen "
              "verkaufte, während Onkel Karl Fische aus der Weser und Krebse vom Strand in Körben zum Stand von Frau "
              "Meyer trug und Herr Schulz Äpfel, Birnen und Pflaumen aus Gärten in Stade auf Tische legte.")
    after = cleaned_texts(documents, {1: prose(30) + " " + shared, 2: prose(25) + "\n" + shared + "\n" + prose(25)})
    assert shared in after[1] and not set(shared.split()) & set(after[2].split())


def test_unique_short_lines_between_repeats_stay(documents):
    first, second = prose(24), prose(26)
    table = "\n".join(f"{prose(1)} {i}" for i in range(12))
    after = cleaned_texts(documents, {1: first + "\n" + second, 2: first + "\n" + table + "\n" + second})
    assert after[2].strip() == table


def test_repeated_short_lines_are_cut(documents):
    menu = "\n".join(prose(1 + i % 3) for i in range(30))
    lines = menu.split("\n")
    rng.shuffle(lines)
    texts = {1: prose(30) + "\n" + menu, 2: "Two words\n" + menu + "\nOne more", 3: "\n".join(lines)}
    after = cleaned_texts(documents, texts)
    assert after[1] == texts[1] and after[2].split() == "Two words One more".split()
    assert after[3] == texts[3]  # the same lines in another order are another text


def test_a_text_that_repeats_itself_keeps_one_passage(documents):
    after = cleaned_texts(documents, {1: "Ha ha.\n" * 100})
    assert after[1].split() == ["Ha", "ha."] * 10


def covered(text, found):
    return {i for r in found for i in range(r.start, r.end) if not text[i].isspace()}


def brute_force(texts, size, unit):
    """Positions of characters in runs of size words (or characters) that an earlier text has, by comparing all runs."""
    seen, repeated = set(), {}
    for doc, text in sorted(texts.items()):
        words = [m.span() for m in re.finditer(unit, text)]
        runs = {i: tuple(text[a:b].lower() for a, b in words[i:i + size]) for i in range(len(words) - size + 1)}
        repeated[doc] = {c for i, run in runs.items() if run in seen for a, b in words[i:i + size] for c in range(a, b)}
        seen |= set(runs.values())
    return repeated


def test_texts_without_marks_or_spaces_match_brute_force(documents):
    characters = [chr(c) for c in range(0x4e00, 0x4f00)]
    scripts = {  # made-up words
        "plain": (lambda n: " ".join("".join(rng.choice("aeioumnrst") for _ in range(5)) for _ in range(n)), " ", r"\S+", 20),
        "chinese": (lambda n: "".join(rng.choice(characters) for _ in range(n)), "", r"\S", 40),
        "chinese sentences": (lambda n: "".join(rng.choice(characters) + "。" * (i % 15 == 14) for i in range(n)), "。", r"\S", 40),
        "thai": (lambda n: "".join(chr(rng.randrange(0xe01, 0xe2f)) for _ in range(n)), "", r"\S", 40),
    }
    for name, (made_up, between, unit, size) in scripts.items():
        shared = [made_up(4 * size) for _ in range(6)]
        texts = {i: between.join([made_up(50 + i), shared[i % 6], made_up(70), shared[(i * i + 1) % 6], made_up(40)]) for i in range(30)}
        expected = brute_force(texts, size, unit)
        found = {}
        for r in passages.repeated_passages(documents([*texts.items()])).collect():
            found.setdefault(r.doc_id, []).append(r)
        hits = {i: covered(texts[i], found.get(i, [])) for i in texts}
        assert all(hits[i] <= expected[i] for i in texts), name
        assert sum(map(len, hits.values())) > 0.7 * sum(map(len, expected.values())), name


def test_columns_may_have_any_name(documents):
    shared = SHARED + " " + prose(30)
    docs = documents([(1, shared), (2, shared)]).selectExpr("*", "1 as cuts", "2 as text_hash", "3 as row", "4 as `a.b`")
    after = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert after[1].text == shared and not after[2].text.strip()
    assert (after[2].cuts, after[2].text_hash, after[2].row, after[2]["a.b"]) == (1, 2, 3, 4)
