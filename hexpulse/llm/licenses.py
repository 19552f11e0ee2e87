"""Recognise licences by the sentences that state them.

Texts are normalised and searched for known licence sentences, which start and
end with a sentence or a line, may be wrapped over any number of lines and may
leave room for a name.  The identifiers found, in order, are then matched with
rules: a licence is recognised where the sentences of one of its rules follow
each other, with nothing but unknown sentences between.  Everything runs on
built-in Spark functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How licences are named in notices such as "Licensed under the MIT License".
NAMES = {
    "the mit license": "MIT",
    "the isc license": "ISC",
    "the apache license version 2 0": "Apache-2.0",
    "the apache license 2 0": "Apache-2.0",
    "the apache 2 0 license": "Apache-2.0",
    "the bsd license": "LicenseRef-BSD",
    "a bsd style license": "LicenseRef-BSD",
    "the boost software license version 1 0": "BSL-1.0",
    "the mozilla public license version 2 0": "MPL-2.0",
    "the mozilla public license 2 0": "MPL-2.0",
}
for _n in (2, 3):
    NAMES |= {f"the bsd {_n} clause license": f"BSD-{_n}-Clause", f"the {_n} clause bsd license": f"BSD-{_n}-Clause"}
for _name, _short, _versions in (("general", "GPL", ("2", "3")), ("lesser general", "LGPL", ("2.1", "3")), ("affero general", "AGPL", ("3",))):
    for _v in _versions:
        _id, _spoken = f"{_short}-{_v if '.' in _v else _v + '.0'}", _v.replace(".", " ")
        for _form in (f"the gnu {_name} public license version {_spoken}", f"the gnu {_name} public license v{_spoken}",
                      f"the gnu {_short.lower()} version {_spoken} license", f"the {_short.lower()}v{_spoken} license"):
            NAMES |= {_form: f"{_id}-only", f"{_form} or later": f"{_id}-or-later"}
for _code, _name in (("by", "attribution"), ("by sa", "attribution sharealike"), ("by nd", "attribution noderivatives"), ("by nc", "attribution noncommercial"),
                     ("by nc sa", "attribution noncommercial sharealike"), ("by nc nd", "attribution noncommercial noderivatives")):
    for _v, _area in (("3 0", "unported"), ("4 0", "international")):
        NAMES |= dict.fromkeys([f"cc {_code} {_v}", f"a creative commons {_name} {_v} {_area} license", f"the creative commons {_name} {_v} {_area} license"],
                               f"CC-{_code.upper().replace(' ', '-')}-{_v.replace(' ', '.')}")

OPENINGS = ["licensed under", "this work is licensed under", "this software is licensed under", "this project is licensed under",
            "this file is licensed under", "this code is licensed under", "released under", "distributed under"]

#: Identifiers of known sentences, which are normalised: small letters and digits, single spaces.
#: A star stands for any words of the sentence, such as the name of a company.
SENTENCES = {
    **{f"{o} {n}": f"{i}-notice" for n, i in NAMES.items() for o in OPENINGS},
    **{"spdx license identifier " + re.sub("[^a-z0-9]+", " ", i.lower()): f"{i}-notice" for i in NAMES.values() if "Ref" not in i},
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "licensed under the apache license version 2 0 the license": "Apache-2.0-notice",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-copy",
    "this program is free software": "gnu-free",
    "this library is free software": "gnu-free",
    "this file is free software": "gnu-free",
    **{f"you can redistribute it and or modify it under the terms of the gnu {name} public license as published by the free software foundation {rest}": f"{i}{kind}"
       for name, v, i in (("general", "2", "GPL-2.0"), ("general", "3", "GPL-3.0"), ("lesser general", "2 1", "LGPL-2.1"),
                          ("lesser general", "3", "LGPL-3.0"), ("affero general", "3", "AGPL-3.0"))
       for rest, kind in ((f"either version {v} of the license or at your option any later version", "-or-later"), (f"version {v} of the license", "-only"))},
    "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation": "GPL-2.0-only",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "MPL-2.0-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "ISC-notice",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "ISC-notice",
    "this is free and unencumbered software released into the public domain": "Unlicense-notice",
    "use of this source code is governed by a bsd style license that can be found in the license file": "LicenseRef-BSD-notice",
    "all rights reserved": "LicenseRef-All-Rights-Reserved-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "* endorse or promote products derived from this software *": "bsd-name",
    **{f"all advertising materials mentioning features or use of this software must display the following {word}": "bsd-advertising" for word in ("acknowledgement", "acknowledgment")},
    **{f"the end user documentation included with the redistribution if any must include the following {word}": "apache-documentation" for word in ("acknowledgement", "acknowledgment")},
    "* shall not be used in advertising or otherwise to promote the sale use or other dealings in this software *": "x11-name",
}

#: Licences by the sentences that must follow each other.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-name"]),
    ("Apache-1.1", ["bsd-grant", "bsd-source", "bsd-binary", "apache-documentation", "bsd-name"]),
    ("LicenseRef-BSD", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["Apache-2.0-notice", "apache-use", "apache-copy"]),
    ("X11", ["mit-grant", "mit-condition", "x11-name"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    *[(i, ["gnu-free", i]) for i in sorted({i for i in SENTENCES.values() if re.search("GPL.*(only|later)$", i)})],
    *[(i.removesuffix("-notice"), [i]) for i in sorted({i for i in SENTENCES.values() if i.endswith("-notice")})],
]

#: Where a sentence ends: a mark before white space, or a blank line.  List numbers before a sentence are left out.
SENTENCE_END = r"[.!?:;]\s+(?:\(?\d+[.)]\s+)?|\n\s*\n"
#: Stands for a sentence's end in normalised texts.
END = "\x01"
#: How many words a star may stand for.
MAX_NAME = 60


def _pattern(sentence: str) -> str:
    """A known sentence as a pattern for normalised texts."""
    # Some sentences hold a mark themselves, as in "v. 2.0", but a star stays within one sentence.
    fixed = sentence.strip("* ").replace(" ", rf"[ \n{END}]+")
    word = rf"[^ \n{END}]+"
    before = rf"(?:{word}[ \n]+){{0,{MAX_NAME}}}?" if sentence.startswith("*") else ""
    after = rf"(?:[ \n]+{word}){{0,{MAX_NAME}}}?" if sentence.endswith("*") else ""
    return before + fixed + after


def _found_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences in a text, in order; each fills whole lines or goes from one sentence's end to the next."""
    marked = F.regexp_replace(F.lower(text), SENTENCE_END, END)
    normal = F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}\n{END}]+", " ")
    ordered = sorted(sentences, key=lambda s: ("*" in s, -len(s)))
    any_known = "|".join(map(_pattern, ordered))
    found = F.regexp_extract_all(normal, F.lit(rf"(?:^|[\n{END}]) ?(?:\d+ )?({any_known})(?= ?(?:[\n{END}]|\z))"), F.lit(1))
    known = F.create_map(*[F.lit(x) for s in ordered if "*" not in s for x in (s, sentences[s])])

    def identifier(sentence: Column) -> Column:
        named = [F.when(F.contains(sentence, F.lit(s.strip("* "))), sentences[s]) for s in ordered if "*" in s]
        return F.coalesce(F.try_element_at(known, sentence), *named)

    return F.transform(found, lambda s: identifier(F.regexp_replace(s, rf"[ \n{END}]+", " ")))


def telling_words(sentences: list[str]) -> list[str]:
    """A few words of which every sentence contains one, so that other texts need no closer look."""
    open_, chosen = set(sentences), []
    words = sorted({w for s in sentences for w in s.split()}, key=lambda w: (-len(w), w))
    while open_:
        best = max(words, key=lambda w: sum(w in s for s in open_) if len(w) > 4 else 0)
        if not any(best in s for s in open_):
            return [*chosen, *open_]
        chosen.append(best)
        open_ = {s for s in open_ if best not in s}
    return chosen


def find_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """(doc_id, license, sentences) for each licence that a row of docs states.

    sentences lists the identifiers that matched.  Longer rules go first and use
    up their sentences, so a licence is not also reported as its shorter cousin.
    A licence stated twice is returned once for each row.  Null and empty texts
    state none, and only doc_id and text are looked at.
    """
    text = F.lower("text")
    told = reduce(Column.__or__, [F.contains(text, F.lit(w)) for w in telling_words(list(sentences))])
    found = _found_sentences(F.col("text"), sentences)
    marked = docs.where(told).select("doc_id", F.concat(F.lit("|"), F.array_join(found, "|"), F.lit("|")).alias("left")).where(
        F.col("left") != "||").withColumn("matches", F.array().cast("array<struct<license:string,sentences:array<string>>>"))
    for name, needed in sorted((r for r in rules if len(r[1]) > 1), key=lambda r: -len(r[1])):
        run = F.lit("|" + "|".join(needed) + "|")
        match = F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, needed)).alias("sentences"))
        marked = marked.select("doc_id", F.replace("left", run, F.lit("|")).alias("left"), F.when(
            F.contains("left", run), F.concat("matches", F.array(match))).otherwise(F.col("matches")).alias("matches"))
    alone = F.create_map(*[F.lit(x) for name, needed in rules if len(needed) == 1 for x in (needed[0], name)])
    rest = F.filter(F.transform(F.split("left", r"\|"), lambda i: F.struct(
        F.try_element_at(alone, i).alias("license"), F.array(i).alias("sentences"))), lambda m: m["license"].isNotNull())
    stated = marked.select("doc_id", F.concat("matches", rest).alias("matches"))
    first = F.filter("matches", lambda m, i: F.array_position(F.col("matches.license"), m["license"]) == i + 1)
    return stated.select("doc_id", F.inline(first))
