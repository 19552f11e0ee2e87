"""Licence recognition on made-up documents."""

from __future__ import annotations

from hexpulse.llm import licenses

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAME = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_rules_match_sentence_sequences(documents):
    texts = {
        1: "Prose without a mark\nReleased under the MIT License.", 2: BSD, 3: BSD + NAME,
        4: "RELEASED UNDER THE MIT LICENSE. Licensed under the Apache License, Version 2.0.",
        5: "We talk about the license of a driver.", 6: None, 7: "",
        8: "This work is licensed under the GNU General Public License, version 3. " * 2,
    }
    docs = documents([*texts.items(), (1, texts[1])])
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert found == [(1, "MIT"), (1, "MIT"), (2, "BSD-2-Clause"), (3, "BSD-3-Clause"), (4, "Apache-2.0"), (4, "MIT"), (8, "GPL-3.0-only")]
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_every_sentence_has_a_telling_word():
    words = licenses.telling_words(list(licenses.SENTENCES))
    assert len(words) < 6 and all(any(w in s for w in words) for s in licenses.SENTENCES)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def test_wrapped_sentences_after_other_lines(documents):
    texts = {
        1: "Copyright (c) 2020 X\n" + MIT,
        2: "/*\n * Copyright (c) 2020 X\n *\n * " + MIT.replace("\n", "\n * ") + "\n */",
        3: "# " + ("Copyright 2020 X\n" + BSD + NAME).replace("\n", "\n# "),
    }
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(documents([*texts.items()])).collect())
    assert found == [(1, "MIT"), (2, "MIT"), (3, "BSD-3-Clause")]


def test_other_common_licenses(documents):
    gnu = ("This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
           "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    texts = {
        "GPL-2.0-or-later": gnu.format("program", "General", "2"), "LGPL-2.1-or-later": gnu.format("library", "Lesser General", "2.1"),
        "AGPL-3.0-or-later": gnu.format("program", "Affero General", "3"), "GPL-2.0-only": "// SPDX-License-Identifier: GPL-2.0-only\nint x;",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not",
        "CC-BY-SA-4.0": "Text.\nLicensed under CC BY-SA 4.0.", "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
        "LicenseRef-All-Rights-Reserved": "Copyright 2020 X. All rights reserved.",
    }
    found = licenses.find_licenses(documents([*enumerate(texts.values())])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == [*enumerate(texts)]


def test_licenses_that_name_a_company(documents):
    advertising = "3. All advertising materials mentioning features or use of this software\n   must display the following acknowledgement:\n   This product includes software developed by Example.\n"
    documentation = "3. The end-user documentation included with the redistribution, if any, must\n   include the following acknowledgment: \"This product includes software.\"\n"
    holder = "the copyright holder"
    texts = {  # made-up names in the usual variants of each text
        "1 BSD-3-Clause": BSD + NAME.replace(holder, "Example Inc."),
        "2 BSD-3-Clause": BSD + NAME.replace(holder, "the University of Example, Department\n   of Examples,"),
        "3 BSD-3-Clause": BSD + "3. The name of the author may not be used to endorse or promote products\n   derived from this software without specific prior written permission.",
        "4 BSD-3-Clause": "// " + (BSD + NAME.replace(holder, "Example LLC")).replace("\n", "\n// "),
        "5 BSD-4-Clause": BSD + advertising + NAME.replace("3.", "4."),
        "6 LicenseRef-BSD": BSD + advertising,
        "7 Apache-1.1": BSD + documentation + "4. The names \"Example\" must not be used to endorse or promote products derived from this software without prior written permission.",
        "8 X11": MIT + "\n\nExcept as contained in this notice, the name of Example Inc. shall not be used in\nadvertising or otherwise to promote the sale, use or other dealings in this\nSoftware without prior written authorization from Example Inc.",
        "9 BSD-2-Clause": BSD + "\nTHIS SOFTWARE IS PROVIDED AS IS.",
    }
    found = licenses.find_licenses(documents([*enumerate(texts.values())])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == [(i, name[2:]) for i, name in enumerate(texts)]
