"""Vector search, web pages and licence notices.  All inputs are made up for the tests."""

import random

import numpy as np
import pytest

from forgeline.llm.html_text import _packed, _unpacked, extract_main_text, host_texts, page_blocks, pages_sharing
from forgeline.llm.license_scan import NOTICES, scan_licenses
from forgeline.llm.vector_search import integer_vectors, top_k_search


def best(vectors, queries, k):
    out = set()
    for q in queries:
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("block", [8192, 40])
def test_search_equals_brute_force(spark, block):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(0, 0.3, 8) for i in range(150)}
    vectors |= {i: vectors[3] for i in range(200, 260)}        # many equal scores
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(300, None), (350, [None] * 8), (400, [float("nan")] * 8), (450, [float("inf")] * 8)]
    frame = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_k_search(frame.where("vec_id % 50 = 0"), frame, k=5, block=block)
    whole = {i: np.floor(256 * v) for i, v in vectors.items()}
    assert {tuple(r) for r in found.collect()} == best(whole, [i for i in whole if i % 50 == 0], 5)


def test_search_of_few_and_large_vectors(spark):
    frame = spark.createDataFrame([(0, [2.0**40, 1.0]), (1, [2.0**21, 3.0]), (2, [-1.0, 0.0])], "vec_id long, vector array<double>")
    rows = top_k_search(frame.where("vec_id = 0"), frame, k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 2**61 + 3), (2, -(2**40))]
    assert top_k_search(frame.limit(0), frame.limit(0)).count() == 0


def test_shared_runs_equal_brute_force():
    rng = random.Random(2)
    streams = [[rng.choice("ab") for _ in range(rng.randrange(30))] for _ in range(12)] + [[], ["a"]]
    for run in (1, 3, 5, 8):
        found = pages_sharing(streams, run)
        where = {}
        for page, words in enumerate(streams):
            for i in range(len(words) - run + 1):
                where.setdefault(tuple(words[i : i + run]), set()).add(page)
        for words, sharing in zip(streams, found):
            around = lambda i: range(max(0, i - run + 1), min(i, len(words) - run) + 1)
            assert sharing.tolist() == [max((len(where[tuple(words[s : s + run])]) for s in around(i)), default=1) for i in range(len(words))]
    assert pages_sharing([]) == []


def test_article_text():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="ad">Buy &amp; save</div><article><h1>Title &copy;</h1><p>One <b>bo</b>ld<br>two&nbsp;three<p>Unclosed
    <div id="comments">Nice!</div><form>Name</form></article><aside>More</aside><footer>Foot</footer>"""
    assert host_texts([page, None, "", "plain words"]) == ["Title © One bold two three Unclosed", "", "", "plain words"]


def test_shared_boilerplate_without_article_element(spark):
    menu = "<div>" + " ".join(f"link{i}" for i in range(12)) + "</div>"
    own = [f"<div>Page {i} says {' '.join(f'thing{i}x{j}' for j in range(20))}</div>" for i in range(6)]
    rows = [(i, f"https://site.example/{i}", menu + text) for i, text in enumerate(own)] + [(9, None, None)]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == own[i][5:-6] and found[i].n_chars == len(own[i]) - 11 for i in range(6))
    assert found[9].text == "" and found[9].n_chars == 0


def test_texts_do_not_depend_on_the_size_of_parts(spark):
    rng = random.Random(4)
    notice = "The town library is closed on Monday for repairs to its old roof"
    page = lambda i: f"<div>{' '.join(f'thing{i}x{j}' for j in range(20))}</div>" + (f"<div>{notice}</div>" if i in rare else "")
    rare = rng.sample(range(120), 3)
    ad = "<p>Read all our stories every day for less than the price of a coffee</p>"
    rows = [(i, f"https://large.example/{i}", page(i)) for i in range(120)]
    rows += [(200 + i, f"https://news.example/{i}", f"<article><p>{' '.join(f'word{i}x{j}' for j in range(30))}</p>{ad if i % 5 < 3 else ''}</article>") for i in range(60)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = [{r.page_id: r.text for r in extract_main_text(frame, pages_at_once=n).collect()} for n in (1000, 10)]
    assert texts[0] == texts[1] and len(texts[0]) == 180
    assert not any("library" in t or "coffee" in t for t in texts[1].values())


def test_words_known_from_other_pages_take_little_room():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(60)]      # made up for the test
    page = f"<article><p>{' '.join(words)}</p></article>"
    for html in (page, "", None):
        for sample in (b"", " ".join(words).encode()):
            assert _unpacked(_packed(html, sample), sample) == page_blocks(html)
    assert len(_packed(page, " ".join(words).encode())) < len(_packed(page, b"")) / 4


def test_repeated_notice_within_articles():
    notice = "Share this story with everyone you know and tell us what you think of it"
    quote = "a passage that only three of the pages quote word for word in their articles"
    own = [" ".join(f"thing{i}x{j}" for j in range(40)) for i in range(12)]
    page = lambda i: f"<article><p>{own[i]}</p>{f'<p>{quote}</p>' if i < 3 else ''}<div>{notice}</div></article><div>Standing{i}</div>"
    found = host_texts([page(i) for i in range(12)])
    assert found == [f"{own[i]}{' ' + quote if i < 3 else ''} Standing{i}" for i in range(12)]
    copies = host_texts([page(5)] * 12)
    assert copies == [f"{own[5]} {notice}"] * 12      # nothing tells the notice from the copied article


def test_license_notices(documents):
    texts = [f"Some words here.\n{notice}\nand more text after it" for notices in NOTICES.values() for notice in notices]
    names = [name for name, notices in NOTICES.items() for _ in notices]
    texts += [None, "", "a licence to thrill", "word " * 50_000 + "Released under the MIT License."]
    rows = scan_licenses(documents(texts)).collect()
    found = {r.doc_id: r for r in rows}
    assert [found[i].license for i in range(len(names))] == names
    assert all(texts[r.doc_id][r.start : r.end] == r.notice and r.different_words == 0 for r in rows)
    assert found[len(texts) - 1].start == 250_000 and len(found) == len(names) + 1
    assert scan_licenses(documents([])).count() == 0


def test_two_notices_in_one_text(documents):
    rows = scan_licenses(documents(["Released under the MIT License. Licensed under CC BY-NC 4.0."])).collect()
    assert [r.license for r in rows] == ["MIT", "CC-BY-NC-4.0"]


def test_reworded_license_notices(documents):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.{}
    THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS"."""
    header = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License
    as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    wanted = {
        "Licensed under the MIT License": "MIT", "Licensed under the terms of the MIT licence.": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later", header.format("", 2): "GPL-2.0", header.format("", 3): "GPL-3.0", header.format("Lesser ", 3): "LGPL-3.0",
        bsd.format(""): "BSD-2-Clause", bsd.format("\n3. Neither the name nor contributors may be used to endorse or promote products."): "BSD-3-Clause",
    }
    rows = scan_licenses(documents([f"A story of the sea. {t}\nand more" for t in wanted] + ["The MIT students drive without a license"])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in rows] == list(enumerate(wanted.values()))


@pytest.mark.parametrize("layout", ["has-sidebar", "search-results", "widget-area", "with-nav footer-fixed", "login-form"])
def test_layout_names_around_an_article(layout):
    page = f"""<body><div class="{layout}"><div class="sidebar">Links</div><article><p>First.</p><p class="search">Second.</p>
    <div class="search">Find</div></article></div><div class="comments"><article>Me too</article></div></body>"""
    assert host_texts([page]) == ["First. Second."]


def test_article_in_a_form_and_open_comment():
    assert host_texts(["<form><label>Name</label><main><p>Text</p></main></form>"]) == ["Text"]
    assert host_texts(["<p>Seen</p><!-- <p>Not seen</p> <b>"]) == ["Seen"]


GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software"
AS_IS = ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND'
KEEP = " The above copyright notice and this permission notice shall be included in all copies."
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "


def test_licenses_that_look_alike(documents):
    wanted = {
        "This tool is licensed under the GPLv3": ["GPL-3.0"], "distributed under the LGPL v2.1": ["LGPL-2.1"], "License: MIT": ["MIT"], "License: see the file": [],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT OR Apache-2.0"], "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ["GPL-2.0-or-later WITH Classpath-exception-2.0"],
        "SPDX-License-Identifier: (mit or BSD-2-Clause) AND ISC": ["(MIT OR BSD-2-Clause) AND ISC"], "(SPDX-License-Identifier: MIT)": ["MIT"],
        "It is not licensed under the MIT License.": [], "This isn't released under the MIT License. Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        GRANT: ["MIT"], GRANT + KEEP + AS_IS: ["MIT"], GRANT + AS_IS: ["MIT-0"], GRANT + KEEP + " The Software shall be used for Good, not Evil." + AS_IS: ["JSON"],
        "Released under the BSD 2-Clause License": ["BSD-2-Clause"], BSD + "keep this list. " * 400 + "This software is provided by the authors": ["BSD-2-Clause"],
        BSD + "keep this list. " * 400 + "Do not use names to endorse or promote products. This software is provided by the authors": ["BSD-3-Clause"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice "
        "and this permission notice appear in all copies.": ["ISC"],
        "Distributed under the Boost Software License, Version 1.0. (See the file)": ["BSL-1.0"], "available under the Eclipse Public License v2.0": ["EPL-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Everyone is permitted to copy": ["GPL-3.0"],
        "Apache License\n    Version 2.0, January 2004\n    http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS": ["Apache-2.0"],
    }
    found = [[] for _ in wanted]
    for r in scan_licenses(documents(list(wanted))).orderBy("doc_id", "start").collect():
        found[r.doc_id].append(r.license)
    assert dict(zip(wanted, found)) == wanted
