"""Licence notices found by conditional compression.

A block of text is compressed twice: alone, and with a licence's wording as the
compressor's dictionary.  The more bytes the dictionary saves, the more the
block says what the licence says.  The licence that saves most is then compared
word by word, which settles whether the block is that notice: names, versions and
clauses must agree, while words such as "the terms of" may come or go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common wordings of licence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MIT-0": ("Licensed under the MIT No Attribution License.", "Licensed under the MIT-0 License."),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSL-1.0": (
        "Licensed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ),
    "EPL-2.0": ("Licensed under the Eclipse Public License, Version 2.0.", "Licensed under the terms of the Eclipse Public License 2.0 which is available at"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
for _name, _title, _version, _date in (
    ("GPL-2.0", "General Public License", "2", "June 1991"), ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
):
    _letters = _name.split("-")[0]
    _short = NOTICES.get(_name, (f"This work is licensed under the GNU {_title}, version {_version}.",))
    _abbreviated = (f"Licensed under the {_letters}{by}{_version}." for by in ("v", " v", "-"))
    NOTICES[_name] = (*_short, *_abbreviated, f"GNU {_title} Version {_version}, {_date}", "This program " + _GNU_HEADER.format(_title, _version))
#: Words that may be missing from a notice or inserted into it.
HARMLESS = frozenset("a an the this these that it its is are and or of under terms conditions version v file files program project library software code work package source either".split())
_SAME = dict.fromkeys("released distributed available provided published".split(), "licensed") | {"licence": "license"}
_ID = r"\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
_TAG = re.compile(rf"\b(SPDX-License-Identifier|licen[cs]e):[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)
_NEGATED = re.compile(r"(?:\b(?:not|never|no longer)|n['\u2019]t)(?:\s+(?:be|been|being|yet))?\s+$", re.I)
#: Licences that begin alike end in a disclaimer, and what stands before it tells them apart, unless another licence begins first.
_DISCLAIMER = re.compile(r"(?:this|the)\s+software\s+is\s+provided|(?P<other>redistribution\s+and\s+use\s+in|permission\s+is\s+hereby\s+granted)", re.I)
_ENDORSE = re.compile(r"endorse\s+or\s+promote", re.I)
_KEEP_NOTICE = re.compile(r"permission\s+notice\s+shall\s+be\s+included", re.I)
_GOOD_NOT_EVIL = re.compile(r"used\s+for\s+good,?\s+not\s+evil", re.I)
#: A notice holds one of these, in any case.
MARKERS = "licen[cs]e|gpl|permission is hereby granted|permission to use, copy|redistribution and use|(?:released|distributed|available) under|copyright"
_WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
#: Characters before and after a marker that are looked at.
REACH = 300


@lru_cache(maxsize=1)
def _compressors() -> list[tuple[str, str, zstandard.ZstdCompressor]]:
    kind = zstandard.DICT_TYPE_RAWCONTENT
    return [(name, text, zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=kind))) for name, texts in NOTICES.items() for text in texts]


def _normal(word: str) -> str:
    word = re.sub(r"^v\.?(?=\d)|(?<=\d)\.0$", "", word.lower())
    return _SAME.get(word, word)


def wording_difference(block: str, notice: str) -> tuple[int, int, int] | None:
    """Harmless words missing from or inserted into ``notice`` where ``block``
    has it, and where in ``block`` it begins and ends; None if others differ."""
    words = list(_WORD.finditer(block))
    given, wanted = [_normal(w.group()) for w in words], [_normal(w) for w in _WORD.findall(notice)]
    same = [m for m in SequenceMatcher(None, given, wanted, False).get_matching_blocks() if m.size]
    if not same:
        return None
    # from the longest common part, go on in both directions over harmless words
    first = last = max(range(len(same)), key=lambda i: same[i].size)
    while first and HARMLESS.issuperset(given[same[first - 1].a + same[first - 1].size : same[first].a]):
        first -= 1
    while last + 1 < len(same) and HARMLESS.issuperset(given[same[last].a + same[last].size : same[last + 1].a]):
        last += 1
    kept = same[first : last + 1]
    found = {i for m in kept for i in range(m.b, m.b + m.size)}
    missing = [w for i, w in enumerate(wanted) if i not in found]
    if not HARMLESS.issuperset(missing):
        return None
    begin, end = kept[0].a, kept[-1].a + kept[-1].size
    return len(missing) + end - begin - len(found), words[begin].start(), words[end - 1].end()


def identify_notice(block: str, marker_at: int, least_saving: float = 0.02) -> tuple[str, float, int, int, int] | None:
    """Licence whose notice stands around a place of ``block``: name, share of
    bytes saved, differing words, begin and end.

    Licences are tried in the order of their savings, down to ``least_saving``;
    the first whose wording differs in harmless words only wins.  None if none does.
    """
    raw = block.lower().encode("utf-8", "replace")
    alone = len(zstandard.ZstdCompressor(level=3).compress(raw))
    savings = sorted(((1 - len(c.compress(raw)) / alone, name, text) for name, text, c in _compressors()), key=lambda s: (-s[0], s[1]))
    for saving, name, text in savings:
        if saving < least_saving:
            break
        found = wording_difference(block, text)
        if found and found[1] <= marker_at < found[2]:
            return name, saving, *found
    return None


def _tagged_notice(block: str, marker_at: int) -> tuple[str, None, int, int, int] | None:
    """The whole SPDX expression of a tag around a place of ``block``, if any.

    After a plain "License:" only known identifiers count.
    """
    known = {name.lower(): name for name in NOTICES}
    for tag in _TAG.finditer(block):
        if tag.start() <= marker_at < tag.end():
            names = re.findall(r"[^\s()]+", tag[2])
            plain = [re.sub(r"(-only|-or-later|\+)$", "", n, flags=re.I).lower() for n in names[::2]]
            if len(tag[1]) > len("license") or known.keys() >= set(plain):
                as_listed = lambda m: known.get(m[0].lower(), m[0].upper() if m[0].lower() in ("and", "or", "with") else m[0])
                expression = re.sub(r"[^\s()]+", as_listed, tag[2])
                balanced = expression if expression.count("(") == expression.count(")") else re.sub(r"[()]", "", expression)
                return balanced, None, 0, tag.start(), tag.end()
    return None


def _by_clauses(name: str, text: str, start: int) -> str:
    """Tell licences that begin alike apart by their clauses, from ``start`` to the disclaimer."""
    end = _DISCLAIMER.search(text, start)
    if not end or end["other"]:
        return name
    if name == "BSD-3-Clause" and not _ENDORSE.search(text, start, end.start()):
        return "BSD-2-Clause"
    if name == "MIT" and _GOOD_NOT_EVIL.search(text, start, end.start()):
        return "JSON"
    if name == "MIT" and not _KEEP_NOTICE.search(text, start, end.start()):
        return "MIT-0"
    return name


def scan_licenses(documents: DataFrame, **settings) -> DataFrame:
    """Every licence notice in ``documents``, with its place.

    Returns a row per notice: ``doc_id``, ``license`` (SPDX expression),
    ``start`` and ``end`` (characters of the text), ``notice``, ``saving`` (null
    for a tag, which is read as it stands) and ``different_words``.  Whole texts
    are searched; texts that are null, empty or without a notice give no row,
    and neither does a notice that is denied ("not licensed under ...").
    Repeated rows are each reported.
    """
    marker = re.compile(MARKERS, re.I)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                done = 0
                for hit in marker.finditer(text):
                    start = max(done, hit.start() - REACH)
                    if hit.start() < done:
                        continue
                    block, at = text[start : hit.end() + REACH], hit.start() - start
                    if found := _tagged_notice(block, at) or identify_notice(block, at, **settings):
                        name, saving, different, begin, end = found
                        done = start + end
                        if _NEGATED.search(text, max(0, start + begin - 30), start + begin):
                            continue
                        if text[start + begin : done].lower().startswith(("redistribution", "permission")):
                            name = _by_clauses(name, text, done)
                        rows.append((doc_id, name, start + begin, done, text[start + begin : done], saving, different))
            yield pd.DataFrame(rows, columns=names)

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, license string, start long, end long, notice string, saving double, different_words long"
    names = [f.split()[0] for f in schema.split(", ")]
    return documents.where(F.col("text").rlike(f"(?i){MARKERS}")).select("doc_id", "text").mapInPandas(scan, schema)
