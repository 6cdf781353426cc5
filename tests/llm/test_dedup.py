"""Exact and near duplicates against brute force.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import xxhash

from forgeline.llm import exact_dedup
from forgeline.llm.components import component_labels
from forgeline.llm.exact_dedup import LONGEST_CHUNK, chunks, exact_duplicates
from forgeline.llm.simhash_dedup import fingerprint_links, near_duplicate_groups, text_fingerprint


def plain_fingerprint(text, words):
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_chunks_join_to_the_text():
    rng = random.Random(1)
    for text in (b"", b"short", rng.randbytes(100_000), b"a" * (3 * LONGEST_CHUNK + 5)):
        parts = chunks(text)
        assert b"".join(parts) == text and all(0 < len(p) <= LONGEST_CHUNK for p in parts)
    text = rng.randbytes(60_000)
    assert len(set(chunks(text)) & set(chunks(b"shifted" + text))) >= len(chunks(text)) - 1


def test_exact_duplicates(documents):
    long = "abc def " * 20_000
    texts = [None, "", " ", "same", "same", "Same", long, long + "x", long, "é", "é"]
    rows = {r.doc_id: r for r in exact_duplicates(documents(texts)).collect()}
    for i, text in enumerate(texts):
        equal = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(equal), len(equal), i == max(equal))
        assert rows[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_duplicates(documents([])).count() == 0


def test_repeated_identifiers_are_all_marked(spark):
    identifiers = [exact_dedup._identifier(b"%d" % i, 16) for i in range(500)] + [b"\x00", b"\xff"]
    marks = exact_dedup._marks(spark.createDataFrame([(bytearray(i),) for i in identifiers], "identifier binary"))
    marked = np.flatnonzero(np.unpackbits(marks, bitorder="little"))
    assert set(marked) == {exact_dedup._place(i) for i in identifiers}
    assert not exact_dedup._marks(spark.createDataFrame([], "identifier binary")).any()


def test_clashing_identifiers_are_redrawn(documents):
    texts = [f"text number {i // 2}" for i in range(600)]      # more texts than one byte tells apart
    rows = exact_duplicates(documents(texts), identifier_bytes=1).collect()
    assert all(r.group_size == 2 and r.keep_id == r.doc_id | 1 for r in rows)


def test_repeated_row_is_kept_once(documents):
    rows = exact_duplicates(documents([(7, "a"), (7, "a"), (3, "a")])).collect()
    assert sum(r.kept for r in rows) == 1 and {r.keep_id for r in rows} == {7}


def test_fingerprints_match_definition():
    for text in ("", " \t", "One", "one two", "A b c", "a b c d a b c d", "Ünï côde É words\nhere\x0band there " * 30, "x" * 9_999):
        assert text_fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text, 3)


def test_every_close_pair_is_linked(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for p in list(prints):
        for distance in (1, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), distance)))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    for most in (1, 3):
        links = {frozenset((r.a, r.b)) for r in fingerprint_links(spark.createDataFrame(signed, "fingerprint long, node long"), most).collect()}
        assert links == {frozenset((i, j)) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= most}


def test_near_duplicate_groups(documents):
    rng = random.Random(3)
    base = [" ".join(rng.choices("red green blue sky sea tree house road river stone".split(), k=400)) for _ in range(8)]
    texts = [None, "", "!", *base, *base, *(b + " end" for b in base), *(b.upper() for b in base)]
    prints = [plain_fingerprint(t, 3) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    rows = {r.doc_id: r for r in near_duplicate_groups(documents(texts)).collect()}
    assert {i: r.component_id for i, r in rows.items()} == roots(range(len(texts)), links)
    assert all(rows[i].fingerprint == f"{p:016x}" for i, p in enumerate(prints))
    assert near_duplicate_groups(documents([])).count() == 0


def test_component_labels(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, rng.randrange(200, 300)) for _ in range(80)] + [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)] + [(9, 9)]
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in component_labels(frame).collect()} == roots(nodes, [x for x in links if x[0] != x[1]])
