"""Near-duplicate vectors, vector clusters and the comparison of sources.  All inputs are made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from forgeline.llm.source_audit import audit_sources
from forgeline.llm.vector_clusters import cluster_vectors
from forgeline.llm.vector_dedup import near_duplicate_vectors, quantised, unit_rows

VECTORS = "vec_id long, embedding array<double>"


def sound(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def linked_groups(vectors, threshold):
    """Links and smallest reachable id of every vector, by comparing all pairs."""
    usable = {i: np.array(v) for i, v in vectors.items() if sound(v) and any(v)}
    links, group = dict.fromkeys(vectors, 0), {i: i for i in vectors}
    pairs = [(a, b) for a in usable for b in usable if a < b
             and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= threshold]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    while any(group[a] != group[b] for a, b in pairs):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {(i, links[i], group[i], group[i] == i) for i in vectors}


@pytest.mark.parametrize("block", [8192, 60])
def test_near_duplicate_vectors_equal_brute_force(spark, block):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(0, 1, 16).tolist() for i in range(100)}
    for i in range(100, 220):       # chains and dense groups around the threshold
        vectors[i] = (np.array(vectors[i % 7 if i % 3 else i - 50]) + rng.normal(0, 0.33, 16)).tolist()
    vectors |= {i: vectors[5] for i in range(300, 340)} | {341: [2 * x for x in vectors[5]]}
    vectors |= {400: None, 401: [0.0] * 16, 402: [float("nan")] * 16, 403: [1.0, None], 404: [], 405: [1e300] * 16, 406: [1e-300] * 16}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(5, vectors[5], "again")]
    frame = spark.createDataFrame(rows, VECTORS + ", node string")
    found = near_duplicate_vectors(frame, 0.9, block).collect()
    expected = linked_groups({i: v for i, v in vectors.items() if i < 405}, 0.9) | {(405, 1, 405, True), (406, 1, 405, False)}
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(vectors)


def test_no_vectors_have_no_duplicates(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert [tuple(r) for r in near_duplicate_vectors(spark.createDataFrame([(3, None)], VECTORS)).collect()] == [(3, 0, 3, True)]


def test_rounding_error_bounds_hold():
    unit = unit_rows(np.random.default_rng(5).normal(0, 1, (300, 24)))
    code, step, error = quantised(unit)
    estimate = (code.astype(int) @ code.T.astype(int)) * np.outer(step, step)
    assert (np.abs(unit @ unit.T - estimate) <= np.outer(1 + error, 1 + error) - 1 + 1e-12).all()


def clusters(vectors, k, rounds, scale, width, seed):
    whole = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in vectors if sound(v) and len(v) == width]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r))
    centroids = [v for _, v in order[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda n: (far(v, centroids[n]), n))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in whole:
            members[nearest(v)].append(v)
        centroids = [[sum(column) // len(members[n]) for column in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    assigned = [(i, nearest(v), far(v, centroids[nearest(v)])) for i, v in whole]
    inertia = Counter()
    for _, n, distance in assigned:
        inertia[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, n, d in assigned)


@pytest.mark.parametrize("spread", [0.2, 5000.0])
def test_clusters_equal_brute_force(spark, spread):
    rng = np.random.default_rng(6)
    vectors = [(i, rng.normal(i % 5, spread, 6).tolist()) for i in range(200)]
    vectors += [vectors[7]] * 30 + [(500, None), (501, [1.0] * 5), (502, [None] * 6), (503, [float("inf")] * 6), (504, [])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors], VECTORS + ", cluster int")
    found = cluster_vectors(frame, k=4, rounds=5, scale=1024, width=6, seed=3)
    assert Counter(tuple(r) for r in found.collect()) == clusters(vectors, 4, 5, 1024, 6, 3)


def test_few_vectors_to_cluster(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = cluster_vectors(spark.createDataFrame([(1, [0.5, -1e300]), (2, [0.5, 1e300])], VECTORS), width=2).collect()
    assert sorted((r.vec_id, r.distance) for r in rows) == [(1, 0), (2, 0)]


def differences(rows, min_documents, top):
    counts, holders, documents = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in [tuple(x or "" for x in r) for r in rows]:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        holders[lang].update(set(words))
        documents.add((lang, source))
    out = set()
    for lang in {lang for lang, _ in documents}:
        kept = sorted(t for t, n in holders[lang].items() if n >= min_documents)
        sources = sorted(s for where, s in documents if where == lang)

        def share(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 1) // (total + len(kept)) for t in kept}

        shares = {s: share(counts[lang, s]) for s in sources}
        overall = share(sum((counts[lang, s] for s in sources), Counter()))
        gap = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), other.encode()) for other, q in shares.items() if other != s]
            terms = [(-gap(p[t], overall[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_source_differences_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    words = ["The", "the", "été", "ÉTÉ", "x1y", "it's", "Ünder", " ", "日本", *[f"w{chr(97 + i)}" for i in range(26)]]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 40), p=None)), ["en", "de", None][i % 3], f"s{i * i % 5}") for i in range(150)]
    rows += [("the same text, the same", "en", "s1")] * 40 + [("the same text, the same", "en", "s2")] * 3 + [("the same text, the same", "de", None)]
    rows += [(None, "en", "silent"), ("", "en", None), ("", "en", ""), ("rare", "fr", "a"), ("other", "fr", "b"), ("long " * 200_000, "en", "s4")]
    frame = spark.createDataFrame([(*r, 9, "clash") for r in rows], "text string, lang string, source string, count int, term string")
    found = [tuple(r) for r in audit_sources(frame, 3, 10).collect()]
    assert set(found) == differences(rows, 3, 10)
    assert len(found) == len(set(found))


def test_no_documents_have_no_differences(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
