"""Packing, tokens and source mixing.  All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forgeline.llm.mixing import mix_documents, mix_plan
from forgeline.llm.packing import best_fit_plan, pack_documents
from forgeline.llm.tokens import WordTokenizer

TEXTS = [None, "", "   ", "don't. I'll!! a1b22,", "ΣΑΣ. Straße ǅ İstanbul", "a\x1cb\x85c d e", "<|endoftext|> plain", "stone<|endoftext|>river, <|startoftext|>", "x" * 300 + " y", "\n\nfirst last "]


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


def one_by_one(lengths, capacity):
    """Remaining room of the sequences after best-fit decreasing, piece by piece."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return sorted(room)


def test_plan_equals_packing_one_by_one():
    rng = random.Random(1)
    for _ in range(150):
        capacity = rng.choice([1, 5, 10, 37, 64])
        counts = Counter(min(capacity, int(rng.expovariate(0.1)) + 1) for _ in range(rng.randrange(200)))
        plan, filled = best_fit_plan(counts, capacity), defaultdict(list)
        for length, rows in plan.groupby("length"):
            ends = [*rows["rank"][1:], counts[length]]
            for (_, rank, sequence, offset), end in zip(rows.to_numpy(), ends):
                for i in range(end - rank):
                    filled[sequence + i].append((offset, length))
        for pieces in filled.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert sorted(capacity - sum(length for _, length in p) for p in filled.values()) == one_by_one(counts.elements(), capacity)


def test_word_tokenizer_equals_tokenizer(tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    texts = [t or "" for t in TEXTS] + [" ".join(rng.choices(["stone", "Stones,", "rivers.", "é***", "42"], k=50)) + f" w{i}" for i in range(40)]
    wanted = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    for most_words in (1_000_000, 20):      # with room for all words, and starting afresh again and again
        tokenizer = WordTokenizer(tokenizer_path, most_words)
        assert [i.tolist() for at in range(0, len(texts), 7) for i in tokenizer.batch_ids(texts[at : at + 7])] == wanted


def test_packed_documents(documents, tokenizer_path):
    texts = TEXTS + ["river stone " * 300, "red"] + ["sky"] * 30
    rows = pack_documents(documents(texts), tokenizer_path, capacity=64, with_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.length == len(r.ids) <= 64 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(texts):
        pieces = sorted(by_document[i], key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.length == 64 for r in pieces[:-1]) and [r.start for r in pieces] == [64 * k for k in range(len(pieces))]
    for pieces in by_sequence.values():
        ends = np.cumsum([r.length for r in sorted(pieces, key=lambda r: r.offset)])
        assert sorted(r.offset for r in pieces) == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(by_sequence) == len(one_by_one([r.length for r in rows], 64))
    assert pack_documents(documents([]), tokenizer_path).count() == 0


def shares(sizes, weights, total, most):
    """Targets by sharing the excess again and again."""
    left, out, open_ = total, dict.fromkeys(sizes, 0.0), set(sizes)
    while open_ and left > 1e-9:
        unit = left / sum(weights[s] for s in open_)
        left = 0
        for s in sorted(open_, key=str):
            out[s] += unit * weights[s]
            if out[s] >= most * sizes[s]:
                left += out[s] - most * sizes[s]
                out[s] = most * sizes[s]
                open_.discard(s)
    return out


def test_mix_meets_targets(documents):
    rng = random.Random(3)
    frame, sizes = None, {}
    for source, count in (("a", 300), ("B", 40), ("é", 200), ("", 100), (None, 90), ("empty", 3)):
        texts = [(len(sizes) * 1000 + i, None if source == "empty" else "w " * rng.randrange(0, 60)) for i in range(count)]
        sizes[source] = sum(len((t or "").split()) for _, t in texts)
        part = documents(texts, source=source)
        frame = part if frame is None else frame.union(part)
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    wanted = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    plan = mix_plan(frame).collect()
    taken, targets = Counter(), {}
    for r in plan:
        assert len(r.moments) == r.copies <= 2 and all(0 <= m <= 1 for m in r.moments)
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
        assert r.source_size == sizes[r.source]
    for source, target in wanted.items():
        assert targets[source] == pytest.approx(target, abs=1e-6)
        assert abs(taken[source] - target) <= 30
    copies = {r.doc_id: r.copies for r in plan}
    mixed = [r.doc_id for r in mix_documents(frame.repartition(7)).collect()]
    assert Counter(mixed) == {i: n for i, n in copies.items() if n} and mixed == [r.doc_id for r in mix_documents(frame).collect()]


def test_mix_of_nothing(documents):
    assert mix_plan(documents([])).count() == 0
    assert [r.copies for r in mix_plan(documents([None, "", " "])).collect()] == [0, 0, 0]
