"""Near-duplicate documents by SimHash fingerprints and a covering code.

Two 64-bit fingerprints that differ in at most ``t`` bits differ in at most
``t // 2`` bits of their lower or of their upper half.  The anchors are the
code words of the binary Hamming code of length 31: every 31-bit word lies
within one bit of exactly one anchor.  A fingerprint therefore has one home
anchor per half, and any fingerprint close to it in that half lies within
``1 + t // 2`` bits of the same anchor.  So each fingerprint is filed once at
home, copied to all anchors within that distance (at most 16 for ``t`` = 3),
and compared only with those whose home it visits.  No link is missed.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.llm.components import component_labels
from forgeline.llm.frames import checkpointed

#: Length of the anchor code; 5 parity bits tell its 32 classes of words apart.
CODE_BITS = 31


def text_fingerprint(text: bytes, words: int) -> int:
    """SimHash of the ``words``-word shingles of a UTF-8 text.

    Upper-case ASCII letters count as lower case; words end at ASCII white
    space.  Repeated shingles count each time.  A shorter text is one shingle,
    and a text without a word has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    reach = min(words, len(parts))
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(parts) - reach + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    found = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, ends[reach - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(found), 65536):
        bits = np.unpackbits(found[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(found), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long holding the 64 bits) of every document; null text counts as empty."""

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t or b"", words) for t in texts], dtype="int64")

    return documents.select("doc_id", simhash(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("fingerprint"))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Class of each 31-bit word; words of class 0 are anchors."""
    out = np.zeros(len(words), np.int64)
    for bit in range(CODE_BITS):
        out ^= ((words >> bit) & 1) * (bit + 1)
    return out


def _flips(distance: int) -> list[np.ndarray]:
    """For each class, the bit flips of at most ``distance`` bits that lead to an anchor."""
    by_class = defaultdict(list)
    for size in range(distance + 1):
        for bits in combinations(range(CODE_BITS), size):
            word, kind = 0, 0
            for b in bits:
                word |= 1 << b
                kind ^= b + 1
            by_class[kind].append(word)
    return [np.array(by_class[k], np.int64) for k in range(CODE_BITS + 1)]


def _anchors(prints: DataFrame, distance: int) -> DataFrame:
    """Copies of each row at every anchor within ``distance`` bits, for both halves, as column ``anchor``."""
    flips = _flips(distance)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def near(values: pd.Series) -> pd.Series:
        numbers = values.to_numpy(np.int64)
        halves = []
        for half in (0, 1):
            words = (numbers >> (32 * half)) & ((1 << CODE_BITS) - 1)
            halves.append([(w ^ flips[k]) | (half << CODE_BITS) for w, k in zip(words, _syndrome(words))])
        return pd.Series([np.concatenate(pair) for pair in zip(*halves)], dtype=object)

    return prints.withColumn("anchor", F.explode(near("fingerprint")))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each ``fingerprint`` once, with the ``node`` that stands
    for it.  Returns the nodes as ``a`` and ``b``; a pair may come twice.
    """
    home = _anchors(prints, 1).select("anchor", F.col("fingerprint").alias("at_home"), F.col("node").alias("a"))
    visit = _anchors(prints, 1 + max_bits // 2).select("anchor", F.col("fingerprint").alias("visitor"), F.col("node").alias("b"))
    close = F.bit_count(F.col("at_home").bitwiseXOR(F.col("visitor"))) <= max_bits
    return home.join(visit, "anchor").where((F.col("at_home") < F.col("visitor")) & close).select("a", "b")


def near_duplicate_groups(documents: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group, for every row of
    ``documents``.  Equal fingerprints are merged before the search, so exact
    copies cost nothing there.  ``doc_id`` identifies a document: rows that
    repeat it are grouped each by its own text.
    """
    prints = checkpointed(fingerprints(documents, words))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    labels = component_labels(fingerprint_links(nodes, max_bits))
    grouped = nodes.join(labels, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(grouped, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
