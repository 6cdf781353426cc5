"""Toxicity from a linear classifier over character n-grams.

Which n-grams a text holds is weighed twice: by naive Bayes log-count ratios,
which say how much more often toxic texts hold an n-gram, and by a logistic
regression trained on the features so scaled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.llm.frames import labelled_sample
from forgeline.llm.quality import prior_shift

#: n-grams are told apart by a hash of this many bits.
HASH_BITS = 22
_SPREAD = np.uint32(2654435761)


@dataclass(frozen=True)
class ToxicityModel:
    """``feature[h]`` numbers the n-grams of hash ``h`` that carry a weight
    from 1; 0 stands for all others.  ``weight`` is scaled by the log ratios."""

    lengths: tuple[int, ...]
    feature: np.ndarray
    weight: np.ndarray
    bias: float


def ngram_hashes(text: str, lengths: tuple[int, ...]) -> np.ndarray:
    """Hashes of all character n-grams of the lower-cased text, in order, repeats included."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found, running = [], codes * _SPREAD
    for n in range(2, max(lengths) + 1):
        if len(codes) < n:
            break
        running = (running[:-1] ^ (running[:-1] >> np.uint32(15))) * _SPREAD + codes[n - 1 :]
        if n in lengths:
            mixed = running * _SPREAD
            found.append(mixed >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def train_toxicity(texts: list[str], toxic: np.ndarray, *, lengths: tuple[int, ...] = (3, 4, 5), least_texts: int = 4, features: int = 20_000,
                   smoothing: float = 1.0, penalty: float = 2e-3, rounds: int = 300) -> ToxicityModel:
    """Fit the classifier to texts marked toxic (1) or clean (0).

    Kept as features are the ``features`` n-grams whose ratio stands out most,
    out of those in ``least_texts`` texts or more.
    """
    toxic = np.asarray(toxic, np.int64)
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    for text, mark in zip(texts, toxic):
        counts[mark, np.unique(ngram_hashes(text, lengths))] += 1
    held = counts.sum(axis=0)
    known = np.flatnonzero(held >= least_texts)
    of_class = np.maximum(np.bincount(toxic, minlength=2), 1)
    share = (counts[:, known] + smoothing) / (of_class[:, None] + 2 * smoothing)
    ratio = np.log(share[1] / share[0])
    strongest = np.argsort(-np.abs(ratio) * np.sqrt(held[known]), kind="stable")[:features]
    known, ratio = known[strongest], ratio[strongest]
    feature = np.zeros(1 << HASH_BITS, np.int32)
    feature[known] = np.arange(1, len(known) + 1)
    rows = [np.unique(feature[ngram_hashes(t, lengths)]) for t in texts]
    rows = [r[r > 0] - 1 for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    weight, bias = np.zeros(len(known)), 0.0
    moment, scale = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, rounds + 1 if len(texts) and toxic.min() != toxic.max() else 1):
        value = np.bincount(owner, (weight * ratio)[column], len(texts)) + bias
        error = (1 / (1 + np.exp(-value)) - toxic) / len(texts)
        grad = np.append(np.bincount(column, error[owner], len(known)) * ratio + penalty * weight, error.sum())
        moment += 0.1 * (grad - moment)
        scale += 0.01 * (grad * grad - scale)
        move = 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weight -= move[:-1]
        bias -= move[-1]
    return ToxicityModel(tuple(lengths), feature, np.append(0.0, weight * ratio), float(bias))


def toxicity_probability(model: ToxicityModel, text: str) -> float:
    """Probability that a text is toxic."""
    hit = model.feature[ngram_hashes(text, model.lengths)]
    value = model.weight[np.unique(hit[hit > 0])].sum() + model.bias
    return float(1 / (1 + np.exp(-np.clip(value, -500, 500))))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, per_class: int = 3000, **settings) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``): at most ``per_class``
    documents of each mark, chosen by id hash.  The output is then shifted to
    the share of toxic marks among all of ``labels``."""
    marked = labels.where(F.col("toxic").isin(0, 1))
    rows = labelled_sample(documents, marked.select("doc_id", F.col("toxic").alias("label")), per_class)
    model = train_toxicity(list(rows["text"]), rows["label"].to_numpy(), **settings)
    shift = prior_shift(marked.select(F.col("toxic").alias("label")), rows["label"].to_numpy())
    return ToxicityModel(model.lengths, model.feature, model.weight, model.bias + shift)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text is toxic.

    Every text is read whole; null counts as empty.  A text without a known
    n-gram gets the score of the average text.  A ``score`` column in the
    input is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series([toxicity_probability(shared.value, t if isinstance(t, str) else "") for t in series], dtype="float64")

    return documents.withColumn("score", F.pandas_udf(score, T.DoubleType())(F.col("text")))
