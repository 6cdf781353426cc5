"""Text quality from a byte-level convolutional network.

Learned filters slide over the bytes of a text.  Each filter's strongest
response is taken in overlapping chunks that together cover the whole text; a
small layer judges every chunk, and the mean and the strongest judgements give
one probability.  Chunk-wise maxima also show repetition: where a chunk says
the same thing again and again, few filters respond.  The network is trained
here with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.llm.frames import labelled_sample, text_slices, tiled

#: Bytes between the starts of two chunks; a chunk spans two such steps.
CHUNK_STEP = 128


@dataclass(frozen=True)
class QualityModel:
    """Weights: byte features, filters over ``reach`` bytes, chunk layer, output."""

    reach: int
    embed: np.ndarray
    filters: np.ndarray
    chunk: np.ndarray
    out: np.ndarray


def _responses(model: QualityModel, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in every row of bytes, and its place.

    A filter may reach past the end of a row into the next one.
    """
    flat = np.concatenate([rows.ravel(), np.zeros(model.reach - 1, np.uint8)])
    features = model.embed[flat]
    seen = np.lib.stride_tricks.sliding_window_view(features.ravel(), model.reach * features.shape[1])[:: features.shape[1]]
    found = (np.ascontiguousarray(seen) @ model.filters.T).reshape(len(rows), rows.shape[1], -1)
    return found, flat


def _chunk_maxima(rowwise: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Maxima of chunks: each row with the next one of the same text."""
    out = rowwise.copy()
    np.maximum(out[:-1], rowwise[1:], out=out[:-1], where=~last[:-1, None])
    return out


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def quality_probabilities(model: QualityModel, texts: list[bytes], rows_at_once: int = 256) -> np.ndarray:
    """Probability that each text is good; an empty text is one blank chunk."""
    rows, first = tiled(texts, CHUNK_STEP, model.reach - 1)
    maxima = np.concatenate([_responses(model, rows[i : i + rows_at_once])[0].max(axis=1) for i in range(0, len(rows), rows_at_once)])
    last = np.zeros(len(rows), bool)
    last[np.append(first[1:], len(rows)) - 1] = True
    judged = np.tanh(_with_one(_chunk_maxima(maxima, last)) @ model.chunk.T)
    counts = np.diff(np.append(first, len(rows)))[:, None]
    pooled = np.concatenate([np.add.reduceat(judged, first) / counts, np.maximum.reduceat(judged, first)], axis=1)
    return 1 / (1 + np.exp(-(_with_one(pooled) @ model.out)))


def train_quality_network(texts: list[bytes], good: np.ndarray, *, filters: int = 24, features: int = 4, reach: int = 8, hidden: int = 12,
                          batch: int = 48, rounds: int = 900, rate: float = 0.01, excerpt_rows: int = 12, seed: int = 7) -> QualityModel:
    """Fit the network to texts marked good (1) or bad (0) with Adam.

    A round draws ``batch`` texts and of each a stretch of at most
    ``excerpt_rows`` chunk steps at a random place.
    """
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-1]), shape).astype(np.float32)
    params = [rng.normal(0, 1, (256, features)).astype(np.float32), normal(filters, reach * features), normal(hidden, filters + 1), np.zeros(2 * hidden + 1, np.float32)]
    model = lambda: QualityModel(reach, *params)
    good = np.asarray(good, np.float32)
    if not len(texts):
        return model()
    share = float(np.clip(good.mean(), 0.01, 0.99))
    params[3][-1] = np.log(share / (1 - share))
    if good.min() == good.max():
        return model()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    span = excerpt_rows * CHUNK_STEP - reach + 1
    for step in range(1, rounds + 1):
        chosen = rng.integers(len(texts), size=batch)
        starts = [int(rng.integers(max(1, len(texts[i]) - span + 1))) for i in chosen]
        rows, first = tiled([texts[i][a : a + span] for i, a in zip(chosen, starts)], CHUNK_STEP, reach - 1)
        last = np.zeros(len(rows), bool)
        last[np.append(first[1:], len(rows)) - 1] = True
        found, flat = _responses(model(), rows)
        place = found.argmax(axis=1)
        maxima = np.take_along_axis(found, place[:, None], axis=1)[:, 0]
        place += np.arange(len(rows))[:, None] * CHUNK_STEP
        from_next = np.zeros_like(maxima, bool)
        from_next[:-1] = (maxima[1:] > maxima[:-1]) & ~last[:-1, None]
        chunks = _with_one(_chunk_maxima(maxima, last))
        judged = np.tanh(chunks @ params[2].T)
        counts = np.diff(np.append(first, len(rows)))
        owner = np.repeat(np.arange(batch), counts)
        top = np.maximum.reduceat(judged, first)
        pooled = _with_one(np.concatenate([np.add.reduceat(judged, first) / counts[:, None], top], axis=1))
        error = (1 / (1 + np.exp(-(pooled @ params[3]))) - good[chosen]) / batch
        d_pooled = error[:, None] * params[3][None, :-1]
        d_judged = (d_pooled[:, :hidden] / counts[:, None])[owner] + d_pooled[owner, hidden:] * (judged == top[owner])
        d_judged *= 1 - judged * judged
        d_chunks = (d_judged @ params[2])[:, :-1]
        d_maxima = np.where(from_next, 0, d_chunks)
        d_maxima[1:] += np.where(from_next, d_chunks, 0)[:-1]
        codes = flat[place[:, :, None] + np.arange(reach)]
        seen = params[0][codes].reshape(*place.shape, -1)
        d_filters = np.einsum("rf,rfk->fk", d_maxima, seen, optimize=True)
        d_seen = (d_maxima[:, :, None] * params[1]).reshape(-1, features)
        d_embed = np.stack([np.bincount(codes.ravel(), d_seen[:, i], 256) for i in range(features)], axis=1)
        grads = [d_embed, d_filters, d_judged.T @ chunks, error @ pooled + 1e-4 * params[3]]
        pace = rate * min(1.0, 2.0 * (1 - step / (rounds + 1)))
        for p, g, (m, v) in zip(params, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model()


def fit_quality_model(documents: DataFrame, labels: DataFrame, per_class: int = 2000, **settings) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``): at most ``per_class``
    documents of each mark, chosen by id hash.  The output is then shifted to
    the share of good marks among all of ``labels``."""
    marked = labels.where(F.col("quality").isin(0, 1))
    rows = labelled_sample(documents, marked.select("doc_id", F.col("quality").alias("label")), per_class)
    model = train_quality_network([t.encode("utf-8", "replace") for t in rows["text"]], rows["label"].to_numpy(), **settings)
    model.out[-1] += prior_shift(marked.select(F.col("quality").alias("label")), rows["label"].to_numpy())
    return model


def prior_shift(labels: DataFrame, sampled: np.ndarray) -> float:
    """Log-odds of label 1 among all labels minus those in the sample."""
    counts = {int(r["label"]): r["count"] for r in labels.groupBy("label").count().collect()}
    odds = lambda ones, zeros: np.log((ones + 0.5) / (zeros + 0.5))
    return float(odds(counts.get(1, 0), counts.get(0, 0)) - odds((sampled == 1).sum(), (sampled == 0).sum()))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text is good.

    Every text is read whole.  Null counts as empty, and an empty text has a
    score too.  A ``score`` column in the input is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            texts = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in series]
            parts = [quality_probabilities(shared.value, texts[s]) for s in text_slices(texts, 8_000_000)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return documents.withColumn("score", F.pandas_udf(score, T.DoubleType())(F.col("text")))
