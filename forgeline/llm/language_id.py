"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text as UTF-8 bytes in windows, once forwards and once
backwards, and gives every byte position a probability for each language.  A
document's probabilities are the mean over its letter positions, so all of a
text counts, however long it is.  The weights are learned here, with numpy, by
backpropagation through time; nothing but the text enters a prediction.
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

UNDETERMINED = "und"
#: Bytes that are part of letters: ASCII letters and everything beyond ASCII.
LETTER_BYTE = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the network; ``languages[i]`` names output ``i``.

    Per direction, ``gates`` maps (state, byte features, 1) to the update and
    reset gates, the state's share of the new content and the input's share.
    """

    languages: tuple[str, ...]
    window: int
    embed: np.ndarray
    gates: tuple[np.ndarray, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return self.gates[0].shape[0] // 4


def _scan(gates: np.ndarray, width: int, features: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """States after each of the steps of ``features`` (steps, features, columns).

    With ``keep``, what the backward pass needs is stored there by name.
    """
    steps, inputs, columns = features.shape
    joint = np.zeros((width + inputs + 1, columns), np.float32)
    joint[-1] = 1
    state = joint[:width]
    mixed = np.empty((4 * width, columns), np.float32)
    states = np.empty((steps, width, columns), np.float32)
    halved = gates.copy()
    halved[: 2 * width] *= 0.5      # sigmoid(x) = (1 + tanh(x / 2)) / 2
    for t in range(steps):
        joint[width:-1] = features[t]
        np.matmul(halved, joint, out=mixed)
        sig = mixed[: 2 * width]
        np.tanh(sig, out=sig)
        sig += 1
        sig *= 0.5
        update, reset, recalled, content = mixed.reshape(4, width, columns)
        if keep is not None:
            keep["recalled"][t] = recalled
        recalled *= reset
        content += recalled
        np.tanh(content, out=content)
        if keep is not None:
            keep["before"][t], keep["update"][t], keep["reset"][t], keep["content"][t] = state, update, reset, content
        state -= content
        state *= update
        state += content
        states[t] = state
    return states


def position_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Language probabilities of every position: (languages, window, rows)."""
    features = np.ascontiguousarray(model.embed.T[windows.T].transpose(0, 2, 1))
    forward = _scan(model.gates[0], model.width, features)
    backward = _scan(model.gates[1], model.width, features[::-1])[::-1]
    half = model.width
    logits = np.matmul(model.out[:, :half], forward)
    logits += np.matmul(model.out[:, half:], backward)
    logits += model.bias[:, None]
    np.minimum(logits, 80, out=logits)      # states lie in [-1, 1], so this guards against overflow only
    np.exp(logits, out=logits)
    probs = logits.transpose(1, 0, 2)
    total = probs[0].copy()
    for p in probs[1:]:
        total += p
    np.divide(1, total, out=total)
    probs *= total
    return probs


def pooled_probabilities(model: LanguageModel, texts: list[bytes], columns: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the mean probabilities over its letter positions, and the
    share of those positions that each language wins."""
    rows, first = tiled(texts, model.window)
    sums = np.zeros((len(rows), len(model.languages)))
    wins = np.zeros_like(sums)
    for at in range(0, len(rows), columns):
        part = rows[at : at + columns]
        letters = LETTER_BYTE[part.T]
        probs = position_probabilities(model, part)
        probs *= letters
        best = probs[0].copy()
        for p in probs[1:]:
            np.maximum(best, p, out=best)
        best[~letters] = 2
        for k, p in enumerate(probs):
            sums[at : at + columns, k] = p.sum(axis=0)
            wins[at : at + columns, k] = np.count_nonzero(p == best, axis=0)
    sums, wins = np.add.reduceat(sums, first), np.add.reduceat(wins, first)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9), wins / np.maximum(wins.sum(axis=1, keepdims=True), 1)


def _gradients(model: LanguageModel, windows: np.ndarray, target: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Gradients of the mean cross-entropy at letter positions."""
    width, size = model.width, model.embed.shape[0]
    steps, columns = windows.shape[1], len(windows)
    features = np.ascontiguousarray(model.embed.T[windows.T].transpose(0, 2, 1))
    keeps, states = [], []
    for gates, order in zip(model.gates, (1, -1)):
        keep = {k: np.empty((steps, width, columns), np.float32) for k in ("before", "update", "reset", "recalled", "content")}
        states.append(_scan(gates, width, features[::order], keep)[::order])
        keeps.append(keep)
    both = np.concatenate(states, axis=1)
    logits = np.matmul(model.out, both) + model.bias[:, None]
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits)
    probs /= probs.sum(axis=1, keepdims=True)
    letters = LETTER_BYTE[windows.T]
    total = max(1, int(letters.sum()))
    picked = probs[:, target, np.arange(columns)]
    loss = -float((np.log(picked + 1e-9) * letters).sum()) / total
    probs[:, target, np.arange(columns)] -= 1
    probs *= letters[:, None, :] / np.float32(total)
    d_out = np.einsum("tcb,thb->ch", probs, both, optimize=True)
    d_bias = probs.sum(axis=(0, 2))
    d_states = np.matmul(model.out.T, probs)
    d_features = np.zeros_like(features)
    d_gates = []
    for k, (gates, keep) in enumerate(zip(model.gates, keeps)):
        order = (1, -1)[k]
        inputs, given = features[::order], d_states[::order, k * width : (k + 1) * width]
        grad = np.zeros_like(gates)
        carried = np.zeros((width, columns), np.float32)
        into = d_features[::order]
        one = np.ones((1, columns), np.float32)
        for t in range(steps - 1, -1, -1):
            carried = carried + given[t]
            before, update, reset, content = (keep[n][t] for n in ("before", "update", "reset", "content"))
            d_content = carried * (1 - update) * (1 - content * content)
            d_mixed = np.concatenate([
                carried * (before - content) * update * (1 - update),
                d_content * keep["recalled"][t] * reset * (1 - reset),
                d_content * reset,
                d_content,
            ])
            grad += d_mixed @ np.concatenate([before, inputs[t], one]).T
            back = gates.T @ d_mixed
            carried = carried * update + back[:width]
            into[t] += back[width:-1]
        # the state does not feed the input's share, nor the input the state's
        grad[3 * width :, :width] = 0
        grad[2 * width : 3 * width, width:] = 0
        d_gates.append(grad)
    d_embed = np.zeros_like(model.embed)
    codes = windows.T.ravel()
    for i in range(size):
        d_embed[i] = np.bincount(codes, d_features[:, i].ravel(), 256)
    return [d_embed, *d_gates, d_out, d_bias], loss


def train_network(texts: list[bytes], names: list[str], *, width: int = 8, features: int = 6, window: int = 64,
                  batch: int = 256, rounds: int = 250, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled texts with Adam.

    Each round draws ``batch`` windows at random places, languages equally
    often.  Without any labelled text the model knows no language.
    """
    languages = tuple(sorted(set(names)))
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-1]), shape).astype(np.float32)
    gates = []
    for _ in range(2):
        g = normal(4 * width, width + features + 1)
        g[3 * width :, :width] = 0
        g[2 * width : 3 * width, width:] = 0
        gates.append(g)
    params = [rng.normal(0, 1, (features, 256)).astype(np.float32), *gates, normal(len(languages), 2 * width), np.zeros(len(languages), np.float32)]
    model = lambda: LanguageModel(languages, window, params[0], (params[1], params[2]), params[3], params[4])
    if len(languages) < 2:
        return model()
    rows, first = tiled(texts, window)
    counts = np.diff(np.append(first, len(rows)))
    label = np.repeat([languages.index(n) for n in names], counts)
    lettered = LETTER_BYTE[rows].sum(axis=1) >= 8
    members = [np.flatnonzero((label == k) & lettered) for k in range(len(languages))]
    members = [m if len(m) else np.flatnonzero(label == k) for k, m in enumerate(members)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, rounds + 1):
        target = rng.integers(0, len(languages), batch)
        chosen = np.array([members[k][rng.integers(len(members[k]))] for k in target])
        grads, _ = _gradients(model(), rows[chosen], target)
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        pace = rate * min(1.0, 2.0 * (1 - step / (rounds + 1)))
        for p, g, (m, v) in zip(params, grads, moments):
            g = g * min(1.0, 1.0 / (norm + 1e-9))
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model()


def fit_language_model(documents: DataFrame, per_language: int = 1000, **settings) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``documents``, at most
    ``per_language`` rows of each language (a bounded sample by id hash)."""
    rows = labelled_sample(documents, documents.select("doc_id", F.col("lang").alias("label")), per_language)
    return train_network([t.encode() for t in rows["text"]], list(rows["label"]), **settings)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``position_share`` to ``documents``.

    ``score`` is the pooled probability of the predicted language and
    ``position_share`` the share of letter positions labelled with it.  A text
    that is null or has no letter gets ``und`` with score 0; any other text gets
    null with score 0 from a model that knows no language.  Columns of these
    names in the input are replaced; repeated rows are scored alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("position_share", T.DoubleType()),
    ])

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for series in batches:
            lettered = [isinstance(t, str) and any(map(str.isalpha, t)) for t in series]
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "position_share": 0.0}, index=range(len(series)))
            places = np.flatnonzero(lettered)
            texts = [t.encode("utf-8", "replace") for t, ok in zip(series, lettered) if ok]
            if not net.languages:
                out.loc[places, "lang_pred"] = None
            else:
                for part in text_slices(texts, 1_000_000):
                    probs, share = pooled_probabilities(net, texts[part])
                    best, rows = probs.argmax(axis=1), np.arange(len(probs))
                    at = places[part]
                    out.loc[at, "lang_pred"] = np.array(net.languages, object)[best]
                    out.loc[at, "score"] = np.clip(probs[rows, best], 0, 1)
                    out.loc[at, "position_share"] = share[rows, best]
            yield out

    found = F.pandas_udf(predict, schema)(F.col("text"))
    kept = [c for c in documents.columns if c not in schema.names and c != "_language"]
    return documents.select(*kept, found.alias("_language")).select(*kept, "_language.*")
