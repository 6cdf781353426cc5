"""Learned models: language, quality and toxicity.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from forgeline.llm import language_id, quality, toxicity
from forgeline.llm.frames import labelled_sample

WORDS = {
    "en": "the and of with that this from which have would about there people other".split(),
    "de": "der und nicht eine werden auch durch zwischen für über schön möchte groß".split(),
}
ODD = [None, "", "  \n", "123 !?", "x", "the " * 40_000]


def sentences(lang, count, seed=0, words=40):
    rng = random.Random(f"{lang}{seed}")
    return [" ".join(rng.choices(WORDS[lang], k=words)) for _ in range(count)]


@pytest.fixture(scope="module")
def language_model():
    texts = sentences("en", 60) + sentences("de", 60)
    return language_id.train_network([t.encode() for t in texts], ["en"] * 60 + ["de"] * 60, rounds=60, batch=64)


def test_language_gradients_match_differences():
    model = language_id.train_network([b"abc def " * 9, "éà ü ".encode() * 9], ["a", "b"], rounds=1)
    windows, target = np.random.default_rng(1).integers(97, 123, (5, 10)).astype(np.uint8), np.array([0, 1, 0, 1, 1])
    grads, _ = language_id._gradients(model, windows, target)
    for weights, grad in zip((model.embed, *model.gates, model.out), grads):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        kept, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = kept + step
            losses.append(language_id._gradients(model, windows, target)[1])
        weights[at] = kept
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grad[at], rel=0.02)


def test_language_of_new_texts(documents, language_model):
    texts = sentences("en", 20, seed=1) + sentences("de", 20, seed=1)
    rows = language_id.predict_language(documents(texts), language_model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en"] * 20 + ["de"] * 20
    assert all(0.5 < r.score <= 1 and r.position_share > 0.5 for r in rows)


def test_language_of_odd_texts(documents, language_model):
    frame = documents(ODD).withColumnRenamed("n_chars", "score")
    rows = language_id.predict_language(frame, language_model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["und"] * 4 and rows[5].lang_pred == "en"
    assert all(r.score == 0 for r in rows[:4])
    assert language_id.predict_language(frame.limit(0), language_model).count() == 0


def test_unlabelled_documents_keep_their_texts(spark, documents):
    frame = documents(["plain words", None, "123 !?", "schöne Wörter"])
    rows = language_id.predict_language(frame, language_id.fit_language_model(frame)).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in rows] == [(None, 0), ("und", 0), ("und", 0), (None, 0)]
    assert {r.doc_id for r in keep_known_languages(spark, frame, "").collect()} == {0, 3}


def test_quality_of_new_texts(documents):
    good, bad = sentences("en", 80), [" ".join(f"{w}%%%" for w in t.split()) for t in sentences("en", 80, seed=2)]
    model = quality.train_quality_network([t.encode() for t in good + bad], np.repeat([1, 0], 80), rounds=150)
    new = sentences("en", 10, seed=3) + [" ".join(f"{w}%%%" for w in t.split()) for t in sentences("en", 10, seed=4)]
    scores = [r.score for r in quality.score_quality(documents(new), model).orderBy("doc_id").collect()]
    assert min(scores[:10]) > 0.5 > max(scores[10:])
    odd = [r.score for r in quality.score_quality(documents(ODD), model).orderBy("doc_id").collect()]
    assert len(odd) == len(ODD) and all(0 <= s <= 1 for s in odd)


def test_quality_reads_the_end_of_a_long_text():
    model = quality.train_quality_network([b"plain words " * 20, b"%%% ### %%% " * 20] * 20, np.array([1, 0] * 20), rounds=150)
    long = b"plain words " * 5_000
    alone, spoiled = quality.quality_probabilities(model, [long, long + b"%%% ### %%% " * 5_000])
    assert spoiled < alone


def test_toxicity_of_new_texts(documents):
    clean = sentences("en", 100)
    rude = [t + " you dreadful nincompoop" for t in sentences("en", 100, seed=5)]
    model = toxicity.train_toxicity(clean + rude, np.repeat([0, 1], 100))
    new = [*sentences("en", 10, seed=6), "the " * 30_000 + "NINCOMPOOP", *ODD]
    scores = [r.score for r in toxicity.score_toxicity(documents(new), model).orderBy("doc_id").collect()]
    assert max(scores[:10]) < 0.5 < scores[10] and all(0 <= s <= 1 for s in scores)


def test_models_without_labels(documents):
    assert language_id.fit_language_model(documents([None, "abc"])).languages == ()
    assert 0 <= toxicity.toxicity_probability(toxicity.train_toxicity([], np.array([])), "abc") <= 1
    assert 0 <= quality.quality_probabilities(quality.train_quality_network([], np.array([])), [b"abc"])[0] <= 1


def test_sample_is_bounded_and_stable(spark, documents):
    docs = documents([f"text {i}" for i in range(50)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    first, again = (labelled_sample(docs.repartition(n), labels, 10) for n in (1, 5))
    assert first.equals(again) and first.groupby("label").size().max() <= 10
