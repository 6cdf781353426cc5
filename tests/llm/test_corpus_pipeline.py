"""The stages from documents to packed sequences.  All texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forgeline.llm import language_id, packing

WORDS = {
    "en": "the and of with that this from which have would about there people other".split(),
    "de": "der und nicht eine werden auch durch zwischen für über schön möchte groß".split(),
    "fr": "les est dans pour qui sur avec être fait même après très où français déjà".split(),
}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def text(lang, seed, words=40):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=words))


@pytest.fixture
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return Tokenizer.from_file(corpus_pipeline.tokenizer_file())


def table(spark, rows):
    """Documents with two columns more, whose names the stages use for columns of their own."""
    return spark.createDataFrame([(i, t, lang, source, None, f"size {i}", f"score {i}") for i, t, lang, source in rows], COLUMNS)


def test_language_stage_drops_texts_without_a_prevailing_language(spark, monkeypatch):
    network = language_id.train_network([text(lang, i).encode() for lang in WORDS for i in range(60)], [lang for lang in WORDS for _ in range(60)], rounds=80, batch=64)
    monkeypatch.setattr(language_id, "fit_language_model", lambda docs: network)
    monkeypatch.setattr(corpus_pipeline, "LEAST_PROBABILITY", 0.6)
    mixed = " ".join(text(lang, i, 12) for i in range(9) for lang in WORDS)
    rows = [(0, text("en", 99), "en", "a"), (1, mixed, "en", "a"), (2, None, "en", "a"), (3, "12 !", None, None), (4, "of für", None, "a"), (5, text("de", 99), "en", "b")]
    docs = table(spark, rows)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.size, r.score) for r in kept.collect()} == {(i, f"size {i}", f"score {i}") for i in (0, 4, 5)}


def test_phases_follow_the_stored_order(spark, tmp_path):
    spark.range(1000).selectExpr("id", "999 - id as place", "'own' as phase").repartition(5).orderBy("place").write.parquet(f"{tmp_path}/sorted")
    rows = packing.stored_in_phases(spark.read.parquet(f"{tmp_path}/sorted"), 4).collect()
    assert sorted((r.place, r.phase) for r in rows) == [(i, i // 250) for i in range(1000)]


def test_sequences_follow_the_phases(documents, tokenizer):
    texts = [text("en", i, 1 + i % 50) for i in range(200)]
    docs = documents(texts).selectExpr("*", "cast(doc_id % 3 as int) as moment")
    rows = packing.pack_documents(docs, corpus_pipeline.tokenizer_file(), capacity=64, phase="moment").collect()
    own = [{r.sequence_id for r in rows if r.doc_id % 3 == phase} for phase in range(3)]
    assert max(own[0]) < min(own[1]) and max(own[1]) < min(own[2])
    assert sorted(set.union(*own)) == list(range(sum(map(len, own))))
    assert all(n <= 64 for n in sum((Counter({r.sequence_id: r.length}) for r in rows), Counter()).values())


def test_every_stage_leaves_its_mark(spark, tmp_path, tokenizer):
    rows = [(i, text(lang, i, 60), lang, "a" if i % 3 else "b") for i, lang in enumerate(["en", "de", "fr"] * 30)]
    long_text = text("en", 7, 5000)
    rows += [(100, None, "en", "a"), (101, "?? 12", None, None), (102, rows[0][1], "en", "a"), (103, long_text, "en", "a"), (104, long_text + " people", "en", "a")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts, found = {i: t for i, t, _, _ in rows}, {r.doc_id for r in packed}
    assert not found & {100, 101}                           # no language
    assert 0 not in found                                   # equal to 102
    assert 104 not in found                                 # nearly equal to 103
    copies = Counter(r.doc_id for r in packed if r.piece == 0)
    assert len(set(copies.values())) > 1                    # sources are repeated to meet their targets
    pieces = {(r.doc_id, r.piece): r.ids for r in packed}
    for doc_id in found:
        ids = [x for piece in range(sum(d == doc_id for d, _ in pieces)) for x in pieces[doc_id, piece]]
        assert ids == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_pipeline_of_an_empty_table(spark, tmp_path, tokenizer):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
