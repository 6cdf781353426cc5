"""The corpus queries over whole tables: columns, folds and thresholds."""

import zlib

import pytest

from forgeline.llm import queries

FOLDS = {queries.document_languages: (4, 2, None), queries.document_quality: (5, 0, 0.3), queries.document_toxicity: (3, 1, 0.7)}


@pytest.mark.parametrize("query", FOLDS, ids=lambda q: q.__name__)
def test_folds_and_thresholds(spark, data_root, query):
    folds, own, threshold = FOLDS[query]
    rows = query(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == own) and 0 <= r.score <= 1
        assert threshold is None or r.predicted == int(r.score >= threshold)


def test_mix_is_in_training_order(spark, data_root):
    rows = queries.mixed_documents(spark, f"{data_root}/sf0.001").collect()
    taken = [r for r in rows if r.moments]
    assert rows[: len(taken)] == taken and [r.moments[0] for r in taken] == sorted(r.moments[0] for r in taken)
    assert all(r.taken == len(r.moments) * r.size <= 2 * r.size and r.moments == sorted(r.moments) for r in rows)


COLUMNS = {
    queries.page_texts: ("pages", "page_id url text n_chars"),
    queries.near_duplicate_documents: ("documents", "doc_id fingerprint component_id"),
    queries.exact_duplicate_documents: ("documents", "doc_id keep_id group_size kept text_sha256"),
    queries.near_duplicate_embeddings: ("embeddings", "vec_id n_links component_id kept"),
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_one_row_for_each_row(spark, data_root, query):
    table, columns = COLUMNS[query]
    found = query(spark, f"{data_root}/sf0.001")
    assert set(columns.split()) <= set(found.columns)
    assert found.count() == spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").count()
