"""The corpus operators applied to whole tables, with their production settings.

Every function takes a session and a data folder, reads
``<data_dir>/<table>.parquet`` and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm import exact_dedup, html_text, language_id, license_scan, mixing, packing, quality, simhash_dedup, source_audit, toxicity, vector_clusters, vector_dedup, vector_search
from forgeline.llm.frames import id_fold
from forgeline.sources.tables import read_table

#: Every so many ids, a vector serves as a query.
QUERY_EVERY = 50


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_fold("doc_id", 4) == 2
    model = language_id.fit_language_model(documents.where(~held_out))
    return language_id.predict_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "position_share"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, max_bits=3)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches among all embeddings for every fiftieth one."""
    vectors = vector_search.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_k_search(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = id_fold("doc_id", 5) == 0
    scored = quality.score_quality(documents.select("doc_id", "text"), quality.fit_quality_model(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens made of all documents."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), capacity=4096)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, and when.

    ``moments`` has the training position of each copy, from 0 to 1.  Rows are
    in the order in which training first meets them; those left out come last.
    """
    plan = mixing.mix_plan(read_table(spark, data_dir, "documents"))
    taken = plan.select("doc_id", "size", "source_size", "target", (F.size("moments") * F.col("size")).alias("taken"), "moments")
    return taken.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = id_fold("doc_id", 3) == 1
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity.fit_toxicity_model(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.9."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, after ten rounds with eight centroids."""
    return vector_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"), k=8, rounds=10, scale=1024, width=64, seed=3)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ, and by which terms."""
    return source_audit.audit_sources(read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200)
