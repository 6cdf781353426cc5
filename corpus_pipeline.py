"""From raw documents to packed training sequences.

Each stage of :data:`STAGES` takes what the one before it kept.  ``run`` applies
them to the ``documents`` table; between two stages the documents are written as
a Parquet table in the cluster's shared folder, so a lost executor never sets
the pipeline back by more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm import exact_dedup, language_id, mixing, packing, simhash_dedup
from forgeline.llm.queries import tokenizer_file
from forgeline.sources.store import shared_dir
from forgeline.sources.tables import read_table


#: A text of at least so many characters must be in one language with this probability.
JUDGED_LENGTH, LEAST_PROBABILITY = 100, 0.4
#: Parts of the training order that are packed one after another.
PHASES = 64


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language the network knows.

    These are null texts, texts without a letter, and texts in which no language
    prevails.  Texts too short to judge stay.  Without any labelled document no
    language is known, and every text with a letter stays.
    """
    own = {c: f"_own_{c}" for c in ("lang_pred", "score", "position_share") if c in docs.columns}
    judged = language_id.predict_language(docs.withColumnsRenamed(own), language_id.fit_language_model(docs))
    unclear = (F.length("text") >= JUDGED_LENGTH) & (F.col("score") < LEAST_PROBABILITY)
    known = F.col("lang_pred").isNull() | (F.col("lang_pred") != language_id.UNDETERMINED) & ~unclear
    return judged.where(known).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    hashed = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    # a row that is repeated whole has its id and text in common with the kept one
    return hashed.join(kept, ["doc_id", "text_sha256"], "left_semi").dropDuplicates(["doc_id", "text_sha256"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = simhash_dedup.near_duplicate_groups(docs, words=3, max_bits=3)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' targets, in training order."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 4096 token ids that follow the training order."""
    return packing.pack_documents(packing.stored_in_phases(docs, PHASES), tokenizer_file(), capacity=4096, with_ids=True, phase="phase")


STAGES = [
    ("language id", keep_known_languages),
    ("exact dedup", drop_exact_duplicates),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces with their token ids."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
