"""What several corpus operators share: lineage cuts, folds and training samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.sources.store import shared_dir

#: The rows of a label are ranked in so many parts first.
LABEL_PARTS = 64


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared folder.

    Later reads come from that folder, so a lost executor costs no
    recomputation.  The folder is ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def id_fold(key: str, folds: int) -> Column:
    """Fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int, max_classes: int = 200) -> pd.DataFrame:
    """Texts to train on: at most ``per_class`` documents of each label.

    ``labels`` has ``doc_id`` and ``label``.  The choice orders each class by
    a hash of the id, so reruns agree, and touches the texts only after it is
    made.  At most ``per_class * max_classes`` ids are broadcast and as many
    texts reach the driver.  Returns ``doc_id``, ``label`` and ``text``,
    ordered by hash.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    # a label may hold most rows: each part of it is cut to size before the parts meet
    in_part, in_class = (Window.partitionBy("label", *part).orderBy("picked_by", "doc_id") for part in (["part"], []))
    chosen = (
        labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "label", order.alias("picked_by"), F.pmod(order, F.lit(LABEL_PARTS)).alias("part"))
        .withColumn("nth", F.row_number().over(in_part))
        .where(F.col("nth") <= per_class)
        .withColumn("nth", F.row_number().over(in_class))
        .where(F.col("nth") <= per_class)
        .drop("part")
        .orderBy("nth", "label")
        .limit(per_class * max_classes)
    )
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text", "picked_by").toPandas()
    return rows.sort_values(["picked_by", "doc_id"]).reset_index(drop=True)[["doc_id", "label", "text"]]


def text_slices(texts: list, limit: int) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``limit`` characters or bytes, at least one text each."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield slice(start, at)
            start, held = at, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def tiled(texts: list[bytes], tile: int, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts into rows of ``tile`` bytes, each text from a row of its own.

    Every text gets at least one row and at least ``gap`` zero bytes after it.
    Returns the rows and the number of the first row of each text.
    """
    rows = np.array([max(1, -(-(len(t) + gap) // tile)) for t in texts], np.int64)
    first = np.concatenate([[0], np.cumsum(rows)])
    flat = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, (rows * tile).tolist())), np.uint8)
    return flat.reshape(-1, tile), first[:-1]
