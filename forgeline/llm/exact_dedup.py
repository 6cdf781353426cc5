"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own bytes say so, and each chunk gets a short
identifier; the ordered list of identifiers is the text's recipe.  Texts are
equal exactly if their recipes are, provided that no two different chunks share
an identifier.  That is verified by comparing the contents of the chunks that
share one.  Only these move, with few others: a bitmap of fixed size tells which
identifiers can't be among the repeated ones.  All later work uses recipes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.frames import checkpointed, text_slices

#: A cut follows where the top bits of a hash of eight bytes are all zero: every 4096 bytes on average.
CUT_BITS = 12
#: Stretches without a cut, such as one repeated letter, are cut at this length.
LONGEST_CHUNK = 1 << 16
#: Repeated identifiers are marked in a bitmap of 2 to this power bits: 8 MB, however many there are.
MARK_BITS = 26
#: Bits of one row of the bitmap while Spark puts it together.
_ROW_BITS = 1 << 15
#: Texts are cut in runs of about so many bytes, so that a task holds few chunks.
_CUT_TOGETHER = 4_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text into chunks that depend on nothing but its bytes; an empty text has none."""
    if len(text) < 16:
        return [text] if text else []
    bytes8 = np.lib.stride_tricks.as_strided(np.frombuffer(text, "<u8", 1), (len(text) - 7,), (1,))
    cuts = np.flatnonzero((bytes8 * _MULTIPLIER) >> np.uint64(64 - CUT_BITS) == 0) + 8
    out, start = [], 0
    for end in [*cuts.tolist(), len(text)]:
        while end - start > LONGEST_CHUNK:
            out.append(text[start : start + LONGEST_CHUNK])
            start += LONGEST_CHUNK
        if end > start:
            out.append(text[start:end])
            start = end
    return out


def _identifier(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _recipes(texts: DataFrame, size: int) -> DataFrame:
    def cook(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "row": batch["row"],
                "text_sha256": [hashlib.sha256(t).hexdigest() for t in batch["body"]],
                "recipe": [[_identifier(c, size) for c in chunks(t)] for t in batch["body"]],
            })

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(cook, f"doc_id {kind}, row long, text_sha256 string, recipe array<binary>")


def _marks(identifiers: DataFrame) -> np.ndarray:
    """Bitmap, as bytes, of the places of all ``identifiers``: see :func:`_place`."""
    place = F.conv(F.hex(F.substring("identifier", 1, 4)), 16, 10).cast("long") % (1 << MARK_BITS)
    rows = identifiers.select(F.floor(place / _ROW_BITS).alias("row"), (place % _ROW_BITS).alias("bit"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row, bits in rows.groupBy("row").agg(F.bitmap_construct_agg("bit")).collect():
        marks[row * _ROW_BITS // 8 : (row + 1) * _ROW_BITS // 8] = np.frombuffer(bits, np.uint8)
    return marks


def _place(identifier: bytes) -> int:
    """Bit of an identifier, which it may share with others."""
    return int.from_bytes(identifier[:4], "big") % (1 << MARK_BITS)


def _clash(texts: DataFrame, recipes: DataFrame, size: int) -> bool:
    """Whether two different chunks share an identifier.

    Only contents whose identifier occurs more than once are compared.
    """
    repeated = checkpointed(recipes.select(F.explode("recipe").alias("identifier")).groupBy("identifier").count().where("count > 1").select("identifier"))
    shared = texts.sparkSession.sparkContext.broadcast(_marks(repeated))

    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = shared.value
        for batch in batches:
            bodies = batch["body"].tolist()
            for some in text_slices(bodies, _CUT_TOGETHER):
                parts = [(_identifier(c, size), c) for text in bodies[some] for c in chunks(text)]
                may_repeat = [(i, c) for i, c in parts if marks[_place(i) >> 3] >> (_place(i) & 7) & 1]
                yield pd.DataFrame(may_repeat, columns=["identifier", "content"])

    contents = texts.select("body").mapInPandas(take_apart, "identifier binary, content binary")
    compared = contents.join(repeated, "identifier", "left_semi").groupBy("identifier", "content").agg(F.lit(1).alias("one"))
    return not compared.groupBy("identifier").count().where("count > 1").isEmpty()


def exact_duplicates(documents: DataFrame, identifier_bytes: int = 16) -> DataFrame:
    """Group the rows of ``documents`` by equal text, compared byte by byte.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` among equal texts), ``group_size``, ``kept`` and
    ``text_sha256``.  Exactly one row of each group is kept, also when a whole
    row is repeated.  Null counts as empty text.  If identifiers of
    ``identifier_bytes`` bytes clash, longer ones are drawn.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), body.alias("body"))
    recipes = checkpointed(_recipes(texts, identifier_bytes))
    while identifier_bytes < 64 and _clash(texts, recipes, identifier_bytes):
        identifier_bytes = min(64, 2 * identifier_bytes)
        recipes = checkpointed(_recipes(texts, identifier_bytes))
    groups = recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"
    )
