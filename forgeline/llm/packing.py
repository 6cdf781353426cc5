"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: from the longest piece to the shortest, each goes to the
open sequence with the least room that still holds it.  A segment tree over the
remaining room finds that sequence in logarithmic time.  Pieces of equal length
are interchangeable, so the plan is made from the number of pieces of each
length - a small table however large the corpus is - and then carried out on
the cluster.  The result is that of packing all pieces in one place.

Documents in training order can be packed phase by phase: each phase fills
sequences of its own, and those of an earlier phase have smaller numbers.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.llm.frames import text_slices
from forgeline.llm.tokens import word_tokenizer
from forgeline.sources.store import shared_dir
from forgeline.sources.tables import broadcast_if_small

#: Follows the tokens of every document.
END_OF_DOCUMENT = 1
#: Pieces of one length are numbered in so many parts, each on its own.
RANK_PARTS = 256


def stored_in_phases(table: DataFrame, phases: int, name: str = "phase") -> DataFrame:
    """Add the phase, from 0, to which each row of a sorted table belongs.

    ``table`` is read from Parquet files whose names and rows are in order, as
    Spark writes a sorted frame.  Each phase has an equal part of the rows.
    """
    placed = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    in_order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all")
    )
    phase = F.floor((F.col("_before") + F.col("_row")) * phases / F.col("_all")).cast("int")
    return placed.join(broadcast_if_small(files, 100_000), "_file").select(*(c for c in table.columns if c != name), phase.alias(name))


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, with_ids: bool = False, phase: str | None = None) -> DataFrame:
    """Tokenise whole documents and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``phase`` (the whole number in the column of that name, if
    given) and, if asked for, ``ids``.  Null counts as empty text; an empty
    document is its end mark alone.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for some in text_slices(texts, 1_000_000):      # passed on one by one, so that few ids are held
                rows = []
                for doc_id, phase, ids in zip(batch["doc_id"][some], batch["phase"][some], tokenizer.batch_ids(texts[some])):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), phase) + ((part.astype(np.int32),) if with_ids else ()))
                yield pd.DataFrame(rows, columns=names)

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, phase int"
    schema += ", ids array<int>" if with_ids else ""
    names = [f.split()[0] for f in schema.split(", ")]
    in_phase = F.coalesce(F.col(phase).cast("int"), F.lit(0)) if phase else F.lit(0)
    pieces = documents.select("doc_id", "text", in_phase.alias("phase")).mapInPandas(cut, schema)
    return pieces if phase else pieces.drop("phase")


class _Room:
    """Open sequences by remaining room: a segment tree that marks which amounts occur."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)
        self.runs: dict[int, deque] = defaultdict(deque)

    def _mark(self, room: int, change: int) -> None:
        at = room + self.size
        while at:
            self.tree[at] += change
            at //= 2

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._mark(room, -1)
        return self.runs[room].popleft()

    def tightest(self, length: int) -> int | None:
        """Least room of at least ``length``, if any."""
        at = length + self.size
        if self.tree[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.tree[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.tree[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by best-fit decreasing.

    ``counts`` has the number of pieces of each length.  A row says: of the
    pieces of ``length``, those numbered from ``rank`` go to the sequences from
    ``sequence``, one each, at ``offset``, up to the next row's ``rank``.
    """
    room, plan, opened = _Room(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = room.tightest(length)
            if gap is None:
                gap, first = capacity, opened
                many = -(-left // (capacity // length))
                opened += many
            else:
                first, many = room.take(gap)
            each = gap // length
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            for begin, count, pieces in ((first, full, each), (first + full, int(rest > 0), rest)):
                if count:
                    for nth in range(pieces):
                        plan.append((length, rank, begin, capacity - gap + nth * length))
                        rank += count
                    left -= count * pieces
                    room.add(gap - pieces * length, begin, count)
            filled = full + int(rest > 0)
            room.add(gap, first + filled, many - filled)
    return pd.DataFrame(plan, columns=["length", "rank", "sequence", "offset"], dtype="int64")


def phased_plan(counts: dict[int, dict[int, int]], capacity: int) -> pd.DataFrame:
    """The plans of all phases, in order: see :func:`best_fit_plan`.  ``counts``
    has the counts of each phase; no two phases share a sequence."""
    plans, opened = [best_fit_plan({}, capacity).assign(phase=0)], 0
    for phase, lengths in sorted(counts.items()):
        plan = best_fit_plan(lengths, capacity)
        ends = plan.groupby("length")["rank"].shift(-1).fillna(plan["length"].map(lengths)).astype("int64")
        plan["sequence"] += opened
        opened = int((plan["sequence"] + ends - plan["rank"]).max())
        plans.append(plan.assign(phase=phase))
    return pd.concat(plans, ignore_index=True)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each phase and length from 0, without gathering a length in one task."""
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    in_part = Window.partitionBy("_kind", "part").orderBy("doc_id", "piece")
    before = Window.partitionBy("_kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parted.groupBy("_kind", "part").count().select("_kind", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = parted.withColumn("nth", F.row_number().over(in_part) - 1)
    return numbered.join(counts, ["_kind", "part"]).withColumn("rank", F.col("nth") + F.col("before")).drop("part", "nth", "before")


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece``, ``length``, at least 1, and perhaps
    ``phase``; phases are packed apart and in order.  The pieces of a sequence
    follow each other from offset 0 without gaps.  Only the number of pieces per
    phase and length, at most ``capacity`` rows a phase, reaches the driver.
    """
    phase = F.col("phase") if "phase" in pieces.columns else F.lit(0)
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in pieces.groupBy(phase.alias("phase"), "length").count().collect():
        counts[r["phase"]][r["length"]] = r["count"]
    plan = phased_plan(counts, capacity)
    plan["kind"] = plan["phase"] * (capacity + 1) + plan["length"]      # pieces of one phase and length
    in_order = plan.sort_values(["kind", "rank"])[["kind", "rank", "sequence", "offset"]]
    shared = pieces.sparkSession.sparkContext.broadcast(in_order.to_numpy(np.int64))
    place = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.pandas_udf(place)
    def placed(kind: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys = shared.value
        first = np.searchsorted(keys[:, 0], kind, "left")
        last = np.searchsorted(keys[:, 0], kind, "right")
        at = np.empty(len(kind), np.int64)
        for own in kind.groupby(kind.to_numpy()).indices.values():
            a, b = first[own[0]], last[own[0]]
            at[own] = a + np.searchsorted(keys[a:b, 1], rank.iloc[own], "right") - 1
        return pd.DataFrame({"sequence_id": keys[at, 2] + rank.to_numpy() - keys[at, 1], "offset": keys[at, 3]})

    kept = [c for c in pieces.columns if c not in place.names]
    ranked = _ranked(pieces.withColumn("_kind", phase * (capacity + 1) + F.col("length")))
    return ranked.select(*kept, placed("_kind", "rank").alias("_place")).select(*kept, "_place.*")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, with_ids: bool = False, phase: str | None = None) -> DataFrame:
    """Tokenise ``documents`` and pack all of them: see :func:`token_pieces` and :func:`pack_pieces`.

    Repeated rows are each packed.  An empty table gives an empty result.
    """
    # as Parquet, token ids take less than half the room of a checkpoint
    path = f"{shared_dir(documents.sparkSession)}/pieces-{uuid.uuid4().hex}"
    token_pieces(documents, tokenizer_path, capacity, with_ids, phase).write.option("compression", "zstd").parquet(path)
    return pack_pieces(documents.sparkSession.read.parquet(path), capacity)
