"""Near-duplicate vectors by products of int8 codes with proven error bounds.

Every vector is scaled to length 1 and rounded to int8 codes times a step of its
own.  Its rounding error is a vector of known length, so the product of two
codes tells their cosine to within a bound.  Vectors are dealt into blocks, and a
task multiplies the codes of two blocks.  Most pairs are settled by the bound
alone, one way or the other; only vectors with an unsettled pair then travel in
full precision, to the same tiles, where just those pairs are computed again.

A tile returns one row for each linked vector, never the pairs themselves: the
number of its links and one member of its group, which is enough to count links
and to connect groups however dense they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.components import component_labels
from forgeline.llm.frames import checkpointed

#: Rows of a tile multiplied at a time, which bounds the products held.
ROWS_AT_ONCE = 256
#: Pairs computed again at a time.
PAIRS_AT_ONCE = 65536
#: Dimensions whose products of int8 codes add up exactly in single precision.
EXACT_WIDTH = 1024
#: Room for the rounding of double arithmetic.
SLACK = 1e-9
_CODED = "node long, size long, code binary, step double, error double"
_FOUND = "i int, j int, node long, links long, linked_to long, unsettled boolean"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow at any magnitude."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their steps, and the lengths of the rounding errors."""
    step = np.abs(unit).max(axis=1) / 127
    code = np.rint(unit / step[:, None]).astype(np.int8)
    return code, step, np.linalg.norm(unit - code * step[:, None], axis=1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [quantised(unit_rows(np.array([v], np.float64))) for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("node"), batch.column("size"), pa.array([code.tobytes() for code, _, _ in rows], pa.binary()),
            pa.array([step[0] for _, step, _ in rows], pa.float64()), pa.array([error[0] for _, _, error in rows], pa.float64()),
        ], ["node", "size", "code", "step", "error"])


def _code_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of int8 codes held as single-precision numbers."""
    if a.shape[1] <= EXACT_WIDTH:
        return a @ b.T
    return sum((a[:, at : at + EXACT_WIDTH] @ b[:, at : at + EXACT_WIDTH].T).astype(np.float64) for at in range(0, a.shape[1], EXACT_WIDTH))


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked positions; ``root`` names the smallest position of every group."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _tile(key: tuple, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between two blocks, or within one.

    Without a column ``vector`` pairs settled by their bound are linked and the
    others marked; with it, just the others are decided, in full precision.
    """
    i, j = key
    rows = rows.sort_values(["block", "node"], ignore_index=True)
    width = max(map(len, rows["code"]))
    codes = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in rows["code"]), np.int8).reshape(-1, width).astype(np.float32)
    step, room, size = rows["step"].to_numpy(), 1 + rows["error"].to_numpy(), rows["size"].to_numpy()
    full = None
    if "vector" in rows:
        full = np.zeros((len(rows), width))
        for row, vector in zip(full, rows["vector"]):
            row[: len(vector)] = vector
        full = unit_rows(full)
    first = int((rows["block"] == i).sum())
    others = 0 if i == j else first     # where the second block starts
    links, root, unsettled = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.zeros(len(rows), bool)
    if others == len(rows):
        return pd.DataFrame(columns=["i", "j", "node", "links", "linked_to", "unsettled"])
    # the least product that can belong to a link, for every row
    least = (threshold + 1 - room * room[others:].max() - SLACK) / (step * step[others:].max())
    for at in range(0, first, ROWS_AT_ONCE):
        some = slice(at, min(at + ROWS_AT_ONCE, first))
        product = _code_products(codes[some], codes[others:])
        a, b = np.nonzero(product >= np.maximum(least[some], 0)[:, None].astype(np.float32) * np.float32(1 - 1e-6))
        near = product[a, b]
        a, b = a + at, b + others
        near, bound = near * step[a] * step[b], room[a] * room[b] - 1 + SLACK
        possible = (near + bound >= threshold) & (a < b)
        a, b, sure = a[possible], b[possible], (near - bound >= threshold)[possible]
        if full is None:
            unsettled[a[~sure]] = unsettled[b[~sure]] = True
            a, b = a[sure], b[sure]
        else:
            a, b = a[~sure], b[~sure]
            parts = [slice(p, p + PAIRS_AT_ONCE) for p in range(0, len(a), PAIRS_AT_ONCE)]
            linked = np.concatenate([np.einsum("pd,pd->p", full[a[p]], full[b[p]]) >= threshold for p in parts] or [np.zeros(0, bool)])
            a, b = a[linked], b[linked]
        np.add.at(links, a, size[b])
        np.add.at(links, b, size[a])
        _connect(root, a, b)
    node = rows["node"].to_numpy()
    told = (links > 0) | unsettled
    return pd.DataFrame({"i": i, "j": j, "node": node[told], "links": links[told], "linked_to": node[root[told]], "unsettled": unsettled[told]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, block: int = 8192) -> DataFrame:
    """Count the near duplicates of every vector and group those that are linked.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Two
    vectors are linked if their cosine is at least ``threshold`` (over 0).  Returns
    one row per ``vec_id`` with ``n_links``, the vectors linked directly,
    ``component_id``, the smallest ``vec_id`` reachable through links, and
    ``kept``, true for that smallest one.

    Vectors that are null, zero or hold a null or non-finite component are linked
    with nothing.  A shorter vector counts as ending in zeros.  Rows that repeat a
    ``vec_id`` count once, with the largest of their vectors.  Equal vectors are
    merged before the search.  An empty table gives an empty result.

    The number of products grows with the square of the different vectors; what is
    shuffled for it is one byte per component for every block of ``block`` vectors.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    given = checkpointed(vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding")).select(
        "vec_id", F.when(sound, F.transform("embedding", lambda x: x.cast("double"))).alias("vector")))
    merged = checkpointed(given.where(F.col("vector").isNotNull()).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("size")))
    blocks = max(1, -(-merged.count() // block))
    block_of = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")

    tiles = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    coded = checkpointed(merged.select("node", "size", "vector").mapInArrow(_coded, _CODED))
    spread = coded.withColumn("block", block_of).withColumn("other", tiles).select(
        "*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")
    settled = checkpointed(_by_tile(spread, threshold))
    again = settled.where("unsettled").select("i", "j", "node").join(coded, "node").join(merged.select("node", "vector"), "node")
    decided = checkpointed(_by_tile(again.withColumn("block", block_of), threshold))

    found = settled.union(decided).where("links > 0")
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("linked_to").alias("b")))
    groups = merged.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(labels, "node", "left").select(
        F.col("vector"), (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return given.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _by_tile(rows: DataFrame, threshold: float) -> DataFrame:
    compare: Callable[[tuple, pd.DataFrame], pd.DataFrame] = lambda key, tile: _tile(key, tile, threshold)
    return rows.groupBy("i", "j").applyInPandas(compare, _FOUND)
