"""Exact top-k search by inner product with a three-phase uniform threshold.

A score is the sum of partial scores over slices of the vector.  Phase one takes
the leaders of every slice's score list and scores them in full; the k-th best
is a cutoff that the true answer cannot lie below.  To reach the cutoff, a
vector must have at least an equal part of it in some slice: phase two collects
only those.  Phase three scores them in full and keeps the best.

Queries and candidates are compared in blocks of bounded size; a task holds one
block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.llm.frames import checkpointed

#: Queries compared with a block of candidates at a time, which bounds the scores held.
QUERIES_AT_ONCE = 128
#: Scores beyond the range of a long become its ends.
LARGEST = 2**63 - 1
_RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component x of ``embedding`` as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _whole(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same numbers, as Python's unbounded ones where sums of products could exceed what a double holds exactly."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2.0**53:
        return a, b
    return tuple(np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b))


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best entries, ties to smaller ids."""
    order = np.lexsort((vec, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked, "left") < k]


def _search(queries: pd.DataFrame, found: pd.DataFrame, k: int, slices: int) -> pd.DataFrame:
    """Best ``k`` candidates of one block for each query of one block.

    With a column ``cutoff`` only candidates that reach it count (phases two and
    three); without one, only the leaders of each slice do (phase one).
    """
    parts = []
    if len(queries) and len(found):
        width = max(map(len, [*queries["vector"], *found["found"]]))
        wanted, given = _whole(_matrix(queries["vector"], width), _matrix(found["found"], width))
        asked, ids = queries["vec_id"].to_numpy(), found["found_id"].to_numpy()
        cuts = np.linspace(0, width, slices + 1).astype(int)
        for at in range(0, len(asked), QUERIES_AT_ONCE):
            some = slice(at, at + QUERIES_AT_ONCE)
            partial = np.stack([wanted[some, a:b] @ given[:, a:b].T for a, b in zip(cuts, cuts[1:])])
            if "cutoff" in queries:
                cutoff = queries["cutoff"].to_numpy()[some]
                q, c = np.nonzero((partial * slices >= cutoff[:, None]).any(axis=0))
                score = partial[:, q, c].sum(axis=0)
                keep = (score >= cutoff[q]) & (asked[some][q] != ids[c])
            else:
                lead = min(k + 1, len(ids))
                top = np.argpartition(-partial, lead - 1, axis=2)[:, :, :lead]
                q, c = np.divmod(np.unique(top + np.arange(top.shape[1])[:, None] * len(ids)), len(ids))
                score = partial[:, q, c].sum(axis=0)
                keep = asked[some][q] != ids[c]
            q, c, score = q[keep], c[keep], score[keep]
            best = _best(q, ids[c], score, k)
            parts.append(pd.DataFrame({"query_id": asked[some][q[best]], "vec_id": ids[c[best]], "score": np.clip(score[best], -LARGEST, LARGEST).astype("int64")}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int = 5, slices: int = 2, block: int = 8192) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` (whole numbers as doubles); a
    candidate with the query's own id doesn't count.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates gets all of them.
    Repeated rows count once.  Only row counts reach the driver.
    """
    queries = checkpointed(queries.select("vec_id", "vector").dropDuplicates(["vec_id"]))
    candidates = checkpointed(candidates.select(F.col("vec_id").alias("found_id"), F.col("vector").alias("found")).dropDuplicates(["found_id"]))
    query_blocks, blocks = (max(1, -(-df.count() // block)) for df in (queries, candidates))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    in_block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    given = candidates.withColumn("c", in_block("found_id", blocks)).withColumn("q", numbers(query_blocks)).groupBy("q", "c")

    def searched(asked: DataFrame) -> DataFrame:
        spread = asked.withColumn("q", in_block("vec_id", query_blocks)).withColumn("c", numbers(blocks)).groupBy("q", "c")
        return spread.cogroup(given).applyInPandas(lambda a, b: _search(a, b, k, slices), _RESULT)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(by_score))
    # with fewer than k leaders there is no cutoff, and every candidate counts
    leaders = ranked(searched(queries)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    limited = queries.join(checkpointed(leaders), "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(-LARGEST)))
    return ranked(searched(limited)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
