"""Clusters of vectors around centroids, in whole numbers and therefore exact.

Components are turned into integers once.  In every round each batch of vectors
tabulates, for each dimension, the squared difference between every occurring
integer and every centroid; a distance is then a sum of looked-up entries.
Only the sums of every cluster, ``k`` rows, leave the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.frames import checkpointed

#: Integers are held within this range, so that every distance of up to 128 dimensions fits a long.
LARGEST = 2**27
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """``vec_id`` and ``whole``, each component x of ``embedding`` as floor(scale * x).

    Only vectors of exactly ``width`` finite components are kept.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = lambda x: F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
    return vectors.where((F.size("embedding") == width) & sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(held(x)).cast("int")).alias("whole"))


def _occurring(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The integers to tabulate for a column, and each row's place among them."""
    low = column.min()
    span = column.max() - low + 1
    if span <= 2 * len(column):
        return np.arange(low, low + span), column - low
    return np.unique(column, return_inverse=True)


def nearest_centroids(whole: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every row, the smallest at a tie, and its squared distance."""
    distances = np.zeros((len(whole), len(centroids)), np.int64)
    for column, at in zip(whole.T, centroids.T):
        values, place = _occurring(column)
        distances += ((values[:, None] - at) ** 2)[place]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(whole)), nearest]


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    k, width = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _rows(batch, width)
            if len(whole):
                member = np.eye(k)[nearest_centroids(whole, centroids)[0]]
                sums = member.T @ whole     # whole numbers below 2^53, so exact
                yield pa.RecordBatch.from_pydict({
                    "cluster": pa.array(range(k), pa.int32()), "members": pa.array(member.sum(axis=0).astype(np.int64)),
                    "total": pa.array(list(sums.astype(np.int64)), pa.list_(pa.int64()))})

    parts = vectors.select("whole").mapInArrow(totals, "cluster int, members long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("members"), *[F.sum(F.col("total")[d]) for d in range(width)])
    moved = centroids.copy()
    for cluster, members, *total in sums.collect():
        if members:
            moved[cluster] = [t // members for t in total]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, width: int = 64, seed: int = 3) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Centroids start as the ``k`` vectors whose SHA-256 of ``<seed>:<vec_id>`` is
    smallest.  A round assigns all vectors and moves each centroid to the
    rounded-down mean of its vectors.

    Returns, per vector, ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid_sha256``, a digest of the centroid's
    components.  Vectors that are null, of another width or not finite are left
    out.  A repeated row counts each time.  With fewer than ``k`` vectors there
    are as many centroids as vectors, and an empty table gives an empty result.
    Integers beyond ``LARGEST`` count as ``LARGEST``, sums beyond a long as the
    largest long.
    """
    kept = checkpointed(whole_vectors(vectors, scale, width))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "vec_id", "whole").limit(k).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    centroids = np.array([row["whole"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(kept, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_rows(batch, width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = checkpointed(kept.mapInArrow(assigned, "vec_id long, cluster int, distance long"))
    inertia = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    held = lambda total: min(int(total), 2**63 - 1)
    summary = vectors.sparkSession.createDataFrame([
        (number, held(total), held(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
        for number, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
