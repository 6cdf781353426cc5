"""Run-to-run alignment of tool paths."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks

AXES = ["x", "y", "z"]
PAIR = ["design_id", "run_a", "run_b"]
STRETCHES_PER_PART = 8      # points are matched less well where parts meet, so parts are longer than stretches


def path_points(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, robot: str = "1") -> DataFrame:
    """Every instant at which x, y and z of one arm were read, with its ``stretch``.

    A run of ``n`` points is cut into about ``4 * sqrt(n)`` stretches of equal
    time, numbered from 0.  The run's bounds reach its rows through a summary
    per time block, so a long run is split across tasks.
    """
    run = ["design_id", "run_uuid"]
    values = [F.min(F.when(F.col("field") == a, F.col("value"))).alias(a) for a in AXES]
    points = readings.where(F.col("robot_id") == robot).groupBy(*run, "time").agg(*values).dropna(subset=AXES)
    points = blocks.add_block(points, layout.block_us)
    whole = Window.partitionBy(*run)
    bounds = points.groupBy(*run, blocks.BLK).agg(
        F.min(blocks.US).alias("s"), F.max(blocks.US).alias("e"), F.count(F.lit(1)).alias("n"))
    bounds = bounds.select(*run, blocks.BLK, F.min("s").over(whole).alias("_start"),
                           (F.max("e").over(whole) - F.min("s").over(whole) + 1).alias("_span"),
                           F.ceil(4 * F.sqrt(F.sum("n").over(whole))).alias("_stretches"))
    stretch = F.floor((F.col(blocks.US) - F.col("_start")) / F.col("_span") * F.col("_stretches")).cast("int")
    return points.join(bounds, [*run, blocks.BLK]).select(*run, "time", *AXES, stretch.alias("stretch"))


def warping_path(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of row numbers that align ``a`` with ``b`` at the least total distance.

    The path runs from both first to both last rows and leaves none out.
    """
    cost = np.full((len(a) + 1, len(b) + 1), np.inf)
    cost[0, 0] = 0.0
    for i, point in enumerate(a, 1):
        distance = np.sqrt(((b - point) ** 2).sum(axis=1))
        so_far = np.cumsum(distance)
        from_above = distance + np.minimum(cost[i - 1, :-1], cost[i - 1, 1:])
        # the cheapest of coming from above here or earlier in this row
        cost[i, 1:] = so_far + np.minimum.accumulate(from_above - so_far)
    i, j = len(a), len(b)
    path = []
    while i > 0 and j > 0:
        path.append((i - 1, j - 1))
        back = [(i - 1, j - 1), (i - 1, j), (i, j - 1)]
        i, j = back[int(np.argmin([cost[step] for step in back]))]
    return path[::-1]


def _match_stretches(pdf: pd.DataFrame) -> pd.DataFrame:
    """Number the parts that two runs have in common, from their stretches' mean positions."""
    a, b = (pdf[pdf.side == side].sort_values("stretch") for side in "ab")
    steps, parts, last = -1, {}, (-1, -1)
    for i, j in warping_path(a[AXES].to_numpy(), b[AXES].to_numpy()):
        steps += i != last[0] and j != last[1]      # parts may only be cut where both runs move on
        parts[("a", i)] = parts[("b", j)] = steps // STRETCHES_PER_PART
        last = (i, j)
    both = pd.concat([a, b])
    order = [("a", i) for i in range(len(a))] + [("b", j) for j in range(len(b))]
    return both.assign(part=[parts[key] for key in order])[[*PAIR, "side", "run_uuid", "stretch", "part"]]


def _match_points(pdf: pd.DataFrame) -> pd.DataFrame:
    a, b = (pdf[pdf.side == side].sort_values("time") for side in "ab")
    pa, pb = a[AXES].to_numpy(), b[AXES].to_numpy()
    i, j = np.array(warping_path(pa, pb)).T
    return pd.DataFrame({
        **{c: pdf[c].iloc[0] for c in PAIR}, "time_a": a.time.to_numpy()[i], "time_b": b.time.to_numpy()[j],
        "distance_mm": np.sqrt(((pa[i] - pb[j]) ** 2).sum(axis=1))})


def dtw_run_alignment(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, robot: str = "1") -> DataFrame:
    """Point-by-point alignment of the runs that formed the same part design.

    Every run is compared with the first run of its design by dynamic time
    warping, which evens out different paces and pauses.  One row per matched
    pair of points with their times and distance; each point of both runs
    has at least one partner.

    The mean positions of the runs' stretches are aligned first.  That cuts
    both runs into parts which belong together, and all points are then
    aligned part by part, in separate tasks.  ``readings`` have parsed times
    and a ``design_id``; pass plausible ones, as a spike has no partner.
    """
    points = path_points(readings, layout, robot).checkpoint(eager=True)
    means = points.groupBy("design_id", "run_uuid", "stretch").agg(*[F.avg(a).alias(a) for a in AXES], F.min("time").alias("_t"))
    runs = means.groupBy("design_id", "run_uuid").agg(F.min("_t").alias("_t"))
    first = F.first("run_uuid").over(Window.partitionBy("design_id").orderBy("_t", "run_uuid"))
    pairs = runs.select("design_id", first.alias("run_a"), F.col("run_uuid").alias("run_b")).where("run_a != run_b")
    sides = F.inline(F.array(F.struct(F.lit("a").alias("side"), F.col("run_a").alias("run_uuid")),
                             F.struct(F.lit("b").alias("side"), F.col("run_b").alias("run_uuid"))))
    keys = "design_id long, run_a string, run_b string, "
    parts = pairs.select(*PAIR, sides).join(means.drop("_t"), ["design_id", "run_uuid"]).groupBy(*PAIR).applyInPandas(
        _match_stretches, keys + "side string, run_uuid string, stretch int, part int")
    return points.join(parts, ["design_id", "run_uuid", "stretch"]).groupBy(*PAIR, "part").applyInPandas(
        _match_points, keys + "time_a timestamp, time_b timestamp, distance_mm double")
