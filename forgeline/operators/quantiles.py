"""Exact per-group percentiles without holding a group in one task.

The p-th percentile with linear interpolation needs the values at two
ranks of each group.  Instead of sorting a group (or keeping a map of its
values), every wanted rank is narrowed down by histogram refinement: the
group's current value range is cut into ``buckets`` equal slices, one
grouped count per (target, slice) locates the slice that holds the rank,
and the next round looks only inside that slice, whose value span is at
most a ``buckets``-th of the last one, so every open rank settles after
finitely many rounds.  Each round is an ordinary
aggregate with map-side partial counts over the rows still in range, so the
data shrinks by about the bucket count per round; a target is settled when
its slice holds one distinct value or few enough rows to rank them in a
bounded window.

The ranges to look through are broadcast, so the values stay where they are.  If
there are too many groups for that, the rows of a group carry a salt and the
ranges are joined to them on group and salt, so one large group is still looked
through by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Ranges of at most so many groups are broadcast.
MOST_BROADCAST = 100_000


def _within(vals: DataFrame, ranges: DataFrame, keys: Sequence[str], salts: int) -> DataFrame:
    """Values of each group with every range, from ``L`` to ``U``, that holds them."""
    others = [c for c in ranges.columns if c not in keys]
    per_group = ranges.groupBy(*keys).agg(F.collect_list(F.struct(*others)).alias("_ranges"))
    if per_group.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        met = vals.join(F.broadcast(per_group), list(keys))
    else:
        every_salt = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("_salt")
        met = vals.join(per_group.select("*", every_salt), [*keys, "_salt"])
    holding = F.filter("_ranges", lambda r: (F.col("_v") >= r["L"]) & (F.col("_v") <= r["U"]))
    return met.select(*keys, "_v", F.inline(holding))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    buckets: int = 4096,
    small: int = 4096,
    salts: int = 32,
) -> DataFrame:
    """One row per group of ``keys`` with ``p_<i>`` for every ``qs[i]`` and ``n``.

    ``n`` counts the group's values.  Null and NaN values are ignored; a group
    without values yields nulls.  The result equals the interpolated percentile
    at position ``(n - 1) * q`` of the sorted values.
    """
    keys = list(keys)
    found = F.when(~F.isnan(value), F.col(value))
    vals = df.select(*keys, found.alias("_v"), (F.monotonically_increasing_id() % salts).alias("_salt"))
    vals = vals.checkpoint(eager=True)
    # infinite values are counted apart, and the search goes through the finite ones
    infinite = float("inf")
    finite = F.when(F.abs("_v") < infinite, F.col("_v"))
    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"), F.min(finite).alias("_lo"), F.max(finite).alias("_hi"),
        F.count(F.when(F.col("_v") == -infinite, 1)).alias("_below"), F.count(finite).alias("_finite"))
    vals = vals.where(F.abs("_v") < infinite)
    targets = []
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo_rank = F.floor(pos).cast("long")
        hi_rank = F.least(lo_rank + 1, F.col("_n") - 1)
        for side, rank in (("a", lo_rank), ("b", hi_rank)):
            targets.append(F.struct(F.lit(i).alias("qi"), F.lit(side).alias("side"), rank.alias("rank"),
                                    (pos - lo_rank).alias("frac")))
    state = stats.select("*", F.explode(F.array(*targets)).alias("_t")).select(
        *keys, "_n", F.col("_t.qi").alias("qi"), F.col("_t.side").alias("side"), F.col("_t.frac").alias("frac"),
        F.col("_lo").alias("L"), F.col("_hi").alias("U"), (F.col("_t.rank") - F.col("_below")).alias("r"),
        F.when(F.col("_n") == 0, None).when(F.col("_t.rank") < F.col("_below"), F.lit(-infinite)).when(F.col("_t.rank") >= F.col("_below") + F.col("_finite"), F.lit(infinite))
        .when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("answer"),
    ).checkpoint(eager=True)

    tkeys = [*keys, "qi", "side"]
    while True:
        open_t = state.where(F.col("answer").isNull() & (F.col("_n") > 0))
        if open_t.isEmpty():
            break
        # targets that look through one range share its counts
        ranges = open_t.select(*keys, "L", "U").distinct()
        rows = _within(vals, ranges, keys, salts)
        scale = F.when(F.col("U") - F.col("L") == infinite, 0.5).otherwise(1.0)      # a range wider than the largest number
        low = F.col("L") * scale
        slice_ = F.least(F.floor((F.col("_v") * scale - low) / (F.col("U") * scale - low) * F.lit(buckets)).cast("long"),
                         F.lit(buckets - 1))
        counts = rows.groupBy(*keys, "L", "U", slice_.alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
        w = Window.partitionBy(*keys, "L", "U").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        hit = counts.join(open_t.select(*tkeys, "L", "U", "r"), [*keys, "L", "U"]).where(
            (F.col("_before") <= F.col("r")) & (F.col("r") < F.col("_before") + F.col("_c")))
        hit = hit.select(*tkeys, F.col("_bmin").alias("L2"), F.col("_bmax").alias("U2"),
                         (F.col("r") - F.col("_before")).alias("r2"), F.col("_c").alias("c2")).checkpoint(eager=True)
        # slices small enough are ranked directly, inside a window of at most `small` rows
        few = hit.where((F.col("c2") <= small) & (F.col("L2") != F.col("U2")))
        ranked = _within(vals, few.select(*tkeys, F.col("L2").alias("L"), F.col("U2").alias("U"), "r2"), keys, salts)
        wr = Window.partitionBy(*tkeys).orderBy("_v")
        exact = ranked.withColumn("_k", F.row_number().over(wr) - 1).where(F.col("_k") == F.col("r2")).select(
            *tkeys, F.col("_v").alias("_exact"))
        upd = hit.join(exact, tkeys, "left").select(
            *tkeys, "L2", "U2", "r2",
            F.coalesce(F.col("_exact"), F.when(F.col("L2") == F.col("U2"), F.col("L2"))).alias("a2"))
        state = state.join(upd, tkeys, "left").select(
            *keys, "_n", "qi", "side", "frac",
            F.coalesce("L2", "L").alias("L"), F.coalesce("U2", "U").alias("U"), F.coalesce("r2", "r").alias("r"),
            F.coalesce("answer", "a2").alias("answer"),
        ).checkpoint(eager=True)

    pairs = state.groupBy(*keys, "_n", "qi").agg(
        F.max("frac").alias("frac"), F.max(F.when(F.col("side") == "a", F.col("answer"))).alias("_a"),
        F.max(F.when(F.col("side") == "b", F.col("answer"))).alias("_b"))
    interp = F.when((F.col("_a") == F.col("_b")) | (F.col("frac") == 0), F.col("_a")).otherwise(
        (F.lit(1.0) - F.col("frac")) * F.col("_a") + F.col("frac") * F.col("_b"))
    return pairs.groupBy(*keys).agg(
        *[F.max(F.when(F.col("qi") == i, interp)).alias(f"p_{i}") for i in range(len(qs))], F.max("_n").alias("n"))
