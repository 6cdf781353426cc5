"""Analytics over aligned samples and their kinematics.

Inputs are the frames of :mod:`forgeline.plans.pipeline`: filled samples and
the kinematics frame (both carry ``_us`` and ``_blk`` and are clustered by
run and time block).  Ordered per-run logic goes through
:mod:`forgeline.operators.blocks`; everything else is plain aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks
from forgeline.operators.kinematics import _plain_sum
from forgeline.operators.quantiles import exact_percentiles
from forgeline.operators.stats import whole_ms_between


def usable(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


# ------------------------------------------------------------ per sample


def signed_kinematics(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Signed velocity ``sv*`` and acceleration ``sa*`` along every axis."""
    pos = layout.position_channels
    return kin.select(
        "run_uuid", "time",
        *[F.col("s" + layout.speed_name(c)) for c in pos],
        *[F.col("s" + layout.accel_name(c)) for c in pos],
    )


def _norm(terms: list[Column]) -> Column:
    return F.sqrt(_plain_sum([t * t for t in terms]))


def euclidean_totals(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Vector magnitudes of signed velocity, signed acceleration and force."""
    cols = []
    for r in layout.robots:
        axes = layout.arm_channels(r, layout.position_fields)
        cols.append(_norm([F.col("s" + layout.speed_name(c)) for c in axes]).alias(f"speed_{r}"))
    for r in layout.robots:
        axes = layout.arm_channels(r, layout.position_fields)
        cols.append(_norm([F.col("s" + layout.accel_name(c)) for c in axes]).alias(f"accel_{r}"))
    for r in layout.robots:
        cols.append(_norm([F.col(c) for c in layout.arm_channels(r, layout.force_fields)]).alias(f"force_{r}"))
    return kin.select("run_uuid", "time", *cols)


def cumulative_distance(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Running distance per position channel (mm) and in total (m)."""
    disp = [f"{c}_displacement" for c in layout.position_channels]
    df = blocks.running_sums(kin, ["run_uuid"], disp)
    per_channel = [
        F.when(F.col(d).isNull(), F.lit(0.0)).otherwise(F.col(f"{d}__run")).alias(f"{c}_cumulative")
        for c, d in zip(layout.position_channels, disp)
    ]
    total = _plain_sum([F.coalesce(F.col(f"{c}_displacement__run"), F.lit(0.0)) for c in layout.distance_channels])
    return df.select("run_uuid", "time", *per_channel, (total / F.lit(1000)).alias("distance_so_far_m"))


def rolling_force_mean(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, window_ms: int = 100) -> DataFrame:
    """Trailing mean of ``f1``/``f2`` over ``(t - window, t]`` with its count."""
    look = window_ms * 1000
    df = blocks.with_halo(kin.select("run_uuid", "time", blocks.US, blocks.BLK, *[f"f{r}" for r in layout.robots]),
                          look, layout.block_us)
    w = Window.partitionBy("run_uuid", "_hblk").orderBy(blocks.US).rangeBetween(-(look - 1), 0)
    cols = []
    for r in layout.robots:
        cols += [F.avg(f"f{r}").over(w).alias(f"f{r}_mean_{window_ms}ms"),
                 F.count(f"f{r}").over(w).alias(f"f{r}_count")]
    return df.select("run_uuid", "time", "_native", *cols).where("_native").drop("_native")


def rolling_max_speed(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, window_ms: int = 1000) -> DataFrame:
    """Highest ``v1``/``v2`` over the trailing ``(t - window, t]``.

    Time is cut into slices as long as the window, which then covers its own slice
    up to ``t`` and the end of the slice before.  Both are running maxima, so a
    sample costs the same however many others lie in its window.
    """
    look, speeds = window_ms * 1000, [f"v{r}" for r in layout.robots]
    in_slice, native = Window.partitionBy("run_uuid", "_slice"), F.col("_native")
    sliced = kin.select("run_uuid", "time", blocks.US, *speeds, blocks.time_block(look).alias("_slice"))
    running = sliced.withColumns(
        {f"{v}_so_far": F.max(v).over(in_slice.orderBy(blocks.US)) for v in speeds} | {f"{v}_to_end": F.max(v).over(in_slice.orderBy(F.desc(blocks.US))) for v in speeds})
    own = F.struct(F.lit(True).alias("_native"), "_slice", F.col(blocks.US).alias("_at"), *[F.col(f"{v}_so_far").alias(v) for v in speeds])
    # what a sample and those after it reach counts in the next slice until the sample leaves the window
    leaving = F.struct(F.lit(False).alias("_native"), (F.col("_slice") + 1).alias("_slice"), (F.col(blocks.US) + look).alias("_at"),
                       *[F.col(f"{v}_to_end").alias(v) for v in speeds])
    moments = running.select("run_uuid", "time", F.explode(F.array(own, leaving)).alias("_m")).select("run_uuid", "time", "_m.*")
    still_in = in_slice.orderBy(F.desc("_at"), F.desc("_native")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    label = "1s" if window_ms == 1000 else f"{window_ms}ms"
    cols = [F.greatest(v, F.last(F.when(~native, F.col(v)), ignorenulls=True).over(still_in)).alias(f"{v}_max_{label}") for v in speeds]
    return moments.select("run_uuid", "time", "_native", *cols).where(native).drop("_native")


# ------------------------------------------------------------ idle time


def still_flag(layout: SensorLayout = DEFAULT_LAYOUT, threshold: float = 0.01) -> Column:
    """At least one arm speed known and every known one at most ``threshold``."""
    speeds = [F.col(f"v{r}") for r in layout.robots]
    any_known = speeds[0].isNotNull()
    for s in speeds[1:]:
        any_known = any_known | s.isNotNull()
    cond = any_known
    for s in speeds:
        cond = cond & F.coalesce(s <= F.lit(threshold), F.lit(True))
    return cond


def idle_periods(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, min_ms: int = 500) -> DataFrame:
    """Maximal stretches of consecutive still samples lasting ``min_ms`` or more.

    A stretch starts at a still sample whose previous sample is not still;
    every still sample then belongs to the latest start at or before it,
    found with a block-wise forward scan, and stretches are plain groups.
    """
    df = kin.select("run_uuid", "time", blocks.US, blocks.BLK, still_flag(layout).alias("_still"))
    df = blocks.previous_rows(df, ["run_uuid"], F.struct(F.col("_still").alias("s")), name="_p")
    prev_still = F.coalesce(F.col("_p__lag1").getField("s"), F.lit(False))
    df = df.withColumn("_start", F.when(F.col("_still") & ~prev_still, F.col(blocks.US)))
    df = blocks.prev_next_observation(df, ["run_uuid"], ["_start"], want_next=False)
    periods = (
        df.where("_still")
        .groupBy("run_uuid", F.col("_start__prev").alias("_sid"))
        .agg(F.min("time").alias("idle_start"), F.max("time").alias("idle_end"), F.count(F.lit(1)).alias("samples"))
    )
    span_us = F.unix_micros("idle_end") - F.unix_micros("idle_start")
    return periods.where(span_us >= F.lit(min_ms * 1000)).select(
        "run_uuid", "idle_start", "idle_end",
        whole_ms_between(F.col("idle_start"), F.col("idle_end")).alias("duration_ms"), "samples",
    )


def run_activity_split(stats: DataFrame, idle: DataFrame) -> DataFrame:
    """Idle and moving seconds of every run."""
    per_run = idle.groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("idle_periods"), F.sum("duration_ms").alias("_idle_ms")
    )
    joined = stats.select("run_uuid", "run_time").join(per_run, "run_uuid", "left")
    idle_s = F.coalesce(F.col("_idle_ms"), F.lit(0)) / F.lit(1000)
    return joined.select(
        "run_uuid", "run_time",
        F.coalesce(F.col("idle_periods"), F.lit(0)).cast("long").alias("idle_periods"),
        idle_s.alias("idle_s"),
        (F.col("run_time") - idle_s).alias("moving_s"),
        F.when(F.col("run_time") != 0, idle_s / F.col("run_time")).alias("idle_share"),
    )


# ------------------------------------------------------------ per run


def arm_speeds(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per sample and arm: ``quantity`` (``v1``, ``v2``) and its ``value``."""
    speeds = [F.struct(F.lit(f"v{r}").alias("quantity"), F.col(f"v{r}").alias("value")) for r in layout.robots]
    return kin.select("run_uuid", F.inline(F.array(*speeds)))


def velocity_percentiles(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT,
                         qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """Exact percentiles (linear interpolation between ranks) of ``v1``/``v2``.

    Uses the distributed exact selection of :mod:`forgeline.operators.quantiles`,
    so a long run is never sorted or gathered in one task.
    """
    pct = exact_percentiles(arm_speeds(kin, layout), ["run_uuid", "quantity"], "value", qs)
    return pct.groupBy("run_uuid").agg(*[
        F.max(F.when(F.col("quantity") == f"v{r}", F.col(f"p_{i}"))).alias(f"v{r}_p{int(round(q * 100))}")
        for r in layout.robots for i, q in enumerate(qs)])


def peak_force_top_k(kin: DataFrame, k: int = 10, robot: str = "1") -> DataFrame:
    """Per run, the ``k`` samples with the highest total force of one arm."""
    f = F.col(f"f{robot}")
    df = kin.where(usable(f)).select("run_uuid", "time", blocks.US, blocks.BLK, f"f{robot}", f"v{robot}", f"z_{robot}")
    top = blocks.top_k_per_key(df, ["run_uuid"], [F.col(f"f{robot}").desc(), F.col(blocks.US).asc()], k)
    return top.select("run_uuid", F.col("rank").cast("int"), "time", f"f{robot}", f"v{robot}", f"z_{robot}")


def downsample_per_second(filled: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per run and whole UTC second: sample count and mean of every channel."""
    second = F.timestamp_micros(F.floor(F.col(blocks.US) / F.lit(1_000_000)) * F.lit(1_000_000))
    return filled.groupBy("run_uuid", second.alias("second")).agg(
        F.count(F.lit(1)).alias("samples"), *[F.avg(c).alias(c) for c in layout.channels]
    )


def latest_sample_per_run(filled: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The last sample of every run with its filled channels."""
    last = F.max(F.struct(F.col(blocks.US), F.col("time"), *[F.col(c) for c in layout.channels])).alias("_l")
    g = filled.groupBy("run_uuid").agg(last)
    return g.select("run_uuid", F.col("_l.time").alias("time"), *[F.col(f"_l.{c}").alias(c) for c in layout.channels])


def distance_per_robot(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per run and arm: summed axis displacements and path length, in metres."""
    aggs = []
    for r in layout.robots:
        ds = [F.col(f"{c}_displacement") for c in layout.arm_channels(r, layout.position_fields)]
        aggs += [F.sum(d).alias(f"_s{r}_{i}") for i, d in enumerate(ds)]
        all_known = ds[0].isNotNull() & ds[1].isNotNull() & ds[2].isNotNull()
        aggs.append(F.sum(F.when(all_known, _norm(ds))).alias(f"_p{r}"))
    g = kin.groupBy("run_uuid").agg(*aggs)
    rows = []
    for r in layout.robots:
        axis = _plain_sum([F.coalesce(F.col(f"_s{r}_{i}"), F.lit(0.0)) for i in range(3)]) / F.lit(1000)
        path = F.coalesce(F.col(f"_p{r}"), F.lit(0.0)) / F.lit(1000)
        rows.append(F.struct(F.lit(r).alias("robot_id"), axis.alias("axis_distance_m"), path.alias("path_length_m")))
    return g.select("run_uuid", F.explode(F.array(*rows)).alias("_r")).select(
        "run_uuid", "_r.robot_id", "_r.axis_distance_m", "_r.path_length_m"
    )


def robot_separation(filled: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Closest, farthest and mean distance between the two arms' tool points."""
    r1, r2 = layout.robots[0], layout.robots[1]
    a = [F.col(c) for c in layout.arm_channels(r1, layout.position_fields)]
    b = [F.col(c) for c in layout.arm_channels(r2, layout.position_fields)]
    ok = usable(a[0])
    for c in a[1:] + b:
        ok = ok & usable(c)
    sep = _norm([x - y for x, y in zip(a, b)])
    df = filled.where(ok).select("run_uuid", "time", sep.alias("sep"))
    g = df.groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("samples_used"),
        F.min(F.struct("sep", "time")).alias("_min"),
        F.max("sep").alias("max_separation_mm"),
        F.avg("sep").alias("mean_separation_mm"),
    )
    return g.select(
        "run_uuid", "samples_used", F.col("_min.sep").alias("min_separation_mm"),
        F.col("_min.time").alias("min_time"), "max_separation_mm", "mean_separation_mm",
    )


def force_position_correlation(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Pearson correlation of each arm's total force with its depth ``z``.

    Written as covariance over the root of the variance product so that a
    constant series gives null instead of a division by zero.
    """
    aggs = []
    for r in layout.robots:
        f, z = F.col(f"f{r}"), F.col(f"z_{r}")
        ok = usable(f) & usable(z)
        fv, zv = F.when(ok, f), F.when(ok, z)
        aggs += [F.count(fv).alias(f"n_{r}"), F.covar_pop(fv, zv).alias(f"_c{r}"),
                 F.var_pop(fv).alias(f"_vf{r}"), F.var_pop(zv).alias(f"_vz{r}")]
    g = kin.groupBy("run_uuid").agg(*aggs)
    cols = []
    for r in layout.robots:
        vf, vz = F.col(f"_vf{r}"), F.col(f"_vz{r}")
        valid = (F.col(f"n_{r}") >= 2) & (vf > 0) & (vz > 0)
        corr = F.col(f"_c{r}") / F.sqrt(vf * vz)
        cols += [F.col(f"n_{r}"), F.when(valid, corr).alias(f"corr_f{r}_z{r}")]
    return g.select("run_uuid", *cols)


# ------------------------------------------------------------ resampling


def resample_fixed_grid(filled: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, step_ms: int = 10) -> DataFrame:
    """Every run on a regular grid from its start, carrying the latest sample.

    Grid instants are generated block by block (never one array per run),
    unioned with the samples, and each grid instant takes the filled values
    of the latest sample at or before it through a block-wise forward scan.
    """
    step = step_ms * 1000
    bus = layout.block_us
    bounds = filled.groupBy("run_uuid").agg(F.min(blocks.US).alias("_s"), F.max(blocks.US).alias("_e"))
    per_block = bounds.select(
        "run_uuid", "_s", "_e",
        F.explode(F.sequence(F.floor(F.col("_s") / bus), F.floor(F.col("_e") / bus))).alias(blocks.BLK),
    )
    lo = F.greatest(F.col("_s"), F.col(blocks.BLK) * bus)
    hi = F.least(F.col("_e"), (F.col(blocks.BLK) + 1) * bus - 1)
    k_lo = F.ceil((lo - F.col("_s")) / F.lit(step))
    k_hi = F.floor((hi - F.col("_s")) / F.lit(step))
    grid = per_block.where(k_lo <= k_hi).select(
        "run_uuid", "_s", F.col(blocks.BLK).cast("long").alias(blocks.BLK),
        F.explode(F.sequence(k_lo, k_hi)).alias("_k"),
    ).select("run_uuid", blocks.BLK, (F.col("_s") + F.col("_k") * F.lit(step)).alias(blocks.US),
             F.lit(1).alias("_g"))
    snap = F.struct(*[F.col(c) for c in layout.channels])
    samples = filled.select("run_uuid", blocks.time_block(bus).alias(blocks.BLK), blocks.US, F.lit(0).alias("_g"), snap.alias("_snap"))
    grid = grid.withColumn("_snap", F.lit(None).cast(samples.schema["_snap"].dataType))
    both = samples.unionByName(grid)
    scanned = blocks.prev_next_observation(both, ["run_uuid"], ["_snap"], order=(blocks.US, "_g"), want_next=False)
    return scanned.where(F.col("_g") == 1).select(
        "run_uuid", F.timestamp_micros(F.col(blocks.US)).alias("time"),
        *[F.col("_snap__prev").getField(c).alias(c) for c in layout.channels],
    )


# ------------------------------------------------------------ calendar


def daily_run_report(stats: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """Runs, run time, distance and raw readings per UTC day, plus a total row."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("run_start_time") / F.lit(86_400_000_000)).cast("int"))
    per_run = stats.join(raw_counts, "run_uuid", "left").withColumn("day", day)
    return per_run.rollup("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("run_time").alias("total_run_time_s"),
        F.sum("total_distance_travelled").alias("total_distance_m"),
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("raw_readings"),
    )


def run_overlap(stats: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Pairs of runs whose closed spans share an instant.

    Every overlapping pair has one run whose start lies inside the other's
    span.  Spans are split into fixed time buckets and starts are matched to
    the spans covering their bucket, so only runs that are near in time are
    ever compared.
    """
    b = bucket_ms * 1000
    spans = stats.select(
        "run_uuid", F.unix_micros("run_start_time").alias("_s"), F.unix_micros("run_stop_time").alias("_e"),
        "run_start_time", "run_stop_time",
    )
    covering = spans.select(
        F.col("run_uuid").alias("a"), F.col("_s").alias("a_s"), F.col("_e").alias("a_e"),
        F.col("run_start_time").alias("a_start"), F.col("run_stop_time").alias("a_stop"),
        F.explode(F.sequence(F.floor(F.col("_s") / b), F.floor(F.col("_e") / b))).alias("_bk"),
    )
    starts = spans.select(
        F.col("run_uuid").alias("b"), F.col("_s").alias("b_s"), F.col("_e").alias("b_e"),
        F.col("run_start_time").alias("b_start"), F.col("run_stop_time").alias("b_stop"),
        F.floor(F.col("_s") / b).alias("_bk"),
    )
    pairs = covering.join(starts, "_bk").where(
        (F.col("a") != F.col("b")) & (F.col("b_s") >= F.col("a_s")) & (F.col("b_s") <= F.col("a_e"))
    )
    num_a, num_b = F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)")
    lo_first = num_a < num_b
    out = pairs.select(
        F.when(lo_first, F.col("a")).otherwise(F.col("b")).alias("run_a"),
        F.when(lo_first, F.col("b")).otherwise(F.col("a")).alias("run_b"),
        F.greatest("a_start", "b_start").alias("overlap_start"),
        F.least("a_stop", "b_stop").alias("overlap_end"),
    ).dropDuplicates(["run_a", "run_b"])
    return out.withColumn("overlap_ms", whole_ms_between(F.col("overlap_start"), F.col("overlap_end")))


def run_spans(samples: DataFrame) -> DataFrame:
    """First and last sample time of every run."""
    return samples.groupBy("run_uuid").agg(F.min("time").alias("run_start_time"), F.max("time").alias("run_stop_time"))

