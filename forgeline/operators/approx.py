"""Sketches and samples: cheap answers whose error is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks
from forgeline.operators.motion import usable


def approx_distinct_instants(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per run: HLL estimate of distinct instants and the exact raw row count.

    The sketch keeps exact coupons while a run has few instants, so small
    runs are counted exactly; large ones are within a fraction of a
    percent.  Sketches merge map-side, so a hot run costs one small sketch
    per task.
    """
    g = parsed.groupBy("run_uuid").agg(
        F.hll_sketch_agg(F.unix_micros("time"), lg_config_k).alias("_sk"),
        F.count(F.lit(1)).alias("exact_rows"),
    )
    return g.select("run_uuid", F.hll_sketch_estimate("_sk").alias("approx_instants"), "exact_rows")


def approx_force_quantiles(kin: DataFrame, robot: str = "1", accuracy: int = 10_000) -> DataFrame:
    """Per run approximate 50th, 90th and 99th percentiles of total force."""
    f = F.col(f"f{robot}")
    g = kin.where(usable(f)).groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(f, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select("run_uuid", "n", *[F.col("_q")[i].alias(f"f{robot}_q{p}") for i, p in enumerate((50, 90, 99))])


def heavy_runs(parsed_runs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Runs holding at least ``min_share`` of all raw rows.

    Counts are exact per-run partial aggregates; the total is a one-row
    aggregate joined back by broadcast (its size is one row by
    construction).
    """
    per_run = parsed_runs.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = parsed_runs.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    joined = per_run.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.where(F.col("approx_rows") >= F.col("_n") * F.lit(min_share)).select(
        "run_uuid", "approx_rows", (F.col("approx_rows") / F.col("_n")).alias("share")
    )


def bernoulli_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    ``raw`` must come straight from Parquet files.  A hash of the seed, the row's
    file and its place in it decides, so the same files and seed give the same
    sample on any cluster.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return raw.where(F.pmod(place, F.lit(2**53)) < F.lit(int(fraction * 2**53)))


def sample_preview(filled: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, per_run: int = 1000,
                   seed: int = 17) -> DataFrame:
    """Up to ``per_run`` samples of every run, uniformly without replacement.

    Every sample gets a pseudo-random key from a hash of the seed, run and
    instant; the ``per_run`` smallest keys of each run are chosen with the
    two-round top-k, so the choice is reproducible and never gathers a whole
    run in one task.
    """
    keyed = filled.withColumn("_key", F.xxhash64(F.lit(seed), F.col("run_uuid"), F.col(blocks.US)))
    top = blocks.top_k_per_key(keyed, ["run_uuid"], [F.col("_key"), F.col(blocks.US)], per_run, rank_col="_rank")
    return top.select("run_uuid", "time", *layout.channels)
