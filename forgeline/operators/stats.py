"""Per-run aggregates: feature summary and runtime statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators.clean import audit_stamp
from forgeline.operators.kinematics import speed_columns


def summary_sources(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    """The ten summed per-sample columns: six axis speeds, v1, v2, f1, f2."""
    return [*speed_columns(layout), *[f"v{r}" for r in layout.robots], *[f"f{r}" for r in layout.robots]]


def feature_summary(features: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None) -> DataFrame:
    """Ten unweighted sums per run; an all-null column sums to null.

    A plain ``groupBy`` with map-side partial sums, so a run holding many
    samples costs one small partial row per task.
    """
    sums = [F.sum(c).alias(f"total_{c}") for c in summary_sources(layout)]
    return features.groupBy("run_uuid").agg(*sums).select(
        "run_uuid", *[f"total_{c}" for c in summary_sources(layout)],
        audit_stamp(etl_ts).alias("etl_update_ts"),
    )


def whole_ms_between(start: Column, stop: Column) -> Column:
    """Whole milliseconds from ``start`` to ``stop`` (truncated)."""
    diff = F.unix_micros(stop) - F.unix_micros(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(1000))).otherwise(F.ceil(diff / F.lit(1000))).cast("long")


def run_time_seconds(start: Column, stop: Column) -> Column:
    return F.round(F.abs(whole_ms_between(start, stop)) / F.lit(1000), 5)


def distance_sum(sum_cols: list[Column]) -> Column:
    """Metres from per-axis displacement sums in mm; a missing axis adds 0."""
    total = None
    for s in sum_cols:
        term = F.coalesce(s, F.lit(0.0))
        total = term if total is None else total + term
    return total / F.lit(1000)


def runtime_stats(samples_kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None) -> DataFrame:
    """Start, stop, duration and distance per run.

    Distance adds the displacements of ``layout.distance_channels``; the
    default leaves out ``z_2``, as the published statistics do.  Summing the
    non-negative displacements equals the maximum of their running sum.
    """
    aggs = [
        F.min("time").alias("run_start_time"),
        F.max("time").alias("run_stop_time"),
        *[F.sum(f"{c}_displacement").alias(f"_d_{c}") for c in layout.distance_channels],
    ]
    g = samples_kin.groupBy("run_uuid").agg(*aggs)
    return g.select(
        "run_uuid", "run_start_time", "run_stop_time",
        run_time_seconds(F.col("run_start_time"), F.col("run_stop_time")).alias("run_time"),
        distance_sum([F.col(f"_d_{c}") for c in layout.distance_channels]).alias("total_distance_travelled"),
        audit_stamp(etl_ts).alias("etl_update_ts"),
    )
