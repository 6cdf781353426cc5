"""Quantiles of any period from small stored sketches.

A KLL sketch keeps a bounded number of values of its group and can be merged with
others without losing accuracy, so percentiles of a day, a week or everything come
from the sketches of single hours, and no sample is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout

#: Size of a sketch.  At 1024 a rank is off by about 0.3 % of the values; a sketch takes some 25 kB at most.
SKETCH_K = 1024


def force_sketches(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, k: int = SKETCH_K) -> DataFrame:
    """One sketch of an arm's total force per run and UTC hour; null and NaN values are left out."""
    arms = F.explode(F.array(*[F.struct(F.lit(r).alias("robot_id"), F.col(f"f{r}").alias("force")) for r in layout.robots])).alias("_arm")
    forces = kin.select("run_uuid", F.date_trunc("hour", "time").alias("hour"), arms).select("run_uuid", "hour", "_arm.*")
    sketch = F.call_function("kll_sketch_agg_double", F.col("force"), F.lit(k))
    return forces.where(F.col("force").isNotNull() & ~F.isnan("force")).groupBy("robot_id", "run_uuid", "hour").agg(sketch.alias("forces"))


def force_percentiles_by_period(sketches: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Force percentiles of each arm by UTC day, by week from Monday, and overall, from stored sketches alone."""
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
    periods = F.array(period("day", F.col("hour")), period("week", F.date_trunc("week", "hour")), period("all", F.lit(None)))
    merged = sketches.select("robot_id", "forces", F.explode(periods).alias("_p")).groupBy("robot_id", "_p.period", "_p.period_start").agg(
        F.call_function("kll_merge_agg_double", F.col("forces")).alias("forces"))
    quantile = lambda q: F.call_function("kll_sketch_get_quantile_double", F.col("forces"), F.lit(q))
    return merged.select(
        "robot_id", "period", "period_start", F.call_function("kll_sketch_get_n_double", F.col("forces")).alias("n"),
        *[quantile(q).alias(f"q{round(q * 100)}") for q in qs])
