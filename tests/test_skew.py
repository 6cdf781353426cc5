"""A single long run is spread over many tasks and still gives whole-run results."""

from dataclasses import replace

from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT
from forgeline.operators.stats import runtime_stats
from forgeline.plans import pipeline
from helpers import raw_df, reading


def _one_long_run(spark):
    rows = []
    for i in range(3000):
        t = 10.0 * i
        rows.append(reading(t, "x", 1, float(i % 50)))
        rows.append(reading(t + 3, "fz", 1, float(i % 7)))
    return raw_df(spark, rows)


def test_hot_run_lands_in_many_partitions(spark):
    raw = _one_long_run(spark)
    layout = replace(DEFAULT_LAYOUT, block_us=1_000_000)
    kin = pipeline.kinematics(raw, layout)
    # small test data would otherwise be merged into one partition by AQE
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = kin.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1


def test_hot_run_results_do_not_depend_on_blocks(spark):
    raw = _one_long_run(spark)
    small = runtime_stats(pipeline.kinematics(raw, replace(DEFAULT_LAYOUT, block_us=1_000_000))).first()
    whole = runtime_stats(pipeline.kinematics(raw, replace(DEFAULT_LAYOUT, block_us=10**12))).first()
    assert small.run_time == whole.run_time
    assert abs(small.total_distance_travelled - whole.total_distance_travelled) < 1e-9
