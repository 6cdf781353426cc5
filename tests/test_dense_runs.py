"""Runs too dense for whole time blocks, and samples that don't depend on the cluster.  All readings are made up for the tests."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT
from forgeline.operators import motion
from forgeline.operators.approx import bernoulli_sample
from forgeline.plans import pipeline
from helpers import raw_df, reading


@pytest.fixture(scope="module")
def readings(spark):
    """Two seconds of a dense run, most of it within 100 ms, and a sparse one."""
    rng = random.Random(9)
    times = sorted({round(rng.choice([rng.uniform(0, 2000), rng.uniform(500, 600)]), 3) for _ in range(900)})
    fields = [("x", 1), ("y", 1), ("z", 1), ("x", 2), ("y", 2), ("z", 2), ("fx", 1), ("fy", 1), ("fz", 1)]
    rows = [reading(t, f, r, round(rng.uniform(-9, 9), 3)) for t in times for f, r in fields if rng.random() < 0.4]
    return raw_df(spark, rows + [reading(100 * i, "x", 1, float(i), run=2.0) for i in range(10)]).persist()


def test_cut_blocks_change_no_result(spark, readings):
    cut = replace(DEFAULT_LAYOUT, rows_per_block=100)
    whole, pieces = (pipeline.kinematics(readings, layout).persist() for layout in (DEFAULT_LAYOUT, cut))
    columns = [c for c in whole.columns if c != "_blk"]
    assert set(pieces.select(columns).collect()) == set(whole.select(columns).collect())
    sizes = [r["count"] for r in pieces.where("run_uuid = '1'").groupBy("_blk").count().collect()]
    assert len(sizes) > 20 and max(sizes) < 100
    assert whole.select("_blk").distinct().count() == 1
    for report in (motion.rolling_force_mean, motion.rolling_max_speed, motion.resample_fixed_grid):
        rounded = lambda df: {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}
        assert rounded(report(pieces, cut)) == rounded(report(whole, DEFAULT_LAYOUT)), report


def test_sample_is_the_same_however_the_scan_is_split(spark, tmp_path):
    spark.range(0, 40_000, 1, 5).select("id", F.lit("x" * 50).alias("text")).write.parquet(f"{tmp_path}/rows")
    sizes, chosen = ("128m", "64k"), []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in sizes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            chosen.append({r.id for r in bernoulli_sample(spark.read.parquet(f"{tmp_path}/rows"), 0.1, seed=3).collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert chosen[0] == chosen[1]
    assert 3700 < len(chosen[0]) < 4300
    assert chosen[0] != {r.id for r in bernoulli_sample(spark.read.parquet(f"{tmp_path}/rows"), 0.1, seed=4).collect()}
