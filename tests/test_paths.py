"""Alignment of repeated runs.  All readings are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgeline.operators import paths
from forgeline.plans import pipeline
from helpers import at, raw_df, triple


def _cheapest(a, b):
    """Least total distance over all warping paths, by plain recursion."""
    if len(a) == 1 and len(b) == 1:
        return np.linalg.norm(a[0] - b[0])
    steps = [(a[:-i or None], b[:-j or None]) for i, j in ((1, 1), (1, 0), (0, 1)) if len(a) > i and len(b) > j]
    return np.linalg.norm(a[-1] - b[-1]) + min(_cheapest(*s) for s in steps)


@pytest.mark.parametrize("n,m", list(itertools.product([1, 2, 5], [1, 3, 6])))
def test_warping_path_is_the_cheapest(n, m):
    rng = np.random.default_rng(n * 10 + m)
    a, b = rng.normal(size=(n, 3)), rng.normal(size=(m, 3))
    path = paths.warping_path(a, b)
    assert {i for i, _ in path} == set(range(n)) and {j for _, j in path} == set(range(m))
    assert sum(np.linalg.norm(a[i] - b[j]) for i, j in path) == pytest.approx(_cheapest(a, b))


def test_a_pause_is_found_and_no_point_left_out(spark):
    rows = []
    for i in range(200):
        place = (float(i), float(i * i % 7), -1.0)
        rows += triple(10 * i, "", 1, place, run=1.0)
        late = 5_000 + 10 * i + (500 if i >= 80 else 0)            # the second run pauses for half a second
        rows += triple(late, "", 1, place, run=2.0)
    rows += [r for k in range(1, 50) for r in triple(5_790 + 10 * k, "", 1, (79.0, float(79 * 79 % 7), -1.0), run=2.0)]
    rows += triple(0, "", 1, (0.0, 0.0, 0.0), run=3.0)              # another design, formed once
    readings = pipeline.parsed_readings(raw_df(spark, rows)).withColumn(
        "design_id", F.when(F.col("run_uuid") == "3", 8).otherwise(7).cast("long"))
    out = paths.dtw_run_alignment(readings).toPandas()
    assert set(zip(out.run_a, out.run_b)) == {("1", "2")}
    assert out.time_a.nunique() == 200 and out.time_b.nunique() == 249
    # stretches are matched by their mean positions, so a few points beside a border miss their twin
    assert (out.distance_mm == 0).mean() > 0.9
    first = out.sort_values(["time_a", "time_b"]).iloc[0]
    assert (first.time_b - first.time_a).total_seconds() == 5.0 and at(0).microsecond == first.time_a.microsecond
