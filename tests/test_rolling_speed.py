"""Highest speeds over a trailing window.  All samples are made up for the tests."""

import random

from forgeline.operators.blocks import BLK, US
from forgeline.operators.motion import rolling_max_speed


def test_trailing_maximum_of_dense_samples(spark):
    rng = random.Random(3)
    speeds = lambda: rng.choice([None, float("nan")]) if rng.random() < 0.1 else rng.uniform(0, 9)
    instants = sorted({*rng.sample(range(0, 4_000_000, 1000), 900), 0, 1_000_000, 2_000_000, 2_999_999, 9_000_000})
    rows = [(run, us, 0, speeds(), None if us < 2_000_000 else speeds()) for run in "ab" for us in instants]
    kin = spark.createDataFrame(rows, f"run_uuid string, {US} long, {BLK} long, v1 double, v2 double").selectExpr("*", f"timestamp_micros({US}) AS time")
    found = rolling_max_speed(kin)
    assert "RangeFrame, -" not in found._jdf.queryExecution().toString()    # such a frame is read again for every sample

    def highest(run, us, column):
        seen = [r[column] for r in rows if r[0] == run and us - 1_000_000 < r[1] <= us and r[column] is not None]
        return str(max(seen, key=lambda v: (v != v, v), default=None))

    result = {(r.run_uuid, r.us): (str(r.v1_max_1s), str(r.v2_max_1s)) for r in found.selectExpr("*", "unix_micros(time) AS us").collect()}
    assert result == {(run, us): (highest(run, us, 3), highest(run, us, 4)) for run, us, *_ in rows}
