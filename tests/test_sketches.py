"""Percentiles from merged sketches.  All forces are made up for the tests."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np

from forgeline.operators.sketches import force_percentiles_by_period, force_sketches


def test_ranks_stay_within_one_percent_however_many_sketches_are_merged(spark, tmp_path):
    rng = np.random.default_rng(8)
    start = datetime(2026, 3, 6, 22)
    rows = [(f"run-{i % 40}", start + timedelta(minutes=int(m)), float(a), float(b) if i % 3 else None)
            for i, (m, a, b) in enumerate(zip(rng.integers(0, 8000, 60_000), rng.gamma(2, 50, 60_000), rng.integers(0, 20, 60_000)))]
    rows += [("run-1", start, float("nan"), float("nan"))] * 100
    kin = spark.createDataFrame(rows, "run_uuid string, time timestamp, f1 double, f2 double")
    force_sketches(kin).write.parquet(f"{tmp_path}/sketches")
    found = force_percentiles_by_period(spark.read.parquet(f"{tmp_path}/sketches")).collect()

    values = defaultdict(list)
    for _, time, *forces in rows:
        day = time.date()
        for arm, force in zip("12", forces):
            if force is not None and force == force:
                for period in (("day", day), ("week", day - timedelta(days=day.weekday())), ("all", None)):
                    values[arm, *period].append(force)
    assert {(r.robot_id, r.period, r.period_start) for r in found} == set(values)
    assert ("1", "week", date(2026, 3, 2)) in values
    for r in found:
        held = sorted(values[r.robot_id, r.period, r.period_start])
        assert r.n == len(held)
        for q, value in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            low, high, slack = bisect_left(held, value) + 1, bisect_right(held, value), max(1, 0.01 * len(held))
            assert low <= high, "not one of the values"
            assert low - slack <= q * len(held) <= high + slack
