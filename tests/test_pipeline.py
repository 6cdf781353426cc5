from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT
from forgeline.operators.clean import clean_readings
from forgeline.operators.stats import feature_summary, runtime_stats
from forgeline.plans import pipeline as P
from helpers import at, raw_df, reading, worked_example_rows

BLOCKS = [10_000_000, 20_000, 1_000]


def _by_time(df, cols):
    return [tuple(r) for r in df.orderBy("time").select(*cols).collect()]


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("block_us", BLOCKS)
def test_worked_example_filled_values(spark, block_us):
    layout = replace(DEFAULT_LAYOUT, block_us=block_us)
    filled = P.filled_samples(raw_df(spark, worked_example_rows()), layout)
    got = _by_time(filled, ["fx_1", "fy_1", "fz_1", "x_1", "y_1", "z_1", "x_2", "y_2", "z_2", "fx_2"])
    want = [
        (3, -4, 12, None, None, None, None, None, None, None),
        (4, -6, 11, 0, 0, 0, None, None, None, None),
        (5, -8, 10, 15, -30, 0, 0, 0, 0, None),
        (6, -4, 6, 30, -60, 0, 3, 0, 90, None),
        (7, 0, 2, 30, -60, 0, 3, 0, 90, None),
    ]
    assert len(got) == 5
    for g, w in zip(got, want):
        assert all(_approx(a, b) for a, b in zip(g, w)), (g, w)


@pytest.mark.parametrize("block_us", BLOCKS)
def test_worked_example_features_summary_and_stats(spark, block_us):
    layout = replace(DEFAULT_LAYOUT, block_us=block_us)
    kin = P.kinematics(raw_df(spark, worked_example_rows()), layout)
    got = _by_time(kin, ["vx_1", "vy_1", "vz_1", "v1", "v2", "ax_1", "ay_1", "a1", "a2", "f1", "f2"])
    want = [
        (None, None, None, None, None, None, None, None, None, 19, None),
        (None, None, None, None, None, None, None, None, None, 21, None),
        (1.5, 3, 0, 4.5, None, None, None, None, None, 23, None),
        (0.5, 1, 0, 1.5, 3.1, 100 / 3, 200 / 3, 100, None, 16, None),
        (0, 0, 0, 0, 0, 50, 100, 150, 310, 9, None),
    ]
    for g, w in zip(got, want):
        assert all(_approx(a, b) for a, b in zip(g, w)), (g, w)
    s = feature_summary(kin, layout).first()
    assert (s.total_vx_1, s.total_vy_1, s.total_vz_1) == pytest.approx((2, 4, 0))
    assert (s.total_vx_2, s.total_vy_2, s.total_vz_2) == pytest.approx((0.1, 0, 3))
    assert s.total_v1 == pytest.approx(6) and s.total_v2 == pytest.approx(3.1)
    assert s.total_f1 == pytest.approx(88) and s.total_f2 is None
    st = runtime_stats(kin, layout).first()
    assert st.run_time == pytest.approx(0.06)
    assert st.total_distance_travelled == pytest.approx(0.093)
    with_z2 = runtime_stats(kin, replace(layout, distance_channels=tuple(layout.position_channels))).first()
    assert with_z2.total_distance_travelled == pytest.approx(0.183)


def test_exact_and_padded_duplicates(spark):
    rows = [reading(0, "x", 1, 1.0), reading(0, "x", 1, 1.0), reading(0, " x ", 1, 1.0)]
    raw = raw_df(spark, rows)
    clean = clean_readings(raw)
    assert clean.count() == 2
    assert clean.select("raw_record_hash_code").distinct().count() == 2
    assert P.filled_samples(raw).count() == 1
    assert P.staged_base_values(raw).count() == 1


@pytest.mark.parametrize("block_us", [10_000_000, 15_000])
def test_unknown_channel_still_makes_a_sample(spark, block_us):
    layout = replace(DEFAULT_LAYOUT, block_us=block_us)
    rows = [reading(0, "x", 1, 0.0), reading(10, "temp", 1, 9.0, sensor="encoder"), reading(40, "x", 1, 6.0)]
    kin = P.kinematics(raw_df(spark, rows), layout)
    got = _by_time(kin, ["x_1", "vx_1"])
    assert [g[0] for g in got] == [0, 3, 6]
    assert got[0][1] is None and got[1][1] == pytest.approx(0.3) and got[2][1] == pytest.approx(0.1)


def test_conflicting_readings_staged_and_fused(spark):
    rows = [reading(0, "x", 1, 1.0), reading(0, "x", 1, 2.0), reading(0, "y", 1, 5.0)]
    raw = raw_df(spark, rows)
    staged = sorted((r.x_1, r.y_1) for r in P.staged_base_values(raw).collect())
    assert staged == [(1.0, 5.0), (2.0, 5.0)]
    fused = [(r.x_1, r.y_1) for r in P.filled_samples(raw).collect()]
    assert fused == [(1.0, 5.0)]


def test_zero_interval_gives_null_speed(spark):
    rows = [reading(0, "x", 1, 1.0), reading(0.4, "x", 1, 2.0)]
    kin = P.kinematics(raw_df(spark, rows))
    got = _by_time(kin, ["dt", "x_1_displacement", "vx_1"])
    assert got[1][0] == 0 and got[1][1] == pytest.approx(1.0) and got[1][2] is None


@pytest.mark.parametrize("block_us", [10_000_000, 10_000])
def test_long_gap_midpoint_ignores_time(spark, block_us):
    layout = replace(DEFAULT_LAYOUT, block_us=block_us)
    rows = [reading(0, "x", 1, 0.0), reading(40, "x", 1, 8.0)] + [reading(t, "fx", 1, 1.0) for t in (10, 20, 30)]
    got = _by_time(P.kinematics(raw_df(spark, rows), layout), ["x_1", "vx_1"])
    assert [g[0] for g in got] == [0, 4, 4, 4, 8]
    assert [g[1] for g in got][1:] == pytest.approx([0.4, 0, 0, 0.4])


def test_rounding_of_filled_positions_only(spark):
    rows = [reading(0, "x", 1, 1.0), reading(0, "fx", 1, 1.0), reading(20, "x", 1, 1.0014),
            reading(20, "fx", 1, 1.0014), reading(10, "y", 1, 0.0)]
    got = _by_time(P.filled_samples(raw_df(spark, rows)), ["x_1", "fx_1"])
    assert got[1][0] == pytest.approx(1.001, abs=1e-12)
    assert got[1][1] == pytest.approx(1.0007, abs=1e-12)
    assert got[2][0] == 1.0014


def test_reversal_is_unsigned(spark):
    rows = [reading(0, "x", 1, 0.0), reading(10, "x", 1, 10.0), reading(20, "x", 1, 0.0)]
    kin = P.kinematics(raw_df(spark, rows))
    got = _by_time(kin, ["vx_1", "ax_1", "svx_1"])
    assert [g[0] for g in got] == [None, pytest.approx(1.0), pytest.approx(1.0)]
    assert [g[1] for g in got] == [None, None, 0.0]
    assert [g[2] for g in got][1:] == [pytest.approx(1.0), pytest.approx(-1.0)]
    assert runtime_stats(kin).first().total_distance_travelled == pytest.approx(0.02)


def test_single_reading_run(spark):
    kin = P.kinematics(raw_df(spark, [reading(0, "x", 1, 5.0)]))
    st = runtime_stats(kin).first()
    assert st.run_time == 0 and st.total_distance_travelled == 0
    s = feature_summary(kin).first()
    assert all(s[c] is None for c in s.asDict() if c.startswith("total_"))


def test_nan_survives_cleaning_and_spreads(spark):
    rows = [reading(0, "x", 1, float("nan")), reading(10, "y", 1, 1.0), reading(20, "x", 1, 2.0)]
    raw = raw_df(spark, rows)
    assert any(r.value != r.value for r in clean_readings(raw).collect())
    got = _by_time(P.filled_samples(raw), ["x_1"])
    assert got[1][0] != got[1][0]


def test_separate_runs_never_mix(spark):
    rows = [reading(0, "x", 1, 0.0, run=1.0), reading(10, "x", 1, 10.0, run=1.0),
            reading(0, "y", 1, 5.0, run=2.0), reading(10, "x", 1, 3.0, run=2.0)]
    kin = P.kinematics(raw_df(spark, rows))
    r2 = kin.where(F.col("run_uuid") == "2").orderBy("time").collect()
    assert r2[0].x_1 is None and r2[1].vx_1 is None
    r1 = kin.where(F.col("run_uuid") == "1").orderBy("time").collect()
    assert r1[1].vx_1 == pytest.approx(1.0)


def test_malformed_time_fails(spark):
    with pytest.raises(Exception):
        P.kinematics(raw_df(spark, [("soon", 1.0, "x", 1, 1.0, "encoder")])).collect()


def test_block_size_does_not_change_results(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for run in (1.0, 2.0):
        t = 0.0
        for _ in range(150):
            t += rnd.choice([0.5, 3, 7, 12, 40])
            f = rnd.choice(["x", "y", "z", "fx", "fy", "fz"])
            rows.append(reading(t, f, rnd.choice([1, 2]), round(rnd.uniform(-50, 50), 3), run=run))
    raw = raw_df(spark, rows)
    cols = ["run_uuid", "time", "x_1", "fz_2", "vx_1", "ay_2", "v1", "f2"]
    base = sorted(tuple(r) for r in P.kinematics(raw).select(*cols).collect())
    for b in (5_000, 37_000, 250_000):
        other = sorted(tuple(r) for r in P.kinematics(raw, replace(DEFAULT_LAYOUT, block_us=b)).select(*cols).collect())
        assert len(other) == len(base)
        for x, y in zip(base, other):
            assert x[:2] == y[:2]
            assert all(_approx(a, c) for a, c in zip(x[2:], y[2:])), (x, y)
