"""Bounded-error queries against exact answers; models against numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgeline.operators import approx, models
from forgeline.operators.clean import clean_readings
from forgeline.plans import pipeline, reports
from forgeline.sources.tables import read_readings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_readings(spark, data_dir)


def test_distinct_instant_estimate_is_close_and_exact_when_small(spark, raw, data_dir):
    got = {r.run_uuid: r for r in reports.approx_distinct_samples_job(spark, data_dir).collect()}
    exact = {r.run_uuid: r for r in pipeline.samples(raw).groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = {r.run_uuid: r.n for r in pipeline.parsed_readings(raw).groupBy("run_uuid").count().withColumnRenamed("count", "n").collect()}
    assert set(got) == set(exact)
    for run, r in got.items():
        n = exact[run].n
        assert r.exact_rows == rows[run]
        if n <= 100:
            assert r.approx_instants == n
        else:
            assert abs(r.approx_instants - n) <= 0.05 * n


def test_force_quantile_ranks_are_within_bounds(spark, raw, data_dir):
    got = {r.run_uuid: r for r in reports.approx_force_quantiles_job(spark, data_dir).collect()}
    kin = pipeline.kinematics(raw).where(F.col("f1").isNotNull() & ~F.isnan("f1"))
    values = {}
    for r in kin.select("run_uuid", "f1").collect():
        values.setdefault(r.run_uuid, []).append(r.f1)
    assert set(got) == set(values)
    for run, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[run].n == n
        for q, col in ((0.5, "f1_q50"), (0.9, "f1_q90"), (0.99, "f1_q99")):
            v = got[run][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(0.01 * n, 1)
            assert ranks and any(abs(k - q * n) <= tol for k in ranks)


def test_heavy_runs(spark, raw, data_dir):
    got = {r.run_uuid: r for r in reports.approx_heavy_runs_job(spark, data_dir).collect()}
    counts = {r.run_uuid: r.n for r in pipeline.parsed_readings(raw).groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for run, n in counts.items():
        if n >= 0.05 * total:
            assert run in got
        if n < 0.04 * total:
            assert run not in got
    for run, r in got.items():
        assert abs(r.approx_rows - counts[run]) <= 0.01 * total
        assert r.share == pytest.approx(r.approx_rows / total)


def test_bernoulli_sample(spark, raw, data_dir):
    n = raw.count()
    sample = reports.bernoulli_sample_readings_job(spark, data_dir)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(raw).count() == 0
    again = reports.bernoulli_sample_readings_job(spark, data_dir)
    assert sorted(str(tuple(r)) for r in again.collect()) == sorted(str(tuple(r)) for r in sample.collect())


def test_sample_preview(spark, raw, data_dir):
    preview = reports.sample_preview_per_run_job(spark, data_dir)
    filled = pipeline.filled_samples(raw).select(*preview.columns)
    per_run = {r.run_uuid: r.n for r in filled.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.run_uuid: r.n for r in preview.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: min(1000, v) for k, v in per_run.items()}
    assert preview.select("run_uuid", "time").distinct().count() == preview.count()
    assert preview.exceptAll(filled).count() == 0


def test_sigma_clip_matches_brute_force(spark, raw):
    clean = clean_readings(raw)
    got = {(r.run_uuid, r.channel): r for r in models.iterative_sigma_clip(clean).collect()}
    vals = models.channel_values(clean).select("run_uuid", "channel", "value").collect()
    groups = {}
    for r in vals:
        groups.setdefault((r.run_uuid, r.channel), []).append(r.value)
    assert set(got) == set(groups)
    for key, v in groups.items():
        x = np.array(v)
        rounds = 0
        while True:
            m, s = x.mean(), x.std()
            keep = np.abs(x - m) <= 4 * s
            if keep.all():
                break
            x = x[keep]
            rounds += 1
        r = got[key]
        assert (r.kept, r.removed, r.rounds) == (len(x), len(v) - len(x), rounds)
        assert r.mean == pytest.approx(x.mean(), rel=1e-9, abs=1e-9)
        assert r.stddev == pytest.approx(x.std(), rel=1e-6, abs=1e-9)


def test_linear_model_matches_least_squares(spark, raw):
    kin = pipeline.kinematics(raw)
    got = {(r.run_uuid, r.robot_id): r for r in models.force_linear_model(kin).collect()}
    rows = kin.select("run_uuid", "f1", "v1", "a1", "z_1").collect()
    data = {}
    for r in rows:
        if all(x is not None and x == x for x in (r.f1, r.v1, r.a1, r.z_1)):
            data.setdefault(r.run_uuid, []).append((r.f1, r.v1, r.a1, r.z_1))
    checked = 0
    for run, pts in data.items():
        a = np.array(pts)
        if len(a) < 20:
            continue
        X = np.column_stack([np.ones(len(a)), a[:, 1], a[:, 2], a[:, 3]])
        beta, *_ = np.linalg.lstsq(X, a[:, 0], rcond=None)
        r = got[(run, "1")]
        assert r.n == len(a)
        assert r.b_speed == pytest.approx(beta[1], rel=1e-5, abs=1e-6)
        assert r.b_depth == pytest.approx(beta[3], rel=1e-5, abs=1e-6)
        checked += 1
    assert checked > 0
