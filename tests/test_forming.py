"""Forming layers, force maps and motion states.  All readings are made up for the tests."""

from dataclasses import replace

import pytest

from forgeline.config import DEFAULT_LAYOUT
from forgeline.operators import forming, models
from forgeline.operators.clean import clean_columns
from forgeline.operators.quality import plausible_readings
from forgeline.plans import pipeline
from helpers import RAW_SCHEMA, at, raw_df, reading, triple


@pytest.fixture(scope="module")
def limits(spark):
    return spark.createDataFrame([(c, -1000.0, 1000.0) for c in DEFAULT_LAYOUT.channels],
                                 "channel string, min_value double, max_value double")


def _plausible(spark, limits, rows):
    return plausible_readings(pipeline.parsed_readings(raw_df(spark, rows)), limits)


@pytest.mark.parametrize("block_us", [10_000_000, 25_000])
def test_a_spike_does_not_end_the_layers(spark, limits, block_us):
    layout = replace(DEFAULT_LAYOUT, block_us=block_us)
    depths = [0.0, -0.2, -0.9, -1.1, -1100.0, -0.5, -1.5, -3.2, -3.0]
    rows = [reading(10 * i, "z", 1, z) for i, z in enumerate(depths)]
    layers = forming.layer_segmentation(_plausible(spark, limits, rows), layout).orderBy("layer").collect()
    assert [(r.layer, r.samples, r.start_time.microsecond) for r in layers] == [(1, 3, 0), (2, 3, 30_000), (3, 2, 70_000)]
    assert [r.depth_mm for r in layers] == pytest.approx([0.9, 1.5, 3.2])


@pytest.mark.parametrize("block_us", [10_000_000, 25_000])
def test_layer_report_keeps_distance_and_force_within_layers(spark, limits, block_us):
    rows = triple(0, "f", 1, (1.0, -1.0, 1.0))                     # before the first depth: first layer
    rows += triple(10, "", 1, (0.0, 0.0, 0.0)) + triple(20, "", 1, (3.0, 4.0, 0.0))
    rows += triple(30, "", 1, (3.0, 4.0, -2.0)) + triple(30, "f", 1, (2.0, 2.0, 2.0))
    rows += triple(40, "", 1, (3.0, 5.0, -2.0)) + triple(50, "f", 1, (-2.0, 2.0, 2.0))
    report = forming.layer_process_report(_plausible(spark, limits, rows * 2), replace(DEFAULT_LAYOUT, block_us=block_us))
    first, second = report.orderBy("layer").collect()
    assert (first.path_length_mm, first.force_points, first.peak_force_n) == (5.0, 1, 3.0)
    assert (second.path_length_mm, second.force_points, second.mean_force_n) == (1.0, 2, 6.0)
    assert second.peak_time.timestamp() == at(30).timestamp()


def test_force_map_rounds_squares_down(spark, limits):
    rows = triple(0, "", 1, (-0.5, 10.0, -1.0)) + triple(5, "f", 1, (1.0, 1.0, -1.0)) + [reading(6, "fx", 1, 9.0)]
    cells = forming.forming_force_map(_plausible(spark, limits, rows)).collect()
    assert [(c.cell_x, c.cell_y, c.pairs, c.mean_force_n, c.deepest_mm) for c in cells] == [(-1, 1, 1, 3.0, -1.0)]


def test_motion_states_are_found_despite_a_spike(spark, limits):
    rows, x = [], 0.0
    for i in range(120):
        speed, force = ((0.0, 0.0), (1.0, 500.0), (8.0, 0.0))[i // 40]
        x += speed * (1.2 if i % 2 else 0.8)
        rows += triple(10 * i, "", 1, (x, 0.0, 0.0)) + triple(10 * i, "f", 1, (force, 0.0, 0.0))
    rows.append(reading(10 * 20, "x", 1, 900_000.0))
    kin = pipeline.kinematics_of(_plausible(spark, limits, rows))
    counts = {r["state"]: r["count"] for r in models.kmeans_motion_states(kin).groupBy("state").count().collect()}
    assert sorted(counts) == [0, 1, 2] and min(counts.values()) > 30


def test_repeatability_counts_every_run_once(spark):
    def formed(run, depths, force):
        """Three readings of position and force at each of several instants."""
        return [r for i, (x, z) in enumerate(depths) for r in (
            *triple(20 * i, "", 1, (x, 5.0, z), run), *triple(20 * i, "f", 1, (force, 0.0, 0.0), run))]

    runs = [(7, formed(1.0, [(2, -1.0), (4, -3.0), (15, -2.0)], 10.0)), (7, formed(2.0, [(2, -5.0)] * 9, 40.0)), (8, formed(1.0, [(-2, -1.0)], 6.0))]
    rows = [(design, *r) for design, readings in runs for r in readings]
    raw = spark.createDataFrame([(d, t, float(v), *rest) for d, t, v, *rest in rows + rows[:5]], "design_id long, " + RAW_SCHEMA)
    found = forming.design_repeatability_map(raw.select("design_id", *clean_columns(raw)))
    assert {tuple(r) for r in found.collect()} == {
        (7, "1", 0, 0, 2, 2, -4.0, 2.0, 25.0, 30.0), (7, "1", 1, 0, 2, 1, -2.0, 0.0, 10.0, 0.0), (8, "1", -1, 0, 1, 1, -1.0, 0.0, 6.0, 0.0)}
