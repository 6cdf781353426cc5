"""Builders of small raw reading tables for unit tests.

All readings built here are made up for the tests; none come from a real cell.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

RAW_SCHEMA = "time string, value double, field string, robot_id bigint, run_uuid double, sensor_type string"
EPOCH = datetime(2022, 11, 23, 20, 40, 0, tzinfo=timezone.utc)


def ts_text(ms: float) -> str:
    """ISO text ``ms`` milliseconds after the example epoch."""
    t = EPOCH + timedelta(microseconds=round(ms * 1000))
    frac = f"{t.microsecond:06d}".rstrip("0")
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return f"{base}.{frac}Z" if frac else f"{base}Z"


def at(ms: float) -> datetime:
    return EPOCH + timedelta(microseconds=round(ms * 1000))


def reading(ms, field, robot, value, run=1.0, sensor=None):
    if sensor is None:
        sensor = "load_cell" if field.strip().startswith("f") else "encoder"
    return (ts_text(ms) if not isinstance(ms, str) else ms, value, field, robot, run, sensor)


def triple(ms, prefix, robot, values, run=1.0):
    """Three readings x, y, z (or fx, fy, fz) at one instant."""
    return [reading(ms, f"{prefix}{a}", robot, v, run) for a, v in zip("xyz", values)]


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def worked_example_rows(run=1.0):
    """The 21-reading single-run example: forces of arm 1, positions of both arms."""
    rows = []
    rows += triple(0, "f", 1, (3, -4, 12), run)
    rows += triple(10, "", 1, (0, 0, 0), run)
    rows += triple(20, "f", 1, (5, -8, 10), run)
    rows += triple(20, "", 2, (0, 0, 0), run)
    rows += triple(50, "", 1, (30, -60, 0), run)
    rows += triple(50, "", 2, (3, 0, 90), run)
    rows += triple(60, "f", 1, (7, 0, 2), run)
    return [(t, float(v), f, r, u, s) for (t, v, f, r, u, s) in rows]
