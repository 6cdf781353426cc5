"""Per-sample kinematics: displacement, speed, acceleration and totals.

All derivatives use the shared sample grid of a run: the previous sample is
the previous instant at which any sensor of the run reported.  The two
previous samples of every row come from :func:`blocks.previous_rows`, so a
run is processed block by block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks
from forgeline.operators.clean import audit_stamp
from forgeline.operators.fill import sample_hash


def _whole_ms(diff_us: Column) -> Column:
    """Whole milliseconds of a non-negative microsecond difference."""
    return F.floor(diff_us / F.lit(1000)).cast("long")


def _rate(delta: Column, dt_ms: Column) -> Column:
    """``(delta / 1000) / (dt / 1000)``; null when ``dt`` is 0."""
    return F.when(dt_ms != 0, (delta / F.lit(1000)) / (dt_ms / F.lit(1000)))


def _per_second(delta: Column, dt_ms: Column) -> Column:
    """``delta / (dt / 1000)``; null when ``dt`` is 0."""
    return F.when(dt_ms != 0, delta / (dt_ms / F.lit(1000)))


def with_kinematics(
    filled: DataFrame,
    layout: SensorLayout = DEFAULT_LAYOUT,
    keys: Sequence[str] = ("run_uuid",),
) -> DataFrame:
    """Add displacement, speed, acceleration (unsigned and signed) and totals.

    For a position channel ``c`` (``x_1`` ...): ``c_displacement`` = |c -
    previous c| in mm, ``vc`` = speed in m/s, ``ac`` = |vc - previous vc|
    per second, ``svc`` / ``sac`` the signed counterparts.  ``dt`` is the
    whole milliseconds since the previous sample; every rate is null where
    ``dt`` is 0.  ``v<k>``, ``a<k>`` are plain sums of arm ``k``'s axes and
    ``f<k>`` the sum of absolute forces; a null term makes a total null.
    """
    pos = layout.position_channels
    rec = F.struct(F.col(blocks.US).alias("us"), *[F.col(c) for c in pos])
    return kinematic_columns(blocks.previous_rows(filled, list(keys), rec, name="_rec"), layout)


def kinematic_columns(df: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """As :func:`with_kinematics`, for rows that carry their previous two samples as ``_rec__lag1`` and ``_rec__lag2``."""
    pos = layout.position_channels
    l1, l2 = F.col("_rec__lag1"), F.col("_rec__lag2")
    dt = _whole_ms(F.col(blocks.US) - l1.getField("us"))
    dt_prev = _whole_ms(l1.getField("us") - l2.getField("us"))
    df = df.withColumns({"dt": dt, "_dt_prev": dt_prev})
    dt, dt_prev = F.col("dt"), F.col("_dt_prev")
    per_axis = {}
    for c in pos:
        cur, p1, p2 = F.col(c), l1.getField(c), l2.getField(c)
        disp = F.abs(cur - p1)
        speed = _rate(disp, dt)
        speed_prev = _rate(F.abs(p1 - p2), dt_prev)
        signed = _rate(cur - p1, dt)
        signed_prev = _rate(p1 - p2, dt_prev)
        per_axis[f"{c}_displacement"] = disp
        per_axis[layout.speed_name(c)] = speed
        per_axis[layout.accel_name(c)] = _per_second(F.abs(speed - speed_prev), dt)
        per_axis["s" + layout.speed_name(c)] = signed
        per_axis["s" + layout.accel_name(c)] = _per_second(signed - signed_prev, dt)
    df = df.withColumns(per_axis)
    totals = {}
    for r in layout.robots:
        axes = layout.arm_channels(r, layout.position_fields)
        forces = layout.arm_channels(r, layout.force_fields)
        totals[f"v{r}"] = _plain_sum([F.col(layout.speed_name(c)) for c in axes])
        totals[f"a{r}"] = _plain_sum([F.col(layout.accel_name(c)) for c in axes])
        totals[f"f{r}"] = _plain_sum([F.abs(F.col(c)) for c in forces])
    df = df.withColumns(totals)
    return df.drop("_rec", "_rec__lag1", "_rec__lag2", "_dt_prev")


def _plain_sum(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def speed_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    return [layout.speed_name(c) for c in layout.position_channels]


def accel_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    return [layout.accel_name(c) for c in layout.position_channels]


def displacement_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    return [f"{c}_displacement" for c in layout.position_channels]


def velocity_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    return ["time", *speed_columns(layout), *displacement_columns(layout), "run_uuid"]


def acceleration_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    return ["time", *accel_columns(layout), "run_uuid"]


def totals_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    out = []
    for q in ("v", "a", "f"):
        out += [f"{q}{r}" for r in layout.robots]
    return out


def features_columns(layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None) -> list[Column]:
    """Columns of the calculated features table, in published order."""
    return [
        F.col("time"),
        *[F.col(c) for c in speed_columns(layout)],
        *[F.col(c) for c in accel_columns(layout)],
        *[F.col(c) for c in totals_columns(layout)],
        F.col("run_uuid"),
        sample_hash(layout).alias("trns_record_hash_code"),
        audit_stamp(etl_ts).alias("etl_update_ts"),
    ]
