"""Alternative gap fills over the same observed samples.

Each variant scans previous and next observations block by block, exactly
like the published midpoint fill, and differs only in the value it puts
into an interior gap (or, for leading gaps, whether it fills them at all).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks
from forgeline.operators.fill import midpoint_value

SAMPLE_OUTPUT = ["run_uuid", "time"]


def sample_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    return [*SAMPLE_OUTPUT, *layout.channels]


def fill_leading_gaps(observed: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Midpoint fill, and a leading gap takes the channel's first observation.

    After the midpoint fill only leading gaps (and channels never seen) are
    still null; the next observation at or after such a row is the first
    observation of the run.
    """
    chans = layout.channels
    scanned = blocks.prev_next_observation(observed, ["run_uuid"], chans)
    return scanned.select(
        "run_uuid", "time",
        *[F.coalesce(midpoint_value(c, layout), F.col(f"{c}__next")).alias(c) for c in chans],
    )


def _scan_with_times(observed: DataFrame, layout: SensorLayout) -> DataFrame:
    chans = layout.channels
    df = observed.withColumns({f"{c}_t": F.when(F.col(c).isNotNull(), F.col(blocks.US)) for c in chans})
    cols = [x for c in chans for x in (c, f"{c}_t")]
    return blocks.prev_next_observation(df, ["run_uuid"], cols)


def time_weighted_fill(observed: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Interior gaps by linear interpolation in time, not rounded."""
    df = _scan_with_times(observed, layout)
    t = F.col(blocks.US)
    out = []
    for c in layout.channels:
        p, n = F.col(f"{c}__prev"), F.col(f"{c}__next")
        tp, tn = F.col(f"{c}_t__prev"), F.col(f"{c}_t__next")
        interp = p + (n - p) * (t - tp) / (tn - tp)
        out.append(F.coalesce(F.col(c), interp, p).alias(c))
    return df.select("run_uuid", "time", *out)


def nearest_sample_fill(observed: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Interior gaps take the observation nearer in time; the earlier at a tie."""
    df = _scan_with_times(observed, layout)
    t = F.col(blocks.US)
    out = []
    for c in layout.channels:
        p, n = F.col(f"{c}__prev"), F.col(f"{c}__next")
        tp, tn = F.col(f"{c}_t__prev"), F.col(f"{c}_t__next")
        nearest = F.when(n.isNotNull() & tn.isNotNull(), F.when(t - tp <= tn - t, p).otherwise(n))
        out.append(F.coalesce(F.col(c), F.when(tp.isNotNull(), nearest), p).alias(c))
    return df.select("run_uuid", "time", *out)
