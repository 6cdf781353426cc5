"""Gap filling of aligned samples, per run in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.functions.hashing import content_hash
from forgeline.operators import blocks
from forgeline.operators.clean import audit_stamp

BASE_COLUMNS_TAIL = ["trns_record_hash_code", "etl_update_ts", "run_uuid"]


def round_half_away(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Scaling first and rounding to a whole number keeps ties on the side that
    decimal reasoning expects (``0.0585`` -> ``0.059``); adding ``0.0`` turns
    a negative zero into zero.
    """
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def midpoint_fill(
    samples: DataFrame,
    layout: SensorLayout = DEFAULT_LAYOUT,
    keys: Sequence[str] = ("run_uuid",),
    keep_observed: bool = False,
) -> DataFrame:
    """Fill every channel's gaps as the published base values do.

    A null between two observations takes their unweighted midpoint
    (positions rounded to ``layout.fill_digits``, forces not), a trailing
    null takes the last observation, and leading nulls and channels never
    seen stay null.  Observed values never change; NaN spreads into fills.
    With ``keep_observed`` the unfilled value stays as ``<c>__obs``.
    """
    chans = layout.channels
    scanned = blocks.prev_next_observation(samples, list(keys), chans)
    out = scanned
    if keep_observed:
        out = out.withColumns({f"{c}__obs": F.col(c) for c in chans})
    out = out.withColumns({c: midpoint_value(c, layout) for c in chans})
    return out.drop(*[f"{c}__prev" for c in chans], *[f"{c}__next" for c in chans])


def midpoint_value(c: str, layout: SensorLayout = DEFAULT_LAYOUT) -> Column:
    """Filled value of channel ``c`` from its ``__prev`` and ``__next`` scans."""
    prev, nxt = F.col(f"{c}__prev"), F.col(f"{c}__next")
    mid = (prev + nxt) / F.lit(2)
    if layout.is_position(c):
        mid = round_half_away(mid, layout.fill_digits)
    return F.coalesce(F.col(c), mid, prev)


def sample_hash(layout: SensorLayout = DEFAULT_LAYOUT) -> Column:
    """Content key of a filled sample: time (epoch microseconds), the twelve
    channels and the run id."""
    named = [("time", F.unix_micros(F.col("time")))]
    named += [(c, F.col(c)) for c in layout.channels]
    named += [("run_uuid", F.col("run_uuid"))]
    return content_hash(named)


def base_values_columns(layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None) -> list[Column]:
    return [
        F.col("time"),
        *[F.col(c) for c in layout.channels],
        sample_hash(layout).alias("trns_record_hash_code"),
        audit_stamp(etl_ts).alias("etl_update_ts"),
        F.col("run_uuid"),
    ]
