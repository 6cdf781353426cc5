"""Alignment of the four sensor clocks onto one timeline per run.

``pivot_channels`` and ``match_timestamps`` reproduce the staged work
tables one row per reading.  ``observed_samples`` is the production path: a
single aggregate that yields one row per run and instant with the smallest
value of every channel, which makes exact repeats, white-space repeats and
the same-instant sharing of the staged path unnecessary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks
from forgeline.operators.clean import audit_stamp, with_channel

MATCHED_ORDER = [
    "fx_1", "fy_1", "fz_1", "x_1", "y_1", "z_1", "fx_2", "fy_2", "fz_2", "x_2", "y_2", "z_2",
]


def channel_values(layout: SensorLayout = DEFAULT_LAYOUT):
    """One conditional column per channel: the value when the channel matches."""
    return [F.when(F.col("channel") == F.lit(c), F.col("value")).alias(c) for c in layout.channels]


def pivot_channels(clean: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None, carry=()) -> DataFrame:
    """One wide row per clean reading; a reading on an unknown channel gives
    an all-null row, which is kept so that its instant still counts.
    ``carry`` names extra columns to pass through."""
    return with_channel(clean).select(
        "time", "run_uuid", "raw_record_hash_code",
        audit_stamp(etl_ts).alias("etl_update_ts"),
        *channel_values(layout), *carry,
    )


def match_timestamps(wide: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None,
                     instant_keys=("run_uuid", "time"), carry=()) -> DataFrame:
    """Null channels take the smallest value of the same run and instant.

    Groups are single instants of one run, so they stay small however large
    the run is.  ``instant_keys`` may add columns that are functions of the
    instant (such as its time block) so that an existing partitioning is
    reused; ``carry`` names extra columns to pass through.
    """
    w = Window.partitionBy(*instant_keys)
    filled = [F.coalesce(F.col(c), F.min(c).over(w)).alias(c) for c in MATCHED_ORDER]
    return wide.select(
        "raw_record_hash_code", "time", "run_uuid", *filled,
        audit_stamp(etl_ts).alias("etl_update_ts"), *carry,
    )


def observed_samples(clean_like: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, by: Sequence[str] = ()) -> DataFrame:
    """One row per run and instant with the smallest value of each channel.

    ``clean_like`` needs ``time`` (timestamp), ``run_uuid``, ``field``,
    ``robot_id`` and ``value``.  Rows are hash-partitioned once by run and
    time block; the aggregate and all later per-run scans reuse that
    partitioning.  Every instant at which the run has any reading yields a
    sample, even when all its channels are null.  NaN sorts above every
    number, so ``min`` keeps a number over a NaN.  Readings that differ in the
    columns ``by`` go into samples of their own.
    """
    df = with_channel(clean_like).select("run_uuid", "time", "channel", "value", *by)
    df = blocks.keyed_rows(blocks.add_block(df, layout.block_us), ["run_uuid"])
    if layout.rows_per_block:
        df = blocks.split_dense_blocks(df, ["run_uuid"], layout.rows_per_block)
    df = blocks.cluster_by_block(df, ["run_uuid"])
    return df.groupBy("run_uuid", blocks.BLK, blocks.US, "time", *by).agg(
        *[F.min(F.when(F.col("channel") == F.lit(c), F.col("value"))).alias(c) for c in layout.channels]
    )
