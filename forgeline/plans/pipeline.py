"""The sensor ETL dataflow, staged and fused.

Fused (production) plan::

    scan -> cast, trim, channel key
         -> repartition(run_uuid, time block)            the one large shuffle
         -> min per channel per (run, instant)           one row per sample
         -> block scans: previous/next observation       gap fill
         -> block scans: previous two samples            speed, acceleration
         -> base values, features, summary, runtime statistics

Staged plan: the published work tables one by one (clean, wide, matched,
collapsed), kept for parity checks and migrations; conflicting readings
keep several rows per instant there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks
from forgeline.operators.align import match_timestamps, observed_samples, pivot_channels
from forgeline.operators.clean import clean_columns, clean_readings, distinct_readings
from forgeline.operators.fill import base_values_columns, midpoint_fill
from forgeline.operators.kinematics import (
    accel_columns,
    acceleration_columns,
    displacement_columns,
    speed_columns,
    totals_columns,
    features_columns,
    velocity_columns,
    with_kinematics,
)
from forgeline.operators.stats import feature_summary, runtime_stats
from forgeline.sources.store import TableStore, stored
from forgeline.sources.tables import read_readings

#: A stage that tares the load cells at the start of every run.
TARE_LOAD_CELLS = Path(__file__).with_name("stages") / "tare_load_cells.sql"

RAW_LAYER = "raw"
WORK_LAYER = "work"
TRNS_LAYER = "trns"


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------- frames


def parsed_readings(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Raw rows with cleaned columns (no hash): the input of the fused plan."""
    return raw.select(*clean_columns(raw, strict))


def samples(raw: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, strict: bool = True) -> DataFrame:
    """Observed (unfilled) samples: one row per run and instant."""
    return observed_samples(parsed_readings(raw, strict), layout)


def filled_samples(raw: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, strict: bool = True,
                   keep_observed: bool = False) -> DataFrame:
    """Gap-filled samples, one row per run and instant (with ``_us``, ``_blk``)."""
    return midpoint_fill(samples(raw, layout, strict), layout, keep_observed=keep_observed)


def kinematics(raw: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, strict: bool = True,
               stages: Sequence[str | Path] = ()) -> DataFrame:
    """Filled samples with every per-sample kinematic column; ``stages`` are SQL files that change the samples first."""
    filled = filled_samples(raw, layout, strict)
    for stage in stages:
        filled = with_sql_stage(filled, stage, layout)
    return with_kinematics(filled, layout)


def with_sql_stage(filled: DataFrame, stage: str | Path, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Base values as a stage of the user's own changes them.

    The stage is a SQL file with one query.  It reads the base values table as
    ``{src}`` and must give back its rows, with at least the run, the time and
    the channels.
    """
    base = filled.select(*base_values_columns(layout, now_utc()))
    changed = filled.sparkSession.sql(Path(stage).read_text(), src=base).select("run_uuid", "time", *layout.channels)
    return blocks.cluster_by_block(blocks.keyed_rows(blocks.add_block(changed, layout.block_us), ["run_uuid"]), ["run_uuid"])


def kinematics_of(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """As :func:`kinematics`, from readings whose times are parsed already."""
    return with_kinematics(midpoint_fill(observed_samples(readings, layout), layout), layout)


def matched_readings(clean: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None, carry=()) -> DataFrame:
    """Pivot and match, as published, the rows of :func:`distinct_readings`.

    Every grouping includes the time block by which these were dealt, so none
    needs a shuffle of its own.
    """
    wide = pivot_channels(clean, layout, etl_ts, carry=(blocks.US, blocks.BLK))
    return match_timestamps(wide, layout, etl_ts, instant_keys=("run_uuid", blocks.BLK, "time"), carry=carry)


def staged_instants(raw: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None, keyed: bool = False) -> DataFrame:
    """Distinct ``(run, time, twelve channels)`` of the staged tables, gaps still open.

    ``keyed`` leaves out rows without a run or time.  Joins do so too; done first,
    all branches of a plan share one shuffle of the readings.
    """
    etl_ts = etl_ts or now_utc()
    clean = distinct_readings(raw, etl_ts, layout=layout)
    if keyed:
        clean = blocks.keyed_rows(clean, ["run_uuid", blocks.BLK])
    matched = matched_readings(clean, layout, etl_ts, carry=(blocks.US, blocks.BLK))
    return matched.drop("raw_record_hash_code", "etl_update_ts").dropDuplicates(
        ["run_uuid", blocks.BLK, "time", *layout.channels]
    )


def staged_base_values(raw: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None) -> DataFrame:
    """Base values exactly as the staged tables produce them, gaps filled as in the fused plan."""
    etl_ts = etl_ts or now_utc()
    collapsed = staged_instants(raw, layout, etl_ts, keyed=True)
    # A gap is null on every row of its instant, so its fill comes from other
    # instants.  Filling the per-instant minima once and sharing the result
    # with every row of the instant makes the choice at a conflicting
    # neighbour deterministic (the smallest value, as in the fused samples).
    per_instant = collapsed.groupBy("run_uuid", blocks.BLK, blocks.US).agg(
        *[F.min(c).alias(c) for c in layout.channels])
    fills = midpoint_fill(per_instant, layout).select(
        "run_uuid", blocks.BLK, blocks.US, *[F.col(c).alias(f"{c}__fill") for c in layout.channels])
    filled = collapsed.join(fills, ["run_uuid", blocks.BLK, blocks.US]).select(
        "run_uuid", "time", blocks.BLK, blocks.US,
        *[F.coalesce(F.col(c), F.col(f"{c}__fill")).alias(c) for c in layout.channels])
    return filled.select(*base_values_columns(layout, etl_ts))


# ---------------------------------------------------------------- outputs


def pipeline_outputs(raw: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, etl_ts=None,
                     shared: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four published tables from one kinematics frame."""
    etl_ts = etl_ts or now_utc()
    kin = shared if shared is not None else kinematics(raw, layout)
    return {
        "base_values": kin.select(*base_values_columns(layout, etl_ts)),
        "calculated_features": kin.select(*features_columns(layout, etl_ts)),
        "calculated_summary": feature_summary(kin, layout, etl_ts),
        "runtime_stats": runtime_stats(kin, layout, etl_ts),
    }


def kinematics_keep_columns(layout: SensorLayout = DEFAULT_LAYOUT) -> list[str]:
    """Columns of the kinematics frame that the four outputs read."""
    return ["time", "run_uuid", blocks.US, *layout.channels, *speed_columns(layout),
            *accel_columns(layout), *displacement_columns(layout), *totals_columns(layout)]


def run_sensor_etl(spark: SparkSession, raw: DataFrame, store: TableStore, layout: SensorLayout = DEFAULT_LAYOUT,
                   strict: bool = True, beside: dict[str, DataFrame] | None = None,
                   stages: Sequence[str | Path] = (), accept: Callable[[], None] | None = None) -> dict[str, DataFrame]:
    """Run the whole job and publish the four tables together.

    ``accept`` is called once all readings were processed, before anything is
    published; an error that it raises leaves the earlier tables in place.

    ``stages`` are SQL files run in order between the base values and the
    features (see :func:`with_sql_stage`).  A stage that fails or leaves out a
    column fails the job before any table is replaced.

    Tables in ``beside`` switch over in the same commit.  ``strict`` is for
    rows not checked before: bad time text then fails the job.

    The kinematics frame is stored in the shared folder first: that
    parses every time text (a bad one fails the job before anything is
    published), cuts the lineage, and lets the four outputs reuse one
    computed frame.  The tables then switch over in one commit.
    """
    etl_ts = now_utc()
    kin = stored(kinematics(raw, layout, strict, stages).select(*kinematics_keep_columns(layout)))
    if accept:
        accept()
    outputs = pipeline_outputs(raw, layout, etl_ts, shared=kin) | (beside or {})
    store.publish(TRNS_LAYER, outputs)
    return {name: store.read(TRNS_LAYER, name) for name in outputs}


# ---------------------------------------------------------------- jobs


def load_raw_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw readings file into the raw layer, replacing the last copy."""
    store = TableStore(spark)
    store.replace(RAW_LAYER, "sensor_data", read_readings(spark, data_dir))
    return store.read(RAW_LAYER, "sensor_data")


def clean_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw readings into the clean work table."""
    store = TableStore(spark)
    store.replace(WORK_LAYER, "sensor_data_clean", clean_readings(read_readings(spark, data_dir), now_utc()))
    return store.read(WORK_LAYER, "sensor_data_clean")


def pivot_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per clean reading, written as the wide work table."""
    etl_ts = now_utc()
    clean = clean_readings(read_readings(spark, data_dir), etl_ts)
    store = TableStore(spark)
    store.replace(WORK_LAYER, "features_converted", pivot_channels(clean, DEFAULT_LAYOUT, etl_ts))
    return store.read(WORK_LAYER, "features_converted")


def match_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows sharing same-instant values, written as the matched work table."""
    etl_ts = now_utc()
    clean = distinct_readings(read_readings(spark, data_dir), etl_ts)
    store = TableStore(spark)
    store.replace(WORK_LAYER, "timestamps_matched", matched_readings(clean, DEFAULT_LAYOUT, etl_ts))
    return store.read(WORK_LAYER, "timestamps_matched")


def base_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged base values, replacing the stored base values table."""
    store = TableStore(spark)
    store.replace(TRNS_LAYER, "base_values", staged_base_values(read_readings(spark, data_dir)))
    return store.read(TRNS_LAYER, "base_values")


def base_values_fused_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gap-filled sample per run and instant."""
    filled = filled_samples(read_readings(spark, data_dir))
    return filled.select(*base_values_columns(DEFAULT_LAYOUT, now_utc()))


def velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsigned displacement and speed of the six position channels."""
    return kinematics(read_readings(spark, data_dir)).select(*velocity_columns())


def acceleration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsigned rate of change of the six axis speeds."""
    return kinematics(read_readings(spark, data_dir)).select(*acceleration_columns())


def calculated_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds, accelerations and per-arm totals, replacing the features table."""
    features = kinematics(read_readings(spark, data_dir)).select(*features_columns(DEFAULT_LAYOUT, now_utc()))
    store = TableStore(spark)
    store.replace(TRNS_LAYER, "calculated_features", features)
    return store.read(TRNS_LAYER, "calculated_features")


def feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten per-run sums, replacing the summary table."""
    summary = feature_summary(kinematics(read_readings(spark, data_dir)), DEFAULT_LAYOUT, now_utc())
    store = TableStore(spark)
    store.replace(TRNS_LAYER, "calculated_summary", summary)
    return store.read(TRNS_LAYER, "calculated_summary")


def runtime_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run start, stop, duration and distance, replacing the stats table."""
    stats = runtime_stats(kinematics(read_readings(spark, data_dir)), DEFAULT_LAYOUT, now_utc())
    store = TableStore(spark)
    store.replace(TRNS_LAYER, "runtime_stats", stats)
    return store.read(TRNS_LAYER, "runtime_stats")


def sensor_etl_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: publish the four tables together, return the statistics."""
    outputs = run_sensor_etl(spark, read_readings(spark, data_dir), TableStore(spark))
    return outputs["runtime_stats"]


def etl_with_sql_stage_job(spark: SparkSession, data_dir: str, stage: str | Path = TARE_LOAD_CELLS) -> DataFrame:
    """The whole job with one SQL stage of the user's own; returns the summaries."""
    outputs = run_sensor_etl(spark, read_readings(spark, data_dir), TableStore(spark), stages=[stage])
    return outputs["calculated_summary"]
