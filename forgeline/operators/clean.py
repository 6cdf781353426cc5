"""Cleaning of raw readings: casts, trimming, ids, content hash, dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.functions.hashing import content_hash
from forgeline.functions.ids import id_digits
from forgeline.functions.text import parse_utc_time, parse_utc_time_strict, trim_white_space
from forgeline.operators import blocks

RAW_COLUMNS = ["time", "value", "field", "robot_id", "run_uuid", "sensor_type"]
CLEAN_COLUMNS = [
    "time", "value", "field", "robot_id", "run_uuid", "sensor_type",
    "raw_record_hash_code", "etl_update_ts",
]


def audit_stamp(etl_ts=None) -> Column:
    """The ``etl_update_ts`` of one write: a given instant or the query's time."""
    if etl_ts is None:
        return F.current_timestamp()
    return F.lit(etl_ts).cast("timestamp")


def raw_record_hash(raw: DataFrame) -> Column:
    """SHA-256 of the six raw, untrimmed values."""
    return content_hash([(c, F.col(c)) for c in ["time", "value", "field", "robot_id", "sensor_type", "run_uuid"]])


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def clean_columns(raw: DataFrame, strict: bool = True) -> list[Column]:
    """Cleaned reading columns, without the hash and audit stamp.

    ``strict`` makes unparseable time text fail the job; otherwise it
    becomes null.
    """
    parse = parse_utc_time_strict if strict else parse_utc_time
    return [
        parse(F.col("time")).alias("time"),
        F.col("value").cast("double").alias("value"),
        trim_white_space(F.col("field")).alias("field"),
        id_digits(F.col("robot_id"), _dtype(raw, "robot_id")).alias("robot_id"),
        id_digits(F.col("run_uuid"), _dtype(raw, "run_uuid")).alias("run_uuid"),
        trim_white_space(F.col("sensor_type")).alias("sensor_type"),
    ]


def hashed_readings(raw: DataFrame, strict: bool = True, layout: SensorLayout = DEFAULT_LAYOUT, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw row cleaned and hashed, with ``_us`` and ``_blk``, dealt by run and time block.

    The raw values are shuffled and hashed afterwards, because a hash takes more
    room than all values of a reading and does not compress.  Equal rows have
    equal runs and times, so they meet in one partition, and later groupings that
    include the run and the block need no other shuffle.  ``keep`` names further
    columns to pass through.
    """
    time, value, field, robot_id, run_uuid, sensor_type = clean_columns(raw, strict)
    dealt = blocks.add_block(raw.select(*RAW_COLUMNS, *keep, time.alias("_time"), run_uuid.alias("_run")), layout.block_us, "_time")
    return blocks.cluster_by_block(dealt.drop("_time"), ["_run"]).select(
        F.timestamp_micros(blocks.US).alias("time"), value, field, robot_id, F.col("_run").alias("run_uuid"), sensor_type,
        raw_record_hash(raw).alias("raw_record_hash_code"), blocks.US, blocks.BLK, *keep,
    )


def distinct_readings(raw: DataFrame, etl_ts=None, strict: bool = True, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The rows of :func:`hashed_readings`, exact repeats merged, with an audit stamp."""
    rows = hashed_readings(raw, strict, layout)
    # equal hashes mean equal rows; with only the number left out of the keys, Spark need not sort
    keys = [c for c in rows.columns if c != "value"]
    return rows.dropDuplicates(keys).withColumn("etl_update_ts", audit_stamp(etl_ts))


def clean_readings(raw: DataFrame, etl_ts=None, strict: bool = True) -> DataFrame:
    """The clean work table: one row per distinct raw row.

    Exact repeats merge.  Rows that differ only in white space keep apart,
    because the hash is taken over the raw values; they merge later, when
    samples are formed.
    """
    return distinct_readings(raw, etl_ts, strict).select(*CLEAN_COLUMNS)


def channel_key(field: Column, robot_id: Column) -> Column:
    """``<field>_<robot_id>``; null when either part is null."""
    return F.concat(field, F.lit("_"), robot_id)


def with_channel(clean: DataFrame) -> DataFrame:
    return clean.withColumn("channel", channel_key(F.col("field"), F.col("robot_id")))


def known_channel(channel: Column, layout: SensorLayout = DEFAULT_LAYOUT) -> Column:
    return F.coalesce(channel.isin(layout.channels), F.lit(False))
