"""Data-quality reports over raw and clean readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.functions.ids import fits_signed_64, id_digits
from forgeline.functions.text import parse_utc_time, trim_white_space
from forgeline.operators import blocks
from forgeline.operators.quantiles import exact_percentiles
from forgeline.operators.clean import RAW_COLUMNS, clean_columns, known_channel, with_channel
from forgeline.sources.tables import broadcast_if_small


def _stack(items: list[Column], alias: str = "_s") -> Column:
    return F.explode(F.array(*items)).alias(alias)


# ------------------------------------------------------------ channel coverage


def channel_coverage_report(clean: DataFrame, filled_with_obs: DataFrame,
                            layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per run and channel: readings, nulls, NaNs, conflicts and fill counts.

    ``clean`` holds the distinct readings with their time block; ``filled_with_obs`` the filled samples
    keeping the unfilled values as ``<c>__obs``.  The twelve channels of a
    run are produced by unstacking one wide per-run aggregate.
    """
    chans = layout.channels
    sample_aggs = []
    for c in chans:
        obs, val = F.col(f"{c}__obs"), F.col(c)
        sample_aggs += [
            F.count(obs).alias(f"{c}|o"),
            F.count(F.when(obs.isNull() & val.isNotNull(), 1)).alias(f"{c}|f"),
            F.count(F.when(val.isNull(), 1)).alias(f"{c}|n"),
        ]
    per_run = filled_with_obs.groupBy("run_uuid").agg(*sample_aggs)
    unstacked = per_run.select(
        "run_uuid",
        _stack([
            F.struct(F.lit(c).alias("channel"), F.col(f"{c}|o").alias("observed_samples"),
                     F.col(f"{c}|f").alias("filled_samples"), F.col(f"{c}|n").alias("null_samples"))
            for c in chans
        ]),
    ).select("run_uuid", "_s.*")

    on_channel = with_channel(clean).where(known_channel(F.col("channel"), layout))
    per_instant = on_channel.groupBy("run_uuid", blocks.BLK, "channel", "time").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("_nulls"),
        F.count(F.when(F.isnan("value"), 1)).alias("_nans"),
        F.countDistinct(F.col("value")).alias("_dv"),
    )
    readings = per_instant.groupBy("run_uuid", "channel").agg(
        F.sum("_n").alias("readings"),
        F.sum("_nulls").alias("null_values"),
        F.sum("_nans").alias("nan_values"),
        F.count(F.when(F.col("_dv") >= 2, 1)).alias("conflict_instants"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    out = unstacked.join(readings, ["run_uuid", "channel"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_uuid", "channel",
        F.coalesce("readings", zero).alias("readings"),
        F.coalesce("null_values", zero).alias("null_values"),
        F.coalesce("nan_values", zero).alias("nan_values"),
        F.coalesce("conflict_instants", zero).alias("conflict_instants"),
        "first_time", "last_time",
        "observed_samples", "filled_samples", "null_samples",
    )


# ------------------------------------------------------------ duplicates


def duplicate_report(raw: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per run: exact repeats, white-space repeats, conflicts, unknown channels.

    Distinct counts are two-level aggregates (group by the full row, then by
    run), so no per-run set is ever held in memory.
    """
    run = id_digits(F.col("run_uuid"), raw.schema["run_uuid"].dataType)
    by_raw = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    raw_side = by_raw.groupBy(run.alias("run_uuid")).agg(
        F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("_distinct_raw")
    )
    distinct_raw = by_raw.select(*clean_columns(by_raw, strict=False))
    distinct_raw = with_channel(distinct_raw)
    clean_side = distinct_raw.groupBy("run_uuid").agg(
        F.count(F.when(~known_channel(F.col("channel"), layout), 1)).alias("unknown_channel_rows")
    )
    by_clean = distinct_raw.groupBy("run_uuid", "time", "value", "field", "robot_id", "sensor_type").agg(
        F.first("channel").alias("channel")
    )
    clean_counts = by_clean.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("_distinct_clean"))
    conflicts = (
        by_clean.where(known_channel(F.col("channel"), layout) & F.col("value").isNotNull())
        .groupBy("run_uuid", "time", "channel").agg(F.countDistinct("value").alias("_dv"))
        .where(F.col("_dv") >= 2)
        .groupBy("run_uuid").agg(F.count(F.lit(1)).alias("conflict_instants"))
    )
    out = raw_side.join(clean_counts, "run_uuid", "left").join(clean_side, "run_uuid", "left").join(
        conflicts, "run_uuid", "left"
    )
    return out.select(
        "run_uuid", "raw_rows",
        (F.col("raw_rows") - F.col("_distinct_raw")).alias("exact_repeats"),
        (F.col("_distinct_raw") - F.col("_distinct_clean")).alias("padded_repeats"),
        F.coalesce("conflict_instants", F.lit(0).cast("long")).alias("conflict_instants"),
        F.coalesce("unknown_channel_rows", F.lit(0).cast("long")).alias("unknown_channel_rows"),
    )


# ------------------------------------------------------------ sampling streams


def stream_intervals(clean: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Consecutive distinct instants of every (run, arm, sensor) stream.

    One row per distinct instant of a stream with ``prev_time`` and
    ``interval_ms`` (null on the first instant).
    """
    keys = ["run_uuid", "robot_id", "sensor_type"]
    streams = clean.where(
        F.col("robot_id").isin(*layout.robots)
        & F.col("sensor_type").isin(layout.encoder_type, layout.load_cell_type)
    ).select(*keys, "time").distinct()
    streams = blocks.add_block(streams, layout.block_us)
    prev = blocks.previous_rows(streams, keys, F.struct(F.col(blocks.US).alias("us"), F.col("time").alias("t")), name="_p")
    return prev.select(
        *keys, "time",
        F.col("_p__lag1.t").alias("prev_time"),
        ((F.col(blocks.US) - F.col("_p__lag1.us")) / F.lit(1000.0)).alias("interval_ms"),
    )


def sampling_interval_stats(intervals: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per stream: instants, median and longest interval, and long gaps."""
    nominal = F.when(F.col("sensor_type") == layout.encoder_type, F.lit(layout.nominal_period_ms["encoder"])) \
        .otherwise(F.lit(layout.nominal_period_ms["load_cell"]))
    keys = ["run_uuid", "robot_id", "sensor_type"]
    g = intervals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("instants"),
        F.max("interval_ms").alias("max_interval_ms"),
        F.count(F.when(F.col("interval_ms") > nominal * 3, 1)).alias("long_gaps"),
    )
    med = exact_percentiles(intervals, keys, "interval_ms", [0.5]).select(*keys, F.col("p_0").alias("median_interval_ms"))
    return g.join(med, keys, "left").select(*keys, "instants", "median_interval_ms", "max_interval_ms", "long_gaps")


def sensor_dropouts(intervals: DataFrame, min_gap_ms: float = 100.0) -> DataFrame:
    """Every silence of one stream longer than ``min_gap_ms``."""
    return intervals.where(F.col("interval_ms") > F.lit(min_gap_ms)).select(
        "run_uuid", "robot_id", "sensor_type",
        F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
        F.col("interval_ms").alias("gap_ms"),
    )


# ------------------------------------------------------------ run ids, labels


def run_id_catalog(raw: DataFrame) -> DataFrame:
    """Each distinct raw run id, its plain digits and whether it fits 64 bits."""
    dtype = raw.schema["run_uuid"].dataType
    g = raw.groupBy(F.col("run_uuid").alias("run_uuid_raw")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(parse_utc_time(F.col("time"))).alias("first_time"),
        F.max(parse_utc_time(F.col("time"))).alias("last_time"),
    )
    return g.select(
        "run_uuid_raw",
        id_digits(F.col("run_uuid_raw"), dtype).alias("run_uuid"),
        "readings",
        fits_signed_64(F.col("run_uuid_raw").cast("double")).alias("fits_signed_64"),
        "first_time", "last_time",
    )


def reading_count_cube(clean: DataFrame) -> DataFrame:
    """Reading counts over every subset of (robot_id, sensor_type, field)."""
    return clean.cube("robot_id", "sensor_type", "field").agg(
        F.grouping_id().cast("int").alias("rolled"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("run_uuid").alias("runs"),
    ).select("robot_id", "sensor_type", "field", "rolled", "readings", "runs")


# ------------------------------------------------------------ raw schema


_DECLARED_KIND = {
    "TIMESTAMP": lambda t: isinstance(t, T.TimestampType) or isinstance(t, T.TimestampNTZType),
    "FLOAT": lambda t: isinstance(t, (T.DoubleType, T.FloatType)),
    "INTEGER": lambda t: isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)),
    "STRING": lambda t: isinstance(t, T.StringType),
}


def _misfit(col: Column, dtype: T.DataType, declared: str) -> Column:
    """True where a non-null value does not convert to the declared type."""
    if declared == "STRING":
        return F.lit(False)
    if declared == "FLOAT":
        if isinstance(dtype, (T.NumericType,)):
            return F.lit(False)
        return col.cast("string").try_cast("double").isNull()
    if declared == "INTEGER":
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return F.lit(False)
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
            d = col.cast("double")
            whole = (~F.isnan(d)) & (F.floor(d) == d) & (d >= F.lit(-9223372036854775808.0)) & (
                d < F.lit(9223372036854775808.0))
            return ~F.coalesce(whole, F.lit(False))
        return trim_white_space(col.cast("string")).try_cast("bigint").isNull()
    if declared == "TIMESTAMP":
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return F.lit(False)
        return parse_utc_time(col).isNull()
    return F.lit(None).cast("boolean")


def validate_raw_schema(spark, raw: DataFrame, dictionary: DataFrame, table_name: str = "readings") -> DataFrame:
    """Declared raw columns against the file: types, non-null and misfit counts.

    The declared side is read from the dictionary table; the file side is
    the scan's schema plus one aggregate over the file.
    """
    declared = (
        dictionary.where(F.col("table_name") == table_name)
        .groupBy("column_name").agg(F.first("data_type").alias("declared_type"))
    )
    file_cols = [(f.name, f.dataType) for f in raw.schema.fields]
    decl_rows = {r["column_name"]: r["declared_type"] for r in declared.collect()}
    aggs = []
    for name, dtype in file_cols:
        col = F.col(f"`{name}`")
        aggs.append(F.count(col).alias(f"{name}|nn"))
        decl = decl_rows.get(name)
        if decl is not None:
            aggs.append(F.count(F.when(col.isNotNull() & _misfit(col, dtype, decl.upper()), 1)).alias(f"{name}|mf"))
    counts = raw.agg(*aggs)
    items = []
    for name, dtype in file_cols:
        decl = decl_rows.get(name)
        misfit = F.col(f"`{name}|mf`") if decl is not None else F.lit(None).cast("long")
        kind_ok = decl is not None and _DECLARED_KIND.get(decl.upper(), lambda t: False)(dtype)
        if decl is None:
            status = F.lit("undeclared")
        elif kind_ok:
            status = F.lit("ok")
        else:
            status = F.when(misfit == 0, F.lit("convertible")).otherwise(F.lit("mismatch"))
        items.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(decl).cast("string").alias("declared_type"),
            F.lit(dtype.simpleString()).alias("file_type"), F.col(f"`{name}|nn`").alias("non_null"),
            misfit.alias("misfits"), status.alias("status"),
        ))
    for name, decl in decl_rows.items():
        if name not in dict(file_cols):
            items.append(F.struct(
                F.lit(name).alias("column_name"), F.lit(decl).alias("declared_type"),
                F.lit(None).cast("string").alias("file_type"), F.lit(None).cast("long").alias("non_null"),
                F.lit(None).cast("long").alias("misfits"), F.lit("missing").alias("status"),
            ))
    return counts.select(_stack(items)).select("_s.*")


# ------------------------------------------------------------ quarantine


QUARANTINE_COLUMNS = ["source", "batch_id", *RAW_COLUMNS, "reason"]


def quarantine_reason(limits: DataFrame | None, layout: SensorLayout = DEFAULT_LAYOUT) -> Column:
    """The first failing check of a raw row, or null when it passes.

    Expects the joined limit columns ``_min`` and ``_max`` of the row's
    channel (null when no limit is known).
    """
    field = trim_white_space(F.col("field"))
    sensor = trim_white_space(F.col("sensor_type"))
    fields = list(layout.position_fields + layout.force_fields)
    robot_ok = F.col("robot_id").cast("string").isin(*layout.robots)
    channel_ok = F.coalesce(field.isin(*fields) & robot_ok, F.lit(False))
    expected = F.when(field.isin(*layout.position_fields), F.lit(layout.encoder_type)).otherwise(
        F.lit(layout.load_cell_type))
    value = F.col("value")
    return (
        F.when(parse_utc_time(F.col("time")).isNull(), F.lit("bad_time"))
        .when(~channel_ok, F.lit("unknown_channel"))
        .when(value.isNull(), F.lit("null_value"))
        .when(F.isnan(value), F.lit("nan_value"))
        .when(~F.coalesce(sensor == expected, F.lit(False)), F.lit("sensor_mismatch"))
        .when((value < F.col("_min")) | (value > F.col("_max")), F.lit("out_of_range"))
    )


def with_quarantine_reason(rows: DataFrame, limits: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Attach ``reason`` to every raw row (null for usable rows).

    ``limits`` is the fixed per-channel table; it is joined as a broadcast
    only after its row count is checked to be small.
    """
    lim = limits.select(F.col("channel").alias("_ch"), F.col("min_value").alias("_min"),
                        F.col("max_value").alias("_max"))
    lim = broadcast_if_small(lim, 10_000)
    key = F.concat(trim_white_space(F.col("field")), F.lit("_"), F.col("robot_id").cast("string"))
    joined = rows.withColumn("_ch", key).join(lim, "_ch", "left")
    return joined.withColumn("reason", quarantine_reason(lim, layout)).drop("_ch", "_min", "_max")


def plausible_readings(parsed: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings with a number inside the inclusive limits of their channel.

    Leaves out nulls, NaNs, spikes and readings of channels without limits.
    """
    bounds = broadcast_if_small(limits.select("channel", "min_value", "max_value"), 10_000)
    inside = F.col("value").between(F.col("min_value"), F.col("max_value"))
    return with_channel(parsed).join(bounds, "channel").where(inside).drop("channel", "min_value", "max_value")
