"""Report and analytics jobs over the sensor tables.

Every ``*_job(spark, data_dir)`` reads the raw tables under ``data_dir``,
derives what it needs with the operators of :mod:`forgeline.operators` and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT
from forgeline.functions.ids import id_digits
from forgeline.functions.text import trim_white_space
from forgeline.operators import approx, blocks, fill_variants, forming, models, motion, paths, quality, quantiles
from forgeline.operators.clean import clean_columns, distinct_readings, known_channel, with_channel
from forgeline.operators.fill import sample_hash
from forgeline.operators.sketches import force_percentiles_by_period, force_sketches
from forgeline.operators.stats import runtime_stats
from forgeline.plans import pipeline as P
from forgeline.sources import tables
from forgeline.sources.store import TableStore, stored

L = DEFAULT_LAYOUT


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_readings(spark, data_dir)


def _kin(spark, data_dir) -> DataFrame:
    return P.kinematics(_raw(spark, data_dir))


def _filled(spark, data_dir, keep_observed=False) -> DataFrame:
    return P.filled_samples(_raw(spark, data_dir), keep_observed=keep_observed)


def _clean(spark, data_dir) -> DataFrame:
    return distinct_readings(_raw(spark, data_dir), P.now_utc())


def _plausible(spark, data_dir) -> DataFrame:
    """Readings within the limits of their channel, with parsed times."""
    return quality.plausible_readings(P.parsed_readings(_raw(spark, data_dir)), tables.read_channel_limits(spark, data_dir))


def _stats(spark, data_dir) -> DataFrame:
    return runtime_stats(_kin(spark, data_dir), L, P.now_utc())


# ------------------------------------------------------------ samples


def wide_to_long_samples_job(spark, data_dir):
    """One row per sample and channel with a value, marking observed values."""
    filled = _filled(spark, data_dir, keep_observed=True)
    items = []
    for c in L.channels:
        field, robot = c.split("_")
        quantity = "position" if L.is_position(c) else "force"
        axis = field[-1]
        items.append(F.struct(
            F.lit(c).alias("channel"), F.lit(robot).alias("robot_id"), F.lit(quantity).alias("quantity"),
            F.lit(axis).alias("axis"), F.col(c).alias("value"), F.col(f"{c}__obs").isNotNull().alias("observed"),
        ))
    return filled.select("run_uuid", "time", F.explode(F.array(*items)).alias("_s")).select(
        "run_uuid", "time", "_s.*").where(F.col("value").isNotNull())


def raw_to_sample_lineage_job(spark, data_dir):
    """Each clean reading with the key of its sample and whether its value survived."""
    clean = with_channel(_clean(spark, data_dir))
    filled = _filled(spark, data_dir).select("run_uuid", "time", *L.channels,
                                             sample_hash(L).alias("trns_record_hash_code"))
    joined = clean.join(filled, ["run_uuid", "time"], "left")
    channel = F.when(known_channel(F.col("channel"), L), F.col("channel"))
    sample_value = F.lit(None).cast("double")
    for c in L.channels:
        sample_value = F.when(F.col("channel") == F.lit(c), F.col(c)).otherwise(sample_value)
    kept = channel.isNotNull() & F.col("value").isNotNull() & F.coalesce(F.col("value") == sample_value, F.lit(False))
    return joined.select("raw_record_hash_code", "run_uuid", "time", channel.alias("channel"),
                         "trns_record_hash_code", kept.alias("kept"))


def latest_sample_per_run_job(spark, data_dir):
    """The last aligned sample of every run."""
    return motion.latest_sample_per_run(_filled(spark, data_dir), L)


def downsample_per_second_job(spark, data_dir):
    """Per run and second: sample count and channel means."""
    return motion.downsample_per_second(_filled(spark, data_dir), L)


def resample_fixed_grid_job(spark, data_dir):
    """Every run on a 10 ms grid carrying the latest sample."""
    return motion.resample_fixed_grid(_filled(spark, data_dir), L)


def sample_preview_per_run_job(spark, data_dir):
    """A reproducible random preview of up to 1000 samples per run."""
    return approx.sample_preview(_filled(spark, data_dir), L)


def fill_leading_gaps_job(spark, data_dir):
    """Midpoint fill where leading gaps take the first observation."""
    return fill_variants.fill_leading_gaps(P.samples(_raw(spark, data_dir)), L)


def time_weighted_fill_job(spark, data_dir):
    """Interior gaps by linear interpolation in time."""
    return fill_variants.time_weighted_fill(P.samples(_raw(spark, data_dir)), L)


def nearest_sample_fill_job(spark, data_dir):
    """Interior gaps by the observation nearest in time."""
    return fill_variants.nearest_sample_fill(P.samples(_raw(spark, data_dir)), L)


def staged_vs_fused_diff_job(spark, data_dir):
    """Instants where the staged base values hold more than one row.

    A gap is filled alike on all rows of its instant, so it neither adds a row
    nor makes a channel differ, and the rows are compared before the fill.
    """
    staged = P.staged_instants(_raw(spark, data_dir))
    g = staged.groupBy("run_uuid", blocks.BLK, "time").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        *[(F.min(c) < F.max(c)).alias(f"_differs_{c}") for c in L.channels],
    )
    differing = None
    for c in L.channels:
        term = F.when(F.col(f"_differs_{c}"), 1).otherwise(0)
        differing = term if differing is None else differing + term
    return g.where(F.col("staged_rows") > 1).select("run_uuid", "time", "staged_rows",
                                                     differing.cast("int").alias("channels_differing"))


# ------------------------------------------------------------ kinematics


def signed_kinematics_job(spark, data_dir):
    """Signed per-axis velocity and acceleration."""
    return motion.signed_kinematics(_kin(spark, data_dir), L)


def euclidean_totals_job(spark, data_dir):
    """Per-sample vector magnitudes of velocity, acceleration and force."""
    return motion.euclidean_totals(_kin(spark, data_dir), L)


def cumulative_distance_job(spark, data_dir):
    """Running distance per position channel and in total."""
    return motion.cumulative_distance(_kin(spark, data_dir), L)


def distance_per_robot_job(spark, data_dir):
    """Per run and arm: axis-sum distance and path length."""
    return motion.distance_per_robot(_kin(spark, data_dir), L)


def rolling_force_mean_job(spark, data_dir):
    """Trailing 100 ms mean of each arm's total force."""
    return motion.rolling_force_mean(_kin(spark, data_dir), L)


def rolling_max_speed_job(spark, data_dir):
    """Trailing one-second maximum of each arm's total speed."""
    return motion.rolling_max_speed(_kin(spark, data_dir), L)


def idle_periods_job(spark, data_dir):
    """Stretches of at least 500 ms where both arms stood still."""
    return motion.idle_periods(_kin(spark, data_dir), L)


def run_activity_split_job(spark, data_dir):
    """Per run idle and moving time."""
    kin = _kin(spark, data_dir)
    return motion.run_activity_split(runtime_stats(kin, L), motion.idle_periods(kin, L))


def velocity_percentiles_job(spark, data_dir):
    """Per run median and high percentiles of v1 and v2."""
    return motion.velocity_percentiles(_kin(spark, data_dir), L)


def exact_percentiles_large_runs_job(spark, data_dir):
    """Exact percentiles of every channel and of both arms' speed, however large the run."""
    values = models.channel_values(_clean(spark, data_dir), L).select("run_uuid", F.col("channel").alias("quantity"), "value")
    values = values.unionByName(motion.arm_speeds(_kin(spark, data_dir), L))
    qs = [0.25, 0.5, 0.75, 0.95, 0.99]
    found = quantiles.exact_percentiles(values, ["run_uuid", "quantity"], "value", qs)
    return found.where("n > 0").select(
        "run_uuid", "quantity", "n", *[F.col(f"p_{i}").alias(f"p{round(q * 100)}") for i, q in enumerate(qs)])


def peak_force_top_k_job(spark, data_dir):
    """Per run the ten samples with the highest arm-1 total force."""
    return motion.peak_force_top_k(_kin(spark, data_dir), 10, "1")


def robot_separation_job(spark, data_dir):
    """Per run closest, farthest and mean distance between the arms."""
    return motion.robot_separation(_filled(spark, data_dir), L)


def force_position_correlation_job(spark, data_dir):
    """Per run correlation of each arm's total force with its depth."""
    return motion.force_position_correlation(_kin(spark, data_dir), L)


def approx_force_quantiles_job(spark, data_dir):
    """Per run approximate quantiles of arm-1 total force."""
    return approx.approx_force_quantiles(_kin(spark, data_dir), "1")


def force_linear_model_job(spark, data_dir):
    """Per run and arm OLS of total force on speed, acceleration and depth."""
    return models.force_linear_model(_kin(spark, data_dir), L)


def kmeans_motion_states_job(spark, data_dir):
    """Motion state of every usable arm-1 sample from k-means clustering."""
    return models.kmeans_motion_states(P.kinematics_of(_plausible(spark, data_dir)))


def force_anomaly_scores_job(spark, data_dir):
    """Mahalanobis force anomaly score of every sample of plausible readings."""
    return models.force_anomaly_scores(P.kinematics_of(_plausible(spark, data_dir)), L)


# ------------------------------------------------------------ per run


def run_overlap_job(spark, data_dir):
    """Pairs of runs whose recorded spans overlap."""
    spans = motion.run_spans(P.samples(_raw(spark, data_dir)))
    return motion.run_overlap(spans)


def daily_run_report_job(spark, data_dir):
    """Runs, run time, distance and raw readings per UTC day with a total."""
    raw = _raw(spark, data_dir)
    run = id_digits(F.col("run_uuid"), raw.schema["run_uuid"].dataType)
    counts = raw.groupBy(run.alias("run_uuid")).agg(F.count(F.lit(1)).alias("raw_rows"))
    return motion.daily_run_report(runtime_stats(P.kinematics(raw), L), counts)


def resolve_run_requests_job(spark, data_dir):
    """Operators' run requests with normalised id and action and run facts."""
    requests = tables.read_run_requests(spark, data_dir)
    samples = P.samples(_raw(spark, data_dir))
    facts = samples.groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("samples"), F.min("time").alias("run_start_time"),
        F.max("time").alias("run_stop_time"), F.lit(True).alias("found"),
    )
    req = requests.select("request_id", trim_white_space(F.col("run_uuid")).alias("run_uuid"),
                          F.lower(trim_white_space(F.col("action"))).alias("action"))
    out = req.join(facts, "run_uuid", "left")
    return out.select(
        "request_id", "run_uuid", "action", F.coalesce("found", F.lit(False)).alias("found"),
        F.coalesce("samples", F.lit(0).cast("long")).alias("samples"), "run_start_time", "run_stop_time",
    )


def approx_distinct_samples_job(spark, data_dir):
    """Per run sketch estimate of distinct instants and exact raw rows."""
    return approx.approx_distinct_instants(P.parsed_readings(_raw(spark, data_dir)))


def approx_heavy_runs_job(spark, data_dir):
    """Runs holding at least five percent of raw readings."""
    raw = _raw(spark, data_dir)
    runs = raw.select(id_digits(F.col("run_uuid"), raw.schema["run_uuid"].dataType).alias("run_uuid"))
    return approx.heavy_runs(runs, 0.05)


def bernoulli_sample_readings_job(spark, data_dir):
    """About one raw reading in a hundred, reproducibly.

    Samples the scan itself, where every row still knows its file and place.
    """
    return approx.bernoulli_sample(tables.read_table(spark, data_dir, "readings"), 0.01, seed=17)


# ------------------------------------------------------------ quality


def channel_coverage_report_job(spark, data_dir):
    """Per run and channel: readings, missing, conflicting and filled counts."""
    return quality.channel_coverage_report(_clean(spark, data_dir), _filled(spark, data_dir, keep_observed=True), L)


def duplicate_report_job(spark, data_dir):
    """Per run exact repeats, white-space repeats, conflicts, unknown channels."""
    return quality.duplicate_report(_raw(spark, data_dir), L)


def sampling_interval_stats_job(spark, data_dir):
    """Per run, arm and sensor sampling regularity."""
    return quality.sampling_interval_stats(
        stored(quality.stream_intervals(P.parsed_readings(_raw(spark, data_dir)), L)), L)


def sensor_dropouts_job(spark, data_dir):
    """Every silence longer than 100 ms of one sensor of one arm."""
    return quality.sensor_dropouts(quality.stream_intervals(P.parsed_readings(_raw(spark, data_dir)), L))


def run_id_catalog_job(spark, data_dir):
    """Distinct raw run ids with plain digits and 64-bit fit."""
    return quality.run_id_catalog(_raw(spark, data_dir))


def reading_count_cube_job(spark, data_dir):
    """Clean reading counts over every subset of arm, sensor and field."""
    return quality.reading_count_cube(_clean(spark, data_dir))


def validate_raw_schema_job(spark, data_dir):
    """Raw readings against their declared columns."""
    return quality.validate_raw_schema(spark, _raw(spark, data_dir), tables.read_column_dictionary(spark, data_dir))


def workspace_envelope_job(spark, data_dir):
    """Per run and arm bounding box of observed positions."""
    readings = P.parsed_readings(_raw(spark, data_dir))
    pos = readings.where(F.col("field").isin(*L.position_fields) & F.col("robot_id").isin(*L.robots))
    good = motion.usable(F.col("value"))
    aggs = []
    for a in L.position_fields:
        v = F.when((F.col("field") == a) & good, F.col("value"))
        aggs += [F.min(v).alias(f"{a}_min"), F.max(v).alias(f"{a}_max")]
    return pos.groupBy("run_uuid", "robot_id").agg(*aggs)


def flag_outliers_job(spark, data_dir):
    """Readings far outside their run and channel's interquartile range."""
    return models.flag_outliers(_clean(spark, data_dir), L)


def iterative_sigma_clip_job(spark, data_dir):
    """Per run and channel four-sigma clipping until stable."""
    return models.iterative_sigma_clip(_clean(spark, data_dir), L)


def asof_force_position_job(spark, data_dir):
    """Each force instant with the arm's latest known position."""
    return forming.asof_force_position(P.parsed_readings(_raw(spark, data_dir)), L)


def forming_force_map_job(spark, data_dir):
    """Force and depth over the sheet in 10 mm squares, per run and arm."""
    return forming.forming_force_map(_plausible(spark, data_dir), L)


def _repeated(spark, data_dir) -> DataFrame:
    """Plausible readings of repeated runs, with the design that each run formed."""
    repeats = tables.read_table(spark, data_dir, "repeat_readings")
    parsed = repeats.select("design_id", *clean_columns(repeats))
    return quality.plausible_readings(parsed, tables.read_channel_limits(spark, data_dir))


def design_repeatability_map_job(spark, data_dir):
    """Where repeated formings of a part design differ in depth and force."""
    return forming.design_repeatability_map(_repeated(spark, data_dir), L)


def layer_segmentation_job(spark, data_dir):
    """Forming layers of every run and arm, by depth steps of 1 mm."""
    return forming.layer_segmentation(_plausible(spark, data_dir), L)


def layer_process_report_job(spark, data_dir):
    """Distance travelled and force met in every forming layer."""
    return forming.layer_process_report(_plausible(spark, data_dir), L)


def dtw_run_alignment_job(spark, data_dir):
    """Arm-1 tool paths of repeated runs, aligned point by point with the first run of their design."""
    return paths.dtw_run_alignment(_repeated(spark, data_dir), L)


def force_percentiles_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the forces of every run and hour, and answer days, weeks and the whole from them."""
    store = TableStore(spark)
    store.replace(P.TRNS_LAYER, "force_sketches", force_sketches(_kin(spark, data_dir)))
    return force_percentiles_by_period(store.read(P.TRNS_LAYER, "force_sketches"))
