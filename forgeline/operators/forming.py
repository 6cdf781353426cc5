"""How the sheet is formed: force over position, and layer after layer.

All functions take readings with parsed times (``run_uuid``, ``robot_id``,
``field``, ``time``, ``value``); repeated readings change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators import blocks
from forgeline.operators.stats import whole_ms_between

KEYS = ["run_uuid", "robot_id"]


def tool_instants(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per run, arm and instant with the smallest value of each field."""
    rows = readings.where(F.col("robot_id").isin(*layout.robots) & F.col("value").isNotNull())
    fields = layout.force_fields + layout.position_fields
    instants = rows.groupBy(*KEYS, "time").agg(
        *[F.min(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in fields])
    return blocks.add_block(instants, layout.block_us)


def _all_known(names) -> Column:
    known = F.lit(True)
    for name in names:
        known = known & F.col(name).isNotNull()
    return known


def _total_force(layout: SensorLayout) -> Column:
    fx, fy, fz = (F.abs(F.col(f)) for f in layout.force_fields)
    return fx + fy + fz


# ------------------------------------------------------------ force over position


def asof_force_position(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per run and arm: force instants paired with the latest position at or before.

    Positions are carried forward per axis by the block-wise scan, keyed by
    run and arm.
    """
    inst = tool_instants(readings, layout)
    has_force = F.col("fx").isNotNull() | F.col("fy").isNotNull() | F.col("fz").isNotNull()
    has_pos = F.col("x").isNotNull() | F.col("y").isNotNull() | F.col("z").isNotNull()
    inst = inst.withColumn("_pt", F.when(has_pos, F.col(blocks.US))).withColumn("_force", has_force)
    scanned = blocks.prev_next_observation(inst, KEYS, ["x", "y", "z", "_pt"], want_next=False)
    return scanned.where("_force").select(
        *KEYS, "time", "fx", "fy", "fz",
        F.col("x__prev").alias("x"), F.col("y__prev").alias("y"), F.col("z__prev").alias("z"),
        F.timestamp_micros(F.col("_pt__prev")).alias("position_time"),
        ((F.col(blocks.US) - F.col("_pt__prev")) / F.lit(1000.0)).alias("lag_ms"),
    )


def forming_force_map(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, cell_mm: int = 10) -> DataFrame:
    """Force and depth per run, arm and square of ``cell_mm`` on the sheet.

    Each force instant counts in the square of the arm's latest position;
    instants that lack a force or position axis are skipped.
    """
    pairs = asof_force_position(readings, layout).where(_all_known(layout.force_fields + layout.position_fields))
    cells = [F.floor(F.col(axis) / cell_mm).cast("long").alias(f"cell_{axis}") for axis in ("x", "y")]
    return pairs.select(*KEYS, *cells, _total_force(layout).alias("force"), "z").groupBy(*KEYS, "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("force").alias("mean_force_n"), F.max("force").alias("peak_force_n"),
        F.min("z").alias("deepest_mm"))


def design_repeatability_map(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Where repeated formings of one part design differ, per arm and 10 mm square.

    ``readings`` also name the ``design_id`` that their run formed.  Every run with
    the square counts once: ``mean_deepest_mm`` and ``mean_force_n`` are means over
    runs, ``deepest_range_mm`` and ``force_range_n`` the spread between them.
    ``design_runs`` are the design's runs with any square of the arm, ``runs``
    those with this one.
    """
    keyed = readings.withColumn("run_uuid", F.concat_ws("/", F.col("design_id").cast("string"), "run_uuid"))
    cells = forming_force_map(keyed, layout).withColumn("design_id", F.substring_index("run_uuid", "/", 1).cast("long"))
    formed = cells.select("design_id", "robot_id", "run_uuid").distinct().groupBy("design_id", "robot_id").agg(F.count("*").alias("design_runs"))
    spread = lambda c: F.max(c) - F.min(c)
    squares = cells.groupBy("design_id", "robot_id", "cell_x", "cell_y").agg(
        F.count("*").alias("runs"), F.avg("deepest_mm").alias("mean_deepest_mm"), spread("deepest_mm").alias("deepest_range_mm"),
        F.avg("mean_force_n").alias("mean_force"), spread("mean_force_n").alias("force_range_n"))
    return squares.join(formed, ["design_id", "robot_id"]).select(
        "design_id", "robot_id", "cell_x", "cell_y", "design_runs", "runs", "mean_deepest_mm", "deepest_range_mm",
        F.col("mean_force").alias("mean_force_n"), "force_range_n")


# ------------------------------------------------------------ forming layers


def with_depth_step(instants: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, step_mm: float = 1.0) -> DataFrame:
    """Add ``step``: how many whole ``step_mm`` the arm has reached below its first depth.

    Instants before the first depth have step 0; arms without any depth in
    a run are left out.  The deepest point so far and the first depth come
    from a summary per time block, so a long run is split across tasks.
    """
    w_block = Window.partitionBy(*KEYS, blocks.BLK).orderBy(blocks.US)
    inner = instants.withColumn("_low", F.min("z").over(w_block))
    summary = instants.groupBy(*KEYS, blocks.BLK).agg(
        F.min("z").alias("_low"), F.min(F.when(F.col("z").isNotNull(), F.struct(blocks.US, "z"))).alias("_first"))
    w_run = Window.partitionBy(*KEYS)
    w_before = w_run.orderBy(blocks.BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*KEYS, blocks.BLK, F.min("_low").over(w_before).alias("_low_before"),
                           F.min("_first").over(w_run).getField("z").alias("_z0"))
    depth = F.col("_z0") - F.least("_low", "_low_before")
    return inner.join(carry, [*KEYS, blocks.BLK]).where(F.col("_z0").isNotNull()).withColumn(
        "step", F.coalesce(F.floor(depth / step_mm), F.lit(0)).cast("int")).drop("_low", "_low_before")


def _numbered(layers: DataFrame) -> DataFrame:
    """Number the layers of each run and arm from 1; a step may be passed over."""
    return layers.withColumn("layer", F.row_number().over(Window.partitionBy(*KEYS).orderBy("step")))


def layer_segmentation(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, step_mm: float = 1.0) -> DataFrame:
    """The forming layers of every run and arm, from depth readings.

    The tool presses down layer after layer: a new layer starts when the arm
    gets a further ``step_mm`` below its first depth in the run.  One row per
    layer with its time span, number of depth instants and depth.  Pass
    plausible readings: one spike would end all layers.
    """
    depths = with_depth_step(tool_instants(readings.where(F.col("field") == "z"), layout), layout, step_mm)
    layers = depths.groupBy(*KEYS, "step").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("z").alias("samples"),
        F.min("z").alias("min_z"), F.avg("z").alias("mean_z"), F.first("_z0").alias("_z0"))
    return _numbered(layers).select(
        *KEYS, "layer", "start_time", "end_time",
        whole_ms_between(F.col("start_time"), F.col("end_time")).alias("duration_ms"), "samples",
        (F.col("_z0") - F.col("min_z")).alias("depth_mm"), "min_z", "mean_z")


def layer_process_report(readings: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, step_mm: float = 1.0) -> DataFrame:
    """Distance travelled and force met in every layer of :func:`layer_segmentation`.

    An instant belongs to the latest layer begun, earlier ones to the first.
    Path length joins consecutive instants of a layer at which x, y and z
    were all read; force points are instants with fx, fy and fz.
    """
    steps = with_depth_step(tool_instants(readings, layout), layout, step_mm)
    point = F.struct("step", *layout.position_fields)
    path = blocks.previous_rows(steps.where(_all_known(layout.position_fields)), KEYS, point, name="_p")
    moved = F.sqrt(sum((F.col(a) - F.col(f"_p__lag1.{a}")) ** 2 for a in layout.position_fields))
    travelled = path.select(*KEYS, "step", F.when(F.col("_p__lag1.step") == F.col("step"), moved).alias("mm"),
                            F.lit(None).cast("double").alias("force"), blocks.US)
    met = steps.select(*KEYS, "step", F.lit(None).cast("double").alias("mm"), _total_force(layout).alias("force"), blocks.US)
    peak = F.max(F.when(F.col("force").isNotNull(), F.struct("force", (-F.col(blocks.US)).alias("before"))))
    layers = travelled.unionByName(met).groupBy(*KEYS, "step").agg(
        F.coalesce(F.sum("mm"), F.lit(0.0)).alias("path_length_mm"), F.count("force").alias("force_points"),
        F.avg("force").alias("mean_force_n"), peak.alias("_peak"))
    return _numbered(layers).select(
        *KEYS, "layer", "path_length_mm", "force_points", "mean_force_n", F.col("_peak.force").alias("peak_force_n"),
        F.timestamp_micros(-F.col("_peak.before")).alias("peak_time"))
