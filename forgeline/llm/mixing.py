"""Mixing sources to target weights along a training curriculum.

Every source has a target number of words and a weight schedule: how large its
part of the mix is at each moment of training.  The integral of the schedule is
the source's cumulative demand.  The documents of a source, in a fixed random
order, meet that demand one after another; inverting it gives the moment at
which each is due.  Sorting by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each source is put in order in so many blocks, each on its own.
BLOCKS = 1024
#: Columns of the plan beside those of the documents.
ADDED = ("size", "source_size", "target", "copies", "moments")


def _repeating(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(rank - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_epochs: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, get ``weights``, repeating, and share ``total_share`` times all
    words by weight.  No target exceeds ``most_epochs`` times its source; the
    excess goes to the others by weight.  So a target is the smaller of that
    limit and weight times one common level, which the sums over the sources
    below a limit give directly.  Works on one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reached_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(ordered)).withColumn("weight", _repeating(weights, F.col("rank")))
    limited = ranked.withColumn("most", most_epochs * F.col("source_size")).withColumn("reached_at", F.col("most") / F.col("weight"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(
        by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    found = limited.withColumn("level", level)
    # beyond the first source that stays below its limit the level only falls
    common = F.max(F.when(F.col("level") <= F.col("reached_at"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    return found.select("source", "source_size", "rank", target.alias("target"))


def _moment(demand: Column, ramp: Column) -> Column:
    """Moment, from 0 to 1, at which a share ``demand`` of a source is used up.

    The schedule runs from 1 - ramp to 1 + ramp, so by moment t the share
    (1 - ramp) t + ramp t^2 is due; this is the inverse.
    """
    rest = 1 - ramp
    return 2 * demand / (rest + F.sqrt(rest * rest + 4 * ramp * demand))


def mix_plan(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5, most_epochs: float = 2.0,
             ramps: tuple[float, ...] = (-0.5, 0.0, 0.5)) -> DataFrame:
    """How often, and when, the mix takes each document.

    Adds ``size`` (words between ASCII white space; null text has none),
    ``source_size``, ``target`` (see :func:`source_targets`), ``copies`` (times
    taken, always whole) and ``moments`` (from 0 to 1, one per copy).  The words
    taken from a source differ from its target by half its longest document at
    most.  ``ramps``, repeating over the sources, tilt the schedules: below 0 a
    source comes early, above 0 late.  Rows that repeat a ``doc_id`` count
    separately.  Columns of these names in the input are replaced.
    """
    kept = [c for c in documents.columns if c not in ADDED]
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("mix"))
    sized = documents.select(
        *kept, F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_no_source"),
        order.alias("_order"), F.pmod(order, F.lit(BLOCKS)).alias("_block"),
    )
    in_source = Window.partitionBy("_source", "_no_source")
    blocks = sized.groupBy("_source", "_no_source", "_block").agg(F.sum("size").alias("block_size"))
    before = in_source.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
    source = F.when(~F.col("_no_source"), F.col("_source"))
    sizes = blocks.groupBy("_source", "_no_source").agg(F.sum("block_size").alias("source_size")).withColumn("source", source)
    targets = source_targets(sizes.select("source", "source_size"), weights, total_share, most_epochs).select(
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_no_source"), "source_size", "target", _repeating(ramps, F.col("rank")).alias("_ramp")
    )
    places = blocks.drop("block_size").join(targets, ["_source", "_no_source"])
    in_block = Window.partitionBy("_source", "_no_source", "_block").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    in_order = sized.withColumn("_within", F.sum("size").over(in_block) - F.col("size") / 2).drop("_order")
    placed = in_order.join(places, ["_source", "_no_source", "_block"]).withColumn("_middle", F.col("_before") + F.col("_within"))
    full = F.floor(F.col("target") / F.col("source_size"))
    extra = F.col("_middle") < F.col("target") - full * F.col("source_size")
    copies = F.when(F.col("size") > 0, full + extra.cast("long")).otherwise(0).cast("int")
    nth = F.transform(F.sequence(F.lit(1), F.col("copies")), lambda n: _moment(F.least(((n - 1) * F.col("source_size") + F.col("_middle")) / F.col("target"), F.lit(1.0)), F.col("_ramp")))
    moments = F.when(F.col("copies") > 0, nth).otherwise(F.array().cast("array<double>"))
    return placed.withColumn("copies", copies).select(*kept, "size", "source_size", "target", "copies", moments.alias("moments"))


def mix_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: ``documents`` with rows left out or repeated, in training order.

    Takes the settings of :func:`mix_plan` and returns the columns of
    ``documents``, range-sorted by the moment at which each copy is due.
    """
    own = {c: f"_own_{c}" for c in ADDED if c in documents.columns}
    plan = mix_plan(documents.withColumnsRenamed(own), **settings)
    copies = plan.select(*(F.col(own.get(c, c)).alias(c) for c in documents.columns), F.explode("moments").alias("_moment"))
    return copies.orderBy("_moment", "doc_id").drop("_moment")
