"""Ordered per-run scans that never put a whole run into one task.

Gap filling, lags and running values are defined over each run in time
order.  A plain ``Window.partitionBy("run_uuid")`` would hand every run to a
single task, and one run may hold a large share of all rows.  Instead rows
are grouped by ``(keys, block)`` where a block is a fixed slice of time
(``SensorLayout.block_us``).  Each block is scanned on its own; what a block
needs from its past or future (the last observation of each column, the
last two rows) is taken from a per-block summary that is a tiny fraction of
the data, scanned per run, and joined back.  All work stays in Spark
windows, aggregates and joins.

Every function here expects the columns ``_us`` (epoch microseconds) and
``_blk`` (block number), added by :func:`add_block`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.sources.store import stored
from forgeline.sources.tables import broadcast_if_small

US = "_us"
BLK = "_blk"
#: Pieces that one time block can be cut into.
MOST_PIECES = 256


def add_block(df: DataFrame, block_us: int, time_col: str = "time") -> DataFrame:
    """Add epoch microseconds and the time block of every row."""
    return df.withColumn(US, F.unix_micros(F.col(time_col))).withColumn(
        BLK, F.floor(F.col(US) / F.lit(block_us)).cast("long")
    )


def time_block(block_us: int) -> Column:
    """The time block of a row, also where dense blocks were cut further."""
    return F.floor(F.col(US) / F.lit(block_us)).cast("long")


def split_dense_blocks(df: DataFrame, keys: Sequence[str], rows_per_block: int) -> DataFrame:
    """Cut blocks of more than ``rows_per_block`` rows into pieces of about that size.

    A quantile sketch of each block's instants gives the cut points, so the pieces
    have like numbers of rows however unevenly these lie in time.  Rows of one
    instant stay together, and blocks stay numbered in order of time.
    """
    sketched = df.groupBy(*keys, BLK).agg(
        F.count(F.lit(1)).alias("_rows"), F.call_function("kll_sketch_agg_bigint", F.col(US), F.lit(4 * MOST_PIECES)).alias("_sketch")
    ).where(F.col("_rows") > rows_per_block)
    every = F.array(*[F.lit(n / MOST_PIECES) for n in range(1, MOST_PIECES)])
    quantiles = sketched.withColumn("_at", F.call_function("kll_sketch_get_quantile_bigint", F.col("_sketch"), every))
    pieces = F.least(F.ceil(F.col("_rows") / rows_per_block), F.lit(MOST_PIECES))
    wanted = F.transform(F.sequence(F.lit(1), pieces - 1), lambda n: F.element_at("_at", F.floor(n * MOST_PIECES / pieces).cast("int")))
    # a sketch drops values at random; kept once, the cuts are the same for every part of the plan
    cuts = stored(quantiles.select(*keys, BLK, F.array_distinct(wanted).alias("_cuts")))
    piece = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col(US))), F.lit(0))
    marked = df.join(broadcast_if_small(cuts, 100_000), [*keys, BLK], "left")
    return marked.withColumn(BLK, F.col(BLK) * MOST_PIECES + F.when(F.col("_cuts").isNotNull(), piece).otherwise(0)).drop("_cuts")


def keyed_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys and time are known.

    Stating the non-null keys once, below the first shuffle, means the
    per-block summaries and the rows they are joined back to share one
    identical input plan, so Spark computes and shuffles it only once
    (the summary branch reuses the exchange).
    """
    cond = F.col(US).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def cluster_by_block(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by ``(keys, block)``.

    Later aggregates and windows whose grouping includes these columns then
    run without another shuffle.
    """
    return df.repartition(*keys, BLK)


def _lead_ignore_nulls(col: str) -> Column:
    return F.expr(f"lead(`{col}`) IGNORE NULLS")


def _lag_ignore_nulls(col: str) -> Column:
    return F.expr(f"lag(`{col}`) IGNORE NULLS")


def _block_window(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys, BLK).orderBy(*order)


def prev_next_observation(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order: Sequence[str] = (US,),
    want_next: bool = True,
) -> DataFrame:
    """Add ``<c>__prev`` and ``<c>__next`` for every column ``c``.

    ``<c>__prev`` is the nearest non-null value of ``c`` at or before the row
    and ``<c>__next`` the nearest at or after it, within the same ``keys`` in
    ``order``.  Both equal ``c`` where ``c`` is non-null.
    """
    w_in = _block_window(keys, order)
    w_past = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scans = {}
    for c in cols:
        scans[f"{c}__pin"] = F.last(F.col(c), ignorenulls=True).over(w_past)
        if want_next:
            scans[f"{c}__nin"] = F.coalesce(F.col(c), _lead_ignore_nulls(c).over(w_in))
    inner = df.withColumns(scans)

    def keyed(c: str) -> Column:
        return F.when(
            F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("v"))
        )

    aggs = [F.max(keyed(c)).getField("v").alias(f"{c}__blast") for c in cols]
    if want_next:
        aggs += [F.min(keyed(c)).getField("v").alias(f"{c}__bfirst") for c in cols]
    summary = df.groupBy(*keys, BLK).agg(*aggs)

    w_blk = Window.partitionBy(*keys).orderBy(BLK)
    carry_cols = [_lag_ignore_nulls(f"{c}__blast").over(w_blk).alias(f"{c}__cprev") for c in cols]
    if want_next:
        carry_cols += [
            _lead_ignore_nulls(f"{c}__bfirst").over(w_blk).alias(f"{c}__cnext") for c in cols
        ]
    carry = summary.select(*keys, BLK, *carry_cols)

    out = inner.join(carry, [*keys, BLK], "left")
    merged = {}
    for c in cols:
        merged[f"{c}__prev"] = F.coalesce(F.col(f"{c}__pin"), F.col(f"{c}__cprev"))
        if want_next:
            merged[f"{c}__next"] = F.coalesce(F.col(f"{c}__nin"), F.col(f"{c}__cnext"))
    out = out.withColumns(merged)
    drop = [f"{c}__pin" for c in cols] + [f"{c}__cprev" for c in cols]
    if want_next:
        drop += [f"{c}__nin" for c in cols] + [f"{c}__cnext" for c in cols]
    return out.drop(*drop)


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    record: Column,
    order: Sequence[str] = (US,),
    name: str = "_rec",
) -> DataFrame:
    """Add the previous two rows' ``record`` as ``<name>__lag1`` and ``<name>__lag2``.

    ``record`` is usually a struct of the values the caller needs from
    earlier rows.  Rows are ordered by ``order`` within ``keys``; the first
    row of a run has both lags null and the second has ``__lag2`` null.
    """
    w_in = _block_window(keys, order)
    w_all = Window.partitionBy(*keys, BLK)
    inner = df.withColumn(name, record).withColumns({
        "_rn": F.row_number().over(w_in),
        "_bn": F.count(F.lit(1)).over(w_all),
        "_l1": F.lag(F.col(name), 1).over(w_in),
        "_l2": F.lag(F.col(name), 2).over(w_in),
    })
    tail = inner.where(F.col("_rn") > F.col("_bn") - 2)
    summary = tail.groupBy(*keys, BLK).agg(
        F.max(F.when(F.col("_rn") == F.col("_bn"), F.struct(F.col(name).alias("r")))).getField("r").alias("_t0"),
        F.max(F.when(F.col("_rn") == F.col("_bn") - 1, F.struct(F.col(name).alias("r")))).getField("r").alias("_t1"),
    )
    w_blk = Window.partitionBy(*keys).orderBy(BLK)
    carry = summary.select(
        *keys,
        BLK,
        F.lag("_t0", 1).over(w_blk).alias("_p1"),
        F.coalesce(F.lag("_t1", 1).over(w_blk), F.lag("_t0", 2).over(w_blk)).alias("_p2"),
    )
    out = inner.join(carry, [*keys, BLK], "left")
    rn = F.col("_rn")
    out = out.withColumns({
        f"{name}__lag1": F.when(rn >= 2, F.col("_l1")).otherwise(F.col("_p1")),
        f"{name}__lag2": F.when(rn >= 3, F.col("_l2")).when(rn == 2, F.col("_p1")).otherwise(F.col("_p2")),
    })
    return out.drop("_rn", "_bn", "_l1", "_l2", "_p1", "_p2")


def with_halo(df: DataFrame, lookback_us: int, block_us: int) -> DataFrame:
    """Copy rows near the end of a block into the next block.

    Adds ``_hblk`` (the block a copy belongs to) and ``_native`` (true for
    the original row).  A window partitioned by ``(keys, _hblk)`` then sees,
    for every native row, all rows up to ``lookback_us`` before it, as long
    as ``lookback_us <= block_us``.  Keep only native rows afterwards.
    """
    if lookback_us > block_us:
        raise ValueError("lookback must not exceed the block length")
    own = time_block(block_us)
    edge = (own + 1) * F.lit(block_us) - F.lit(lookback_us)
    copies = F.when(
        F.col(US) > edge,
        F.array(F.struct(own.alias("b"), F.lit(True).alias("n")),
                F.struct((own + 1).alias("b"), F.lit(False).alias("n"))),
    ).otherwise(F.array(F.struct(own.alias("b"), F.lit(True).alias("n"))))
    return (
        df.withColumn("_h", F.explode(copies))
        .withColumn("_hblk", F.col("_h.b"))
        .withColumn("_native", F.col("_h.n"))
        .drop("_h")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order: Sequence[str] = (US,),
) -> DataFrame:
    """Add ``<c>__run``: the sum of ``c`` over the rows up to and including this
    one within ``keys`` in ``order``, nulls skipped (null while none seen).

    Each block sums its own rows; a prefix sum over the per-block totals gives
    what earlier blocks contribute.
    """
    w_past = _block_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = df.withColumns({f"{c}__in": F.sum(F.col(c)).over(w_past) for c in cols})
    totals = df.groupBy(*keys, BLK).agg(*[F.sum(c).alias(f"{c}__bt") for c in cols])
    w_before = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BLK, *[F.sum(f"{c}__bt").over(w_before).alias(f"{c}__cb") for c in cols])
    out = inner.join(carry, [*keys, BLK], "left")
    sums = {}
    for c in cols:
        inside, before = F.col(f"{c}__in"), F.col(f"{c}__cb")
        sums[f"{c}__run"] = F.when(inside.isNull(), before).when(before.isNull(), inside).otherwise(before + inside)
    out = out.withColumns(sums)
    return out.drop(*[f"{c}__in" for c in cols], *[f"{c}__cb" for c in cols])


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every ``keys`` group in ``order``, ranked from 1.

    Ranking happens in two rounds: first within each ``(keys, block)``, which
    keeps at most ``k`` candidates per block, then over the candidates of the
    whole group.  ``order`` must be a total order (add a tie-breaker).
    """
    local = Window.partitionBy(*keys, BLK).orderBy(*order)
    candidates = df.withColumn("_lr", F.row_number().over(local)).where(F.col("_lr") <= k).drop("_lr")
    overall = Window.partitionBy(*keys).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(overall)).where(F.col(rank_col) <= k)
