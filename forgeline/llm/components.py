"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.frames import checkpointed


def _with_least(links: DataFrame) -> DataFrame:
    """Each link ``a``-``b`` with ``least``, the smallest of ``a`` and its neighbours.

    The minimum is aggregated before the shuffle and joined back, so a node
    with very many links is never gathered; the join's large partitions are
    split by adaptive execution.
    """
    least = links.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("least"))
    return links.join(least, "a")


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest member of every linked node's component.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter, rows with a null are ignored.
    Returns ``node`` and ``component`` for each node that has a link to
    another one, with a row for the smallest member as well.

    Links are alternately rewired to the smallest neighbour among all and among
    smaller nodes until every component is a star, which takes a number of
    steps that grows with the logarithm of the nodes.  Each step is kept in the
    shared checkpoint folder.
    """
    state = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") != F.col("b")).where(links["a"].isNotNull() & links["b"].isNotNull()).distinct()
    )
    mark = None
    while True:
        both = state.union(state.select("b", "a"))
        large = _with_least(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        rewired = small.select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("least").alias("b"))
        state = checkpointed(rewired.where(F.col("a") != F.col("b")).distinct())
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select(F.col("b"), F.col("b")).distinct())
