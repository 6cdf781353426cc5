import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from forgeline.operators import quantiles
from forgeline.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("buckets,small", [(4, 3), (16, 1), (4096, 4096)])
def test_exact_percentiles_match_brute_force(spark, buckets, small):
    rnd = random.Random(11)
    rows = []
    for g in range(6):
        n = [1, 2, 7, 40, 300, 1000][g]
        for _ in range(n):
            v = rnd.choice([rnd.gauss(0, 1) * 10 ** rnd.randint(-3, 3), 5.0, 5.0, float(rnd.randint(0, 3))])
            rows.append((f"g{g}", v))
        rows.append((f"g{g}", None))
        rows.append((f"g{g}", float("nan")))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", qs, buckets=buckets, small=small).collect()}
    assert set(got) == {f"g{g}" for g in range(6)} | {"empty"}
    assert all(got["empty"][f"p_{i}"] is None for i in range(len(qs)))
    for g in range(6):
        vals = np.array([v for k, v in rows if k == f"g{g}" and v is not None and v == v])
        for i, q in enumerate(qs):
            want = np.percentile(vals, q * 100, method="linear")
            assert got[f"g{g}"][f"p_{i}"] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_infinite_and_huge_values_count(spark):
    inf = float("inf")
    groups = {"a": [-inf, inf, inf, *[i / 7 for i in range(6000)]], "b": [inf] * 5, "c": [-inf, 1.0], "d": [-1.7e308, 0.0, 1.7e308] * 40, "e": [-inf, 2.0, 2.0, inf]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    qs = [0.0, 0.5, 0.9, 1.0]
    for r in exact_percentiles(df, ["k"], "v", qs, buckets=64, small=16).collect():
        held = sorted(groups[r.k])
        for i, q in enumerate(qs):
            at, part = divmod((len(held) - 1) * q, 1)
            low, high = held[int(at)], held[min(int(at) + 1, len(held) - 1)]
            want = low if low == high or part == 0 else (1 - part) * low + part * high
            assert r[f"p_{i}"] == pytest.approx(want, rel=1e-12), (r.k, q)


def test_percentiles_of_one_range_share_their_counts(spark, monkeypatch):
    looked_through, within = [], quantiles._within
    monkeypatch.setattr(quantiles, "_within", lambda vals, ranges, *rest: looked_through.append(ranges.count()) or within(vals, ranges, *rest))
    df = spark.range(1000).select(F.lit("g").alias("k"), F.col("id").cast("double").alias("v"))
    [found] = exact_percentiles(df, ["k"], "v", [0.25, 0.5, 0.75]).collect()
    assert looked_through[0] == 1
    assert (found.p_0, found.p_1, found.p_2) == (249.75, 499.5, 749.25)


def test_more_groups_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MOST_BROADCAST", 1)
    df = spark.range(3000).select((F.col("id") % 3).alias("k"), F.floor(F.col("id") / 3).cast("double").alias("v"))
    assert {(r.k, r.p_0) for r in exact_percentiles(df, ["k"], "v", [0.5], buckets=16, small=8).collect()} == {(k, 499.5) for k in range(3)}
