"""Statistical models over readings and samples: robust bounds, clipping,
regression, clustering and anomaly scores.

Fits are sums of per-row terms aggregated per group, so they run as
ordinary partial aggregates; only fixed-size results (coefficients, a
covariance matrix, cluster centres) ever reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT, SensorLayout
from forgeline.operators.clean import known_channel, with_channel
from forgeline.operators.motion import usable
from forgeline.operators.quantiles import exact_percentiles
from forgeline.sources.store import stored
from forgeline.sources.tables import broadcast_if_small


def channel_values(clean: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Clean rows on one of the twelve channels with a usable value."""
    return with_channel(clean).where(known_channel(F.col("channel"), layout) & usable(F.col("value")))


def flag_outliers(clean: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, k: float = 3.0) -> DataFrame:
    """Readings outside ``[q1 - k*iqr, q3 + k*iqr]`` of their run and channel."""
    vals = channel_values(clean, layout)
    quart = exact_percentiles(vals, ["run_uuid", "channel"], "value", [0.25, 0.75])
    quart = quart.select("run_uuid", "channel", F.col("p_0").alias("q1"), F.col("p_1").alias("q3"))
    joined = vals.join(quart, ["run_uuid", "channel"])
    iqr = F.col("q3") - F.col("q1")
    out = joined.where((F.col("value") < F.col("q1") - iqr * k) | (F.col("value") > F.col("q3") + iqr * k))
    return out.select("run_uuid", "channel", "raw_record_hash_code", "time", "value", "q1", "q3")


def iterative_sigma_clip(clean: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT, k: float = 4.0, salts: int = 32) -> DataFrame:
    """Per run and channel, drop values beyond ``k`` standard deviations until
    a round drops nothing.

    What a round keeps lies between two values, so only these bounds, the mean
    and the deviation are carried from round to round, one row per run and
    channel.  The readings are stored once and never rewritten, and a round
    reads them only for groups that still lost a value in the last one.  Values
    carry a salt, so a long run is spread over many tasks.
    """
    keys = ["run_uuid", "channel"]
    vals = stored(channel_values(clean, layout).select(*keys, "value", (F.monotonically_increasing_id() % salts).alias("_salt")))
    summary = [F.count("value").alias("kept"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"),
               F.min("value").alias("_low"), F.max("value").alias("_high")]
    first = vals.groupBy(*keys).agg(*summary)
    state = first.select("*", F.col("kept").alias("_all"), F.lit(0).alias("rounds"), F.lit(True).alias("_open")).checkpoint(eager=True)
    every_salt = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("_salt")
    # the mean of equal values can be off by a rounding step
    far = (F.col("_s") > 0) & (F.abs(F.col("value") - F.col("_m")) > F.col("_s") * k)
    while not (unsettled := state.where("_open")).isEmpty():
        bounds = unsettled.select(*keys, F.col("_low").alias("_from"), F.col("_high").alias("_to"), F.col("mean").alias("_m"), F.col("stddev").alias("_s"), every_salt)
        left = vals.join(broadcast_if_small(bounds, 200_000), [*keys, "_salt"]).where(F.col("value").between(F.col("_from"), F.col("_to")) & ~far)
        now = left.groupBy(*keys).agg(*summary)
        before = unsettled.select(*keys, F.col("kept").alias("_before"), "_all", "rounds")
        dropped = F.col("kept") < F.col("_before")
        after = before.join(now, keys, "left").withColumn("kept", F.coalesce("kept", F.lit(0))).select(
            *now.columns, "_all", (F.col("rounds") + dropped.cast("int")).alias("rounds"), dropped.alias("_open"))
        state = state.where("not _open").union(after).checkpoint(eager=True)
    return state.select(*keys, "kept", (F.col("_all") - F.col("kept")).alias("removed"), "mean", "stddev", "rounds")


def force_linear_model(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per run and arm, OLS fit of total force on speed, acceleration and depth.

    One grouped aggregate gives the means and the sums of products of the
    centred regressors and target (centring keeps the normal equations well
    conditioned); it is combined before the shuffle, so a long run is spread
    over many tasks.  Every run and arm has a row; without a usable sample
    its ``n`` is 0 and the rest null.  Each group's 3x3 system is solved inside the
    executors (``mapInPandas`` over the summary rows); the intercept and r2
    follow from the same sums.
    """
    names = ["y", "x1", "x2", "x3"]
    parts = []
    for r in layout.robots:
        f, v, a, z = (F.col(f"f{r}"), F.col(f"v{r}"), F.col(f"a{r}"), F.col(f"z_{r}"))
        ok = usable(f) & usable(v) & usable(a) & usable(z)
        parts.append(F.struct(F.lit(r).alias("robot_id"), *[F.when(ok, c).alias(n) for n, c in zip(names, (f, v, a, z))]))
    keys = ["run_uuid", "robot_id"]
    rows = kin.select("run_uuid", F.explode(F.array(*parts)).alias("arm")).select("run_uuid", "arm.*")
    products = [
        (F.covar_pop(names[i], names[j]) * F.count("y")).alias(f"s_{i}_{j}") for i in range(4) for j in range(i, 4)
    ]
    sums = rows.groupBy(*keys).agg(F.count("y").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in names], *products)

    def solve(pdf):
        import numpy as np
        import pandas as pd
        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"])
            res = {"run_uuid": row["run_uuid"], "robot_id": row["robot_id"], "n": n,
                   "b0": None, "b_speed": None, "b_accel": None, "b_depth": None, "r2": None}
            if n >= 4:
                xx = np.array([[row[f"s_{min(i, j)}_{max(i, j)}"] for j in range(1, 4)] for i in range(1, 4)])
                xy = np.array([row[f"s_0_{i}"] for i in range(1, 4)])
                d = np.sqrt(np.diag(xx))
                if np.all(d > 0):
                    scaled = xx / np.outer(d, d)
                    eig = np.linalg.eigvalsh(scaled)
                    if eig.min() > 1e-12 * eig.max():
                        b = np.linalg.solve(scaled, xy / d) / d
                        b0 = row["m_y"] - b @ np.array([row["m_x1"], row["m_x2"], row["m_x3"]])
                        sst = row["s_0_0"]
                        sse = sst - 2 * b @ xy + b @ xx @ b
                        res.update(b0=b0, b_speed=b[0], b_accel=b[1], b_depth=b[2],
                                   r2=(1 - sse / sst) if sst > 0 else None)
            out.append(res)
        return pd.DataFrame(out, columns=["run_uuid", "robot_id", "n", "b0", "b_speed", "b_accel", "b_depth", "r2"])

    schema = "run_uuid string, robot_id string, n long, b0 double, b_speed double, b_accel double, b_depth double, r2 double"
    return sums.mapInPandas(lambda batches: (solve(pdf) for pdf in batches), schema)


def kmeans_motion_states(kin: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster samples of arm 1 by (speed, acceleration, force) into ``k`` states.

    Features are taken as logarithms, as single jerks reach accelerations far
    above all others, then standardised and clustered with Spark ML's distributed
    k-means; states are numbered by increasing mean speed, so state 0 is the
    stillest (idle) and the last the fastest (approach).  Pass samples of
    plausible readings: a few spikes would take up whole clusters.  The three
    features are checkpointed, because every pass of the fit reads them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = ["v1", "a1", "f1"]
    data = kin.where(usable(F.col("v1")) & usable(F.col("a1")) & usable(F.col("f1"))).select(
        "run_uuid", "time", "v1", "a1", "f1", *[F.log1p(c).alias(f"_log_{c}") for c in features]).checkpoint(eager=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_log_{c}" for c in features], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="_c", k=k, seed=seed),
    ])
    model = pipe.fit(data)
    scored = model.transform(data)
    order = scored.groupBy("_c").agg(F.avg("v1").alias("_mv"))
    from pyspark.sql import Window
    order = order.withColumn("state", (F.row_number().over(Window.orderBy("_mv", "_c")) - 1).cast("int"))
    return scored.join(F.broadcast(order.select("_c", "state")), "_c").select(
        "run_uuid", "time", "v1", "a1", "f1", "state")


def force_anomaly_scores(kin: DataFrame, layout: SensorLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Mahalanobis distance of each sample's arm force vector from all runs.

    The model is the mean and covariance of (fx, fy, fz) of each arm over
    every complete sample of every run: a fixed 3x3 matrix per arm, computed
    with one aggregate.  Pass samples of plausible readings: spikes would
    widen the model until nothing looks unusual.  ``score_<k>`` is the distance of the sample's force
    vector; null where the vector is incomplete.
    """
    axes = {r: layout.arm_channels(r, layout.force_fields) for r in layout.robots}
    complete = {r: usable(F.col(fs[0])) & usable(F.col(fs[1])) & usable(F.col(fs[2])) for r, fs in axes.items()}
    aggs = []
    for r, fs in axes.items():
        known = [F.when(complete[r], F.col(c)) for c in fs]
        aggs += [F.avg(c).alias(f"m{r}_{i}") for i, c in enumerate(known)]
        aggs += [F.covar_pop(known[i], known[j]).alias(f"c{r}_{i}{j}") for i in range(3) for j in range(i, 3)]
    forces = kin.select("run_uuid", "time", *layout.force_channels).checkpoint(eager=True)
    model = forces.agg(*aggs).first()
    scores = []
    for r, fs in axes.items():
        if model[f"m{r}_0"] is None:
            scores.append(F.lit(None).cast("double").alias(f"score_{r}"))
            continue
        cov = np.array([[model[f"c{r}_{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)])
        inv = np.linalg.pinv(cov)
        d = [F.col(c) - F.lit(model[f"m{r}_{i}"]) for i, c in enumerate(fs)]
        quad = sum(d[i] * d[j] * F.lit(float(inv[i, j])) for i in range(3) for j in range(3))
        scores.append(F.when(complete[r], F.sqrt(F.greatest(quad, F.lit(0.0)))).alias(f"score_{r}"))
    return forces.select("run_uuid", "time", *scores)
