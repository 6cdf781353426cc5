"""SQL stages, partial publications and bucketed tables.  All readings are made up for the tests."""

import tempfile

import pytest
from pyspark.sql import functions as F
from forgeline.plans import  pipeline
from forgeline.sources.bucketed import publish_bucketed
from forgeline.sources.store import TableStore
from helpers import at, raw_df, reading, worked_example_rows


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_tare_stage_zeroes_forces_at_the_start_of_a_run(spark, store):
    rows = worked_example_rows() + [reading(5, "fx", 2, 8.0), reading(30, "fx", 2, 10.0)]
    plain = pipeline.run_sensor_etl(spark, raw_df(spark, rows), store)["base_values"].orderBy("time").collect()
    tared = pipeline.run_sensor_etl(spark, raw_df(spark, rows), store, stages=[pipeline.TARE_LOAD_CELLS])
    found = tared["base_values"].orderBy("time").collect()
    zero = {"fx_1": 3.0, "fy_1": -4.0, "fz_1": 12.0, "fx_2": 8.0}
    assert len(found) == len(plain)
    for before, after in zip(plain, found):
        for c in pipeline.DEFAULT_LAYOUT.channels:
            assert after[c] == (None if before[c] is None else before[c] - zero.get(c, 0.0)), c
    features = tared["calculated_features"].orderBy("time").collect()
    assert [r.f1 for r in features] == [abs(r.fx_1) + abs(r.fy_1) + abs(r.fz_1) for r in found]
    assert features[0].trns_record_hash_code == found[0].trns_record_hash_code != plain[0].trns_record_hash_code


@pytest.mark.parametrize("query", ["SELECT run_uuid, time, x_1 FROM {src}", "SELECT * FROM", "SELECT * EXCEPT (x_1), raise_error('made up') AS x_1 FROM {src}"])
def test_failing_stage_leaves_the_tables(spark, store, tmp_path, query):
    before = pipeline.run_sensor_etl(spark, raw_df(spark, worked_example_rows()), store)["runtime_stats"].collect()
    (tmp_path / "stage.sql").write_text(query)
    with pytest.raises(Exception):
        pipeline.run_sensor_etl(spark, raw_df(spark, worked_example_rows(2.0)), store, stages=[tmp_path / "stage.sql"])
    assert store.read("trns", "runtime_stats").collect() == before


def test_partial_versions_replace_only_their_keys(spark, store):
    table = lambda **rows: spark.createDataFrame(list(rows.items()), "k string, v long")
    keys = lambda *k: spark.createDataFrame([(x,) for x in k], "k string")
    current = lambda: {tuple(r) for r in store.read("trns", "t").collect()}
    store.publish("trns", {"t": table(a=1, b=2, c=3)})
    store.publish("trns", {"t": table(b=20, d=40)}, replacing=keys("b", "c", "d"))
    assert current() == {("a", 1), ("b", 20), ("d", 40)}
    store.publish("trns", {"t": table(d=41)}, replacing=keys("d"))
    assert current() == {("a", 1), ("b", 20), ("d", 41)}
    store.publish("trns", {"t": table(z=0)})
    assert current() == {("z", 0)}


def test_bucketed_tables_join_without_a_shuffle(spark):
    rows = spark.range(500).select((F.col("id") % 3).cast("string").alias("run_uuid"), F.timestamp_seconds("id").alias("time"), "id")
    publish_bucketed(spark, {"made_up_samples": rows, "made_up_features": rows.withColumn("v1", F.col("id") * 2.0)}, buckets=4)
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as with tables too large to send around
    try:
        joined = spark.table("made_up_samples").join(spark.table("made_up_features"), ["run_uuid", "time"])
        assert joined.where("v1 = 2 * made_up_samples.id").count() == 500
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
