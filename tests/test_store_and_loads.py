import tempfile

import pytest
from pyspark.sql import functions as F

from forgeline.operators.clean import clean_readings
from forgeline.plans import pipeline
from forgeline.sources.store import TableStore
from helpers import at, raw_df, reading, worked_example_rows


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_publish_switches_tables_together(spark):
    store = _store(spark)
    a = spark.range(3).withColumnRenamed("id", "x")
    store.publish("trns", {"one": a, "two": a})
    assert store.read("trns", "one").count() == 3
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up failure"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        store.publish("trns", {"one": spark.range(7).withColumnRenamed("id", "x"), "two": bad})
    assert store.read("trns", "one").count() == 3
    assert store.read("trns", "two").count() == 3


def test_the_last_commit_counts_not_the_last_start(spark, monkeypatch):
    store = _store(spark)
    store.replace("trns", "one", spark.range(3))
    monkeypatch.setattr(TableStore, "new_version", staticmethod(lambda: "000000000000001-begun-long-ago"))
    store.replace("trns", "one", spark.range(5))
    assert store.read("trns", "one").count() == 5


def test_sensor_etl_run_publishes_four_tables_and_reruns_alike(spark):
    store = _store(spark)
    raw = raw_df(spark, worked_example_rows())
    first = pipeline.run_sensor_etl(spark, raw, store)
    assert set(first) == {"base_values", "calculated_features", "calculated_summary", "runtime_stats"}
    stamps = {name: {r[0] for r in df.select("etl_update_ts").distinct().collect()} for name, df in first.items()}
    assert len(set().union(*stamps.values())) == 1
    second = pipeline.run_sensor_etl(spark, raw, store)
    cols = ["run_uuid", "run_time", "total_distance_travelled"]
    assert second["runtime_stats"].select(*cols).collect() == first["runtime_stats"].select(*cols).collect()


def test_bad_time_fails_before_anything_is_published(spark):
    store = _store(spark)
    pipeline.run_sensor_etl(spark, raw_df(spark, worked_example_rows()), store)
    with pytest.raises(Exception):
        pipeline.run_sensor_etl(spark, raw_df(spark, worked_example_rows() + [("soon", 1.0, "x", 1, 1.0, "encoder")]), store)
    assert store.read("trns", "runtime_stats").first().total_distance_travelled == pytest.approx(0.093)


def _delivered(spark, rows_by_batch):
    out = []
    for b, (landed, rows) in rows_by_batch.items():
        out += [(b, landed, *r) for r in rows]
    schema = "batch_id long, landed_at timestamp, " + "time string, value double, field string, robot_id bigint, run_uuid double, sensor_type string"
    return spark.createDataFrame(out, schema)


def test_clean_table_keeps_padded_repeats_apart(spark):
    clean = clean_readings(raw_df(spark, [reading(0, "x", 1, 1.0), reading(0, "\tx", 1, 1.0)]))
    assert sorted(r.field for r in clean.collect()) == ["x", "x"]
