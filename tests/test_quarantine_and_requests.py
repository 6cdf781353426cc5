"""Setting unusable readings aside and answering export requests.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT
from forgeline.operators.clean import RAW_COLUMNS
from forgeline.plans import quarantine
from forgeline.sources.store import TableStore
from helpers import EPOCH, raw_df, reading, worked_example_rows


def _tables(spark, folder):
    rows = worked_example_rows(1.0) + [reading("no time", "x", 1, 1.0), reading(30, "x", 1, 1e9), reading(40, "q", 1, 1.0)]
    raw_df(spark, rows + [reading(0, "x", 1, None, run=2.0)] * 2).write.parquet(f"{folder}/readings.parquet")
    late = raw_df(spark, [reading(70, "fx", 1, 7.0)]).select(
        F.lit(1).cast("long").alias("batch_id"), F.lit(EPOCH).alias("landed_at"), *RAW_COLUMNS)
    late.write.parquet(f"{folder}/delivered_readings.parquet")
    limits = [(c, -1000.0, 1000.0) for c in DEFAULT_LAYOUT.channels]
    spark.createDataFrame(limits, "channel string, min_value double, max_value double").write.parquet(
        f"{folder}/channel_limits.parquet")
    return str(folder)


def test_every_row_is_either_set_aside_or_passed_on(spark, tmp_path):
    folder = _tables(spark, tmp_path)
    bad = quarantine.quarantine_readings_job(spark, folder)
    assert sorted(r.reason for r in bad.collect()) == ["bad_time", "null_value", "null_value", "out_of_range", "unknown_channel"]
    # no usable row is repeated here, so cleaning keeps them all
    usable = TableStore(spark).read("work", "usable_readings_clean")
    total = sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("readings", "delivered_readings"))
    assert bad.count() + usable.count() == total


def test_tables_are_built_from_usable_rows(spark, tmp_path):
    rows = {r.run_uuid: r for r in quarantine.etl_with_quarantine_job(spark, _tables(spark, tmp_path)).collect()}
    assert (rows["1"].readings_in, rows["1"].quarantined, rows["1"].run_time) == (25, 3, 0.07)
    assert (rows["2"].readings_in, rows["2"].quarantined, rows["2"].run_start_time) == (2, 2, None)
    store = TableStore(spark)
    assert store.read("trns", "base_values").select("run_uuid").distinct().count() == 1
    assert store.read("trns", quarantine.QUARANTINE).count() == 5


def test_too_many_unusable_readings_fail_the_job(spark, tmp_path):
    folder = _tables(spark, tmp_path)
    before = TableStore(spark).versions("trns")
    with pytest.raises(ValueError, match="5 of 27 readings"):
        quarantine.etl_with_quarantine_job(spark, folder, most_quarantined=0.1)
    assert TableStore(spark).versions("trns") == before
