"""Physical plan shape of the core pipeline."""

import contextlib
import io

import pytest

from forgeline.operators.clean import clean_readings, distinct_readings
from forgeline.operators.stats import runtime_stats
from forgeline.plans import pipeline
from forgeline.sources.tables import read_table


def _plan(spark, df):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        return buf.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "readings")


def test_kinematics_runs_in_the_jvm_without_look_ahead_frames(spark, raw):
    plan = _plan(spark, pipeline.kinematics(raw))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # a frame from the current row to the end of the partition is re-aggregated per row
    assert "currentrow$(),unboundedfollowing$()" not in plan.replace(" ", "").lower()


def test_readings_are_shuffled_once_and_the_shuffle_is_reused(spark, raw):
    plan = _plan(spark, pipeline.kinematics(raw))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert "ReusedExchange" in tree
    exchanges = [ln for ln in plan.splitlines() if "hashpartitioning(run_uuid" in ln and "_blk" in ln
                 and "REPARTITION_BY_COL" in ln]
    assert len(exchanges) == 1


def test_runtime_stats_reads_only_the_columns_it_needs(spark, raw):
    plan = _plan(spark, runtime_stats(pipeline.kinematics(raw)))
    schemas = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")]
    assert schemas and all("sensor_type" not in s for s in schemas)


def _shuffled_columns(plan):
    """Input columns of every exchange."""
    parts = [part.splitlines() for part in plan.split("\n\n") if " Exchange" in part.split("\n")[0] and part.startswith("(")]
    return [line for part in parts for line in part if line.startswith("Input")]


def test_clean_readings_shuffle_raw_values_and_no_hashes(spark, raw):
    [columns] = _shuffled_columns(_plan(spark, clean_readings(raw)))
    assert "raw_record_hash_code" not in columns


def test_matched_readings_are_shuffled_once(spark, raw):
    [columns] = _shuffled_columns(_plan(spark, pipeline.matched_readings(distinct_readings(raw))))
    assert "raw_record_hash_code" not in columns


def test_staged_values_shuffle_no_hashes(spark, raw):
    columns = _shuffled_columns(_plan(spark, pipeline.staged_base_values(raw)))
    assert columns and not any("raw_record_hash_code" in c for c in columns)
