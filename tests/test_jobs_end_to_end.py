"""First and last steps of the dataflow, run as jobs over a small data folder.  All readings are made up for the tests."""

import gzip
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgeline.config import DEFAULT_LAYOUT
from forgeline.operators.models import force_anomaly_scores
from forgeline.plans import pipeline, reports
from helpers import at, raw_df, reading, worked_example_rows


@pytest.fixture(scope="module")
def rows():
    odd = [reading(5, "fx ", 1, 9.0, run=2.0), reading(5, "q", 1, 1.0, run=2.0), reading(20, "fx", 1, 2.0), reading(60, "x", 2, None)]
    return worked_example_rows() + worked_example_rows()[:3] + odd


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cell"))
    raw_df(spark, rows).write.parquet(f"{path}/readings.parquet")
    declared = [("readings", "time", "TIMESTAMP"), ("readings", "value", "FLOAT"), ("readings", "run_uuid", "INTEGER"), ("readings", "gone", "STRING"), ("other", "field", "STRING")]
    spark.createDataFrame(declared, "table_name string, column_name string, data_type string").write.parquet(f"{path}/column_dictionary.parquet")
    return path


def test_raw_readings_are_loaded_as_they_are(spark, folder, rows):
    for _ in range(2):      # a second load takes the place of the first
        assert Counter(tuple(r) for r in pipeline.load_raw_readings_job(spark, folder).collect()) == Counter(rows)


def exported_lines(df):
    """Lines of the exported files in the order of their names."""
    lines = []
    for file in sorted(unquote(urlparse(f).path) for f in df.inputFiles()):
        with gzip.open(file, "rt") as part:
            header, *body = part.read().splitlines()
            lines += body
    return header.split(","), [line.split(",") for line in lines]


def test_lineage_tells_which_readings_survived(spark, folder):
    found = reports.raw_to_sample_lineage_job(spark, folder)
    at_conflict = found.where((F.col("time") == F.lit(at(20))) & (F.col("channel") == "fx_1")).collect()
    assert sorted(r.kept for r in at_conflict) == [False, True]      # 5.0 and 2.0: the smaller one stays
    unknown = found.where("run_uuid = '2' AND channel IS NULL").collect()
    assert [r.kept for r in unknown] == [False] and unknown[0].trns_record_hash_code is not None
    assert found.where("NOT kept").count() == 3
    samples = {r[0] for r in pipeline.base_values_fused_job(spark, folder).select("trns_record_hash_code").collect()}
    assert {r.trns_record_hash_code for r in found.collect()} == samples


def test_declared_columns_are_compared_with_the_file(spark, folder, rows):
    found = {r.column_name: r for r in reports.validate_raw_schema_job(spark, folder).collect()}
    assert {c: r.status for c, r in found.items()} == {
        "time": "convertible", "value": "ok", "run_uuid": "convertible", "gone": "missing", "field": "undeclared", "robot_id": "undeclared", "sensor_type": "undeclared"}
    assert (found["value"].non_null, found["time"].misfits) == (len(rows) - 1, 0)


def test_anomaly_scores_equal_numpy(spark):
    rng = np.random.default_rng(10)
    forces = rng.normal(0, [1, 5, 20], (60, 3)) @ rng.normal(0, 1, (3, 3))
    samples = [("1", at(i), *map(float, f), None, None, None) for i, f in enumerate(forces)] + [("1", at(99), 1.0, None, 2.0, None, None, None)]
    order = ["fx_1", "fy_1", "fz_1", "fx_2", "fy_2", "fz_2"]
    kin = spark.createDataFrame(samples, "run_uuid string, time timestamp, " + ", ".join(f"{c} double" for c in order))
    found = force_anomaly_scores(kin).orderBy("time").collect()
    apart = forces - forces.mean(axis=0)
    expected = np.sqrt(np.einsum("ni,ij,nj->n", apart, np.linalg.inv(np.cov(forces.T, bias=True)), apart))
    assert [r.score_1 for r in found[:-1]] == pytest.approx(expected.tolist(), rel=1e-6)
    assert found[-1].score_1 is None and all(r.score_2 is None for r in found)
