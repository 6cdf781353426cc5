"""Rules that decide which rows count.  All readings are made up for the tests."""

from pyspark.sql import functions as F

from forgeline.functions.text import parse_utc_time
from forgeline.operators.models import force_linear_model, iterative_sigma_clip


def test_time_text_with_a_final_newline_does_not_parse(spark):
    rows = spark.createDataFrame([("2026-03-02T10:00:00Z",), ("2026-03-02T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_utc_time(F.col("t"))).collect()] == [False, True]


def test_equal_values_are_not_clipped(spark):
    clean = spark.createDataFrame([("1", "x", "1", 0.1)] * 10, "run_uuid string, field string, robot_id string, value double")
    row = iterative_sigma_clip(clean).collect()[0]
    assert (row.kept, row.removed, row.rounds) == (10, 0, 0)


def test_force_model_has_a_row_for_every_run_and_arm(spark):
    names = [f"{c}{r}" for r in (1, 2) for c in ("f", "v", "a", "z_")]
    kin = spark.createDataFrame([("1", *[float(i * i % 7 + k * i % 5) for k in range(4)], *[None] * 4) for i in range(30)],
                                "run_uuid string, " + ", ".join(f"{n} double" for n in names))
    rows = {r.robot_id: r for r in force_linear_model(kin).collect()}
    assert rows["1"].n == 30 and rows["2"].n == 0 and rows["2"].b0 is None
