import pytest
from pyspark.sql import functions as F
from forgeline.functions.ids import double_id_digits
from forgeline.functions.text import parse_utc_time, parse_utc_time_strict, trim_white_space


def test_trim_removes_any_white_space_keeps_case(spark):
    df = spark.createDataFrame([(" x ",), ("\tFZ\n",), (" y　",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_white_space(F.col("s"))).collect()]
    assert got == ["x", "FZ", "y", None]


@pytest.mark.parametrize("text,ok", [
    ("2026-03-26T19:59:06.678Z", True),
    ("2026-03-26 19:59:06.67Z", True),
    ("2026-03-26T19:59:06+00:00", True),
    ("2026-03-26T19:59:06.123456Z", True),
    ("2026-03-26T19:59:06.1234567Z", False),
    ("2026-02-30T19:59:06Z", False),
    ("03/05/2026 08:00:00", False),
    ("NaT", False),
    ("", False),
    ("2026-03-26", False),
])
def test_parse_utc_time_accepts_only_iso_utc(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(parse_utc_time(F.col("t"))).first()[0] is not None) == ok


def test_short_fraction_is_milliseconds(spark):
    df = spark.createDataFrame([("2026-03-26T19:59:06.017Z",), ("2026-03-26T19:59:06.01Z",)], "t string")
    us = sorted(r[0] for r in df.select(F.unix_micros(parse_utc_time(F.col("t")))).collect())
    assert us[1] - us[0] == 7000


def test_strict_parse_fails_the_job(spark):
    df = spark.createDataFrame([("soon",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_utc_time_strict(F.col("t"))).collect()


def test_large_ids_print_exactly(spark):
    df = spark.createDataFrame([(12405186538561671168.0,), (8910095844186657261.0,), (5.0,)], "x double")
    got = [r[0] for r in df.select(double_id_digits(F.col("x"))).collect()]
    assert got == ["12405186538561671168", "8910095844186656768", "5"]
