"""Jobs that set unusable readings aside before the tables are built."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.ids import id_digits
from forgeline.operators.clean import RAW_COLUMNS, clean_readings
from forgeline.operators.quality import QUARANTINE_COLUMNS, with_quarantine_reason
from forgeline.plans import pipeline as P
from forgeline.sources import tables
from forgeline.sources.store import TableStore

QUARANTINE = "readings_quarantine"


def checked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded and delivered row with ``reason``, which is null when the row is usable."""
    loaded = tables.read_readings(spark, data_dir).select(
        F.lit("readings").alias("source"), F.lit(None).cast("long").alias("batch_id"), *RAW_COLUMNS)
    delivered = tables.read_deliveries(spark, data_dir).select(
        F.lit("delivered_readings").alias("source"), "batch_id", *RAW_COLUMNS)
    return with_quarantine_reason(loaded.unionByName(delivered), tables.read_channel_limits(spark, data_dir))


def set_aside(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def passed_on(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*RAW_COLUMNS)


def quarantine_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable rows with their first reason, and the clean table of all others."""
    checked = checked_readings(spark, data_dir)
    store = TableStore(spark)
    store.publish(P.WORK_LAYER, {
        QUARANTINE: set_aside(checked), "usable_readings_clean": clean_readings(passed_on(checked), P.now_utc(), strict=False)})
    return store.read(P.WORK_LAYER, QUARANTINE)


class QuarantineLimit:
    """Counts all rows and those set aside while another job reads them.

    Spark reports the counts of ``watched(rows)`` with the first job that reads
    it, so they cost no scan of their own.  Calling the limit fails if more than
    ``most`` of the rows were set aside.
    """

    def __init__(self, most: float):
        self.most = most
        self._counts = Observation()

    def watched(self, checked: DataFrame) -> DataFrame:
        return checked.observe(self._counts, F.count(F.lit(1)).alias("rows"), F.count("reason").alias("set_aside"))

    def __call__(self) -> None:
        counts = self._counts.get
        if counts["set_aside"] > self.most * counts["rows"]:
            raise ValueError(f"{counts['set_aside']} of {counts['rows']} readings are unusable, more than {self.most:.0%}")


def etl_with_quarantine_job(spark: SparkSession, data_dir: str, most_quarantined: float = 1.0) -> DataFrame:
    """Publish the four tables from usable rows only, and the quarantine beside them.

    If more than the share ``most_quarantined`` of all rows is unusable, the
    delivery itself is suspect: the job fails and earlier tables stay.  Returns per run how many rows came in and were set aside, and the
    statistics of the rest (null when nothing was left).
    """
    checked = checked_readings(spark, data_dir)
    limit = QuarantineLimit(most_quarantined)
    outputs = P.run_sensor_etl(spark, passed_on(limit.watched(checked)), TableStore(spark), strict=False,
                               beside={QUARANTINE: set_aside(checked)}, accept=limit)
    run = id_digits(F.col("run_uuid"), checked.schema["run_uuid"].dataType)
    counts = checked.groupBy(run.alias("run_uuid")).agg(
        F.count(F.lit(1)).alias("readings_in"), F.count("reason").alias("quarantined"))
    return counts.join(outputs["runtime_stats"].drop("etl_update_ts"), "run_uuid", "left")
