"""Readers for the raw sensor tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Scans are
lazy; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A table stored as one large file with a single row group is read by a
    single task, which would then also do all of the per-row parsing.  When
    the scan has fewer splits than the cluster has cores, the rows are
    spread evenly first; scans of many files are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings: ``time`` text, ``value``, ``field``, ``robot_id``,
    ``run_uuid`` (a double) and ``sensor_type``."""
    return spread_scan(read_table(spark, data_dir, "readings"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late reading batches: ``batch_id``, ``landed_at`` and the raw columns."""
    return spread_scan(read_table(spark, data_dir, "delivered_readings"))


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests")


def read_channel_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_limits")


def read_column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_dictionary")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
