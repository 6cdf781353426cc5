"""Published tables laid out so that their samples join where they lie.

Both sides of a join on run and time are stored in the same buckets, so Spark
matches bucket with bucket and shuffles nothing.  Buckets go by run and time, not
by run alone: one run may hold a third of all samples.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from forgeline.sources.store import TableStore, store_root

SAMPLE_KEYS = ["run_uuid", "time"]


def publish_bucketed(spark: SparkSession, tables: dict[str, DataFrame], buckets: int = 64) -> None:
    """Write each table into ``buckets`` files by run and time and name it in the catalog.

    Readers use the name as a view; it moves to the new copy once that is written,
    and earlier copies stay.  Choose ``buckets`` so that one of them fits a task.
    """
    version = TableStore.new_version()
    copies = {name: re.sub(r"\W", "_", f"{name}_{version}") for name in tables}
    for name, df in tables.items():
        (df.repartition(buckets, *SAMPLE_KEYS).write.format("parquet").bucketBy(buckets, *SAMPLE_KEYS).sortBy(*SAMPLE_KEYS)
         .option("path", f"{store_root(spark)}/bucketed/{version}/{name}").saveAsTable(copies[name]))
    for name, copy in copies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM `{copy}`")
