"""Output layers: raw, work and transformed tables with all-or-nothing replace.

A publication writes one or more tables into a fresh version folder
``<root>/<layer>/<version>/<table>`` and then creates one marker in
``<root>/<layer>/_commits``.  Readers take, for each table, the version
committed last that holds it, whichever was started first.  A job that fails before its marker is
written therefore leaves every earlier table readable and unchanged, and
several tables published together switch over together.  Nothing is ever
deleted; old versions stay until an operator clears them.

The root comes from the session: ``spark.forgeline.store.dir`` if set, else a
folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
#: Keys whose rows a partial version replaces.
REPLACED = "_replaced"
#: Content hashes take half the room that they take with Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return value.rstrip("/")


def store_root(spark: SparkSession) -> str:
    value = spark.conf.get("spark.forgeline.store.dir", None)
    if value:
        return value.rstrip("/")
    return shared_dir(spark) + "/forgeline-store"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a Parquet table in the shared folder.

    Several outputs can then be made from it without repeating its work.  Each
    reads only the columns it needs, and a lost executor costs no recomputation.
    """
    path = f"{store_root(df.sparkSession)}/shared-frames/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class FileSystem:
    """Thin access to the Hadoop file system of a path (any scheme)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self.path(p)))

    def any(self, pattern: str) -> bool:
        """Whether a file or folder matches the pattern."""
        return len(self.fs.globStatus(self.path(pattern)) or ()) > 0

    def touch(self, p: str) -> None:
        self.fs.create(self.path(p), False).close()


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self._fs = FileSystem(spark, self.root)

    def _layer(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    @staticmethod
    def new_version() -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"

    def publish(self, layer: str, tables: dict[str, DataFrame], replacing: DataFrame | None = None) -> str:
        """Write all ``tables`` as one version of ``layer``, then commit it.

        With ``replacing``, a table of keys, the version only takes the place of
        rows with these keys; readers find all others in earlier versions, which
        are not written again.
        """
        version = self.new_version()
        base = f"{self._layer(layer)}/{version}"
        if replacing is not None:
            replacing.write.parquet(f"{base}/{REPLACED}")
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}", compression=COMPRESSION)
        last = max((int(commit.split("-")[0]) for commit in self._commits(layer)), default=0)
        number = max(int(time.time() * 1000), last + 1)
        self._fs.touch(f"{self._layer(layer)}/{COMMITS}/{number:015d}-{version}")
        return version

    def _commits(self, layer: str) -> list[str]:
        return self._fs.children(f"{self._layer(layer)}/{COMMITS}")

    def replace(self, layer: str, name: str, df: DataFrame) -> str:
        return self.publish(layer, {name: df})

    def read(self, layer: str, name: str) -> DataFrame:
        """The current rows of a table: its last full version with all later replacements."""
        parts, replaced = [], None
        for version in reversed(self.versions(layer)):
            path = f"{self._layer(layer)}/{version}"
            if not self._fs.exists(f"{path}/{name}"):
                continue
            rows = self.spark.read.parquet(f"{path}/{name}")
            parts.append(rows if replaced is None else rows.join(replaced, replaced.columns, "left_anti").select(rows.columns))
            if not self._fs.exists(f"{path}/{REPLACED}"):
                return reduce(DataFrame.unionByName, parts)
            keys = self.spark.read.parquet(f"{path}/{REPLACED}")
            replaced = keys if replaced is None else replaced.union(keys)
        raise FileNotFoundError(f"no committed table {layer}/{name} under {self.root}")

    def versions(self, layer: str) -> list[str]:
        """Committed versions in the order of their commits."""
        return [commit.split("-", 1)[1] for commit in self._commits(layer)]
