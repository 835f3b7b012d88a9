"""Append-only stores for incremental jobs, idempotent per batch.

Both stores keep data in versions, ``<path>/version=<batch>-<suffix>/<part>=<value>/``,
one per micro-batch (or load). A version counts once Spark's job commit has
written its ``_SUCCESS`` marker, so an interrupted write is ignored, and a batch
that is replayed after a failure finds its own complete version and skips the
write. Nothing is ever deleted or overwritten, which makes every batch
exactly-once on top of Structured Streaming's at-least-once ``foreachBatch``.

* :class:`AppendLog` -- every version adds rows; readers see the union.
* :class:`KeyedTable` -- every version replaces the partitions it contains;
  readers see, per partition, the latest version that wrote it. A merge reads
  only the partitions its batch touches.

Versions accumulate; compacting them is an offline maintenance step.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION = "version="


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _folder_value(value) -> str:
    """A partition value as its folder spells it."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


class _VersionedStore:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col

    def versions(self) -> list[tuple[int, str]]:
        """Complete versions as (batch id, folder name), in batch order."""
        fs, hpath, jvm = _hadoop(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(VERSION)):
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append((int(name[len(VERSION):].split("-")[0]), name))
        return sorted(out)

    def has_batch(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self.versions())

    def next_batch_id(self) -> int:
        versions = self.versions()
        return versions[-1][0] + 1 if versions else 0

    def _partitions(self, version: str) -> list[str]:
        fs, _, jvm = _hadoop(self.spark, self.path)
        vpath = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{version}")
        prefix = f"{self.partition_col}="
        return [s.getPath().getName()[len(prefix):] for s in fs.listStatus(vpath)
                if s.isDirectory() and s.getPath().getName().startswith(prefix)]

    def _read_paths(self, paths: list[str]) -> DataFrame:
        data_schema = T.StructType([f for f in self.schema.fields if f.name != self.partition_col])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(data_schema).option("basePath", self.path).parquet(*paths)
        # Partition values come back from the folder names with the declared type.
        part_type = self.schema[self.partition_col].dataType
        return df.withColumn(self.partition_col, df[self.partition_col].cast(part_type)).select(
            *self.schema.fieldNames())

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the version of ``batch_id``; False if that batch is already stored."""
        if self.has_batch(batch_id):
            return False
        name = f"{VERSION}{batch_id:015d}-{uuid.uuid4().hex[:8]}"
        # Cluster rows by partition value, so that a small partition is one file; Spark splits large ones.
        out = df.select(*self.schema.fieldNames()).hint("rebalance", self.partition_col)
        out.write.mode("errorifexists").partitionBy(self.partition_col).parquet(f"{self.path}/{name}")
        return True


class AppendLog(_VersionedStore):
    """Rows added batch by batch; the table is the union of all complete versions."""

    def read(self, before_batch: int | None = None, partitions: Iterable | None = None) -> DataFrame:
        wanted = None if partitions is None else {_folder_value(p) for p in partitions}
        paths = []
        for batch, name in self.versions():
            if before_batch is not None and batch >= before_batch:
                continue
            for part in self._partitions(name):
                if wanted is None or part in wanted:
                    paths.append(f"{self.path}/{name}/{self.partition_col}={part}")
        return self._read_paths(paths)


class KeyedTable(_VersionedStore):
    """A table whose partitions are replaced by later versions; readers see the latest of each."""

    def _latest_paths(self, before_batch: int | None, partitions: Iterable | None, from_batch: int) -> list[str]:
        wanted = None if partitions is None else {_folder_value(p) for p in partitions}
        latest: dict[str, str] = {}
        for batch, name in self.versions():
            if batch < from_batch or before_batch is not None and batch >= before_batch:
                continue
            for part in self._partitions(name):
                if wanted is None or part in wanted:
                    latest[part] = f"{self.path}/{name}/{self.partition_col}={part}"
        return sorted(latest.values())

    def read(self, before_batch: int | None = None, partitions: Iterable | None = None, from_batch: int = 0) -> DataFrame:
        return self._read_paths(self._latest_paths(before_batch, partitions, from_batch))


def touched_partitions(df: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch (one per touched day or bucket; a short list)."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]
