"""Stream sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from restock.sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Structured Streaming source over the Parquet files landing in ``folder``.

    Files are taken oldest first; ``pattern`` (a glob on file names) selects one
    table's files when a folder holds several. The source is replayable, so a
    restarted query re-reads exactly the files of an unfinished batch.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern that a stream over the table ``<tables_dir>/<name>.parquet`` reads.

    A table stored as a folder of part files is read from that folder; a single
    file, which a stream can't take as its root, by its name in the tables folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (str(path), None) if files.getFileStatus(path).isDirectory() else (tables_dir, f"{name}.parquet")


def run_trigger(trigger: dict | None) -> dict:
    """Trigger settings for ``writeStream.trigger``; defaults to processing what is available."""
    return trigger if trigger else {"availableNow": True}
