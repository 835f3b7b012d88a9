"""Spark session helpers.

The library never creates or tunes a cluster session behind the caller's back:
every operator takes DataFrames, and every job takes a ``SparkSession``.
``local_session`` is only a convenience for laptops and tests.

Durable intermediate state (checkpoints, stores written by the jobs when the
caller gives no path) lives under the folder the cluster names in
``spark.checkpoint.dir``; that folder is expected to be shared storage
(HDFS, object store), never a machine-local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs rely on for scale: runtime re-planning, skew splitting,
# and dynamic partition overwrite for per-day publishing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "restock",
                  driver_memory: str = "8g") -> SparkSession:
    """Build or reuse a local session with the recommended settings.

    Sets a checkpoint folder only when the environment names none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Where none is configured, a local master gets a fresh temporary one; a cluster
    raises, since its machines don't share theirs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not re.match(r"local(\[[^\]]*\])?$", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="restock-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (without the per-application suffix)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for a job's stored tables."""
    return f"{checkpoint_root(spark)}/restock/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and continue from it.

    Used before a job overwrites a location that its own plan reads, and to keep
    long iterative plans short. Survives executor loss, unlike local checkpoints.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application.

    Jobs that run Python inside tasks call this first, so executors need only
    Python with NumPy, pandas and PyArrow, not an installed copy of the package.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped_to:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="restock-modules-")) / f"restock-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(archive, "w") as bundle:
        for module in sorted(package.rglob("*.py")):
            bundle.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped_to.add(context.applicationId)
