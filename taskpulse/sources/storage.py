"""Where jobs write their tables.

Written tables and streaming checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private folder of its own, the way a test would.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="taskpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh location that no earlier run has used, for versioned snapshots."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def _folder(spark: SparkSession, path: str):
    """A path in its own file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end: Spark leaves a marker last."""
    files, marker = _folder(spark, f"{path.rstrip('/')}/_SUCCESS")
    return files.exists(marker)


def latest_complete(spark: SparkSession, folder: str, table: str = "") -> str | None:
    """Of a folder's versions, the last by name whose table ``table`` was written to its end."""
    files, path = _folder(spark, folder)
    names = sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []
    found = (f"{folder}/{name}" for name in reversed(names))
    return next((version for version in found if is_complete(spark, f"{version}/{table}")), None)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write a table unless it is there; one that an earlier run left unfinished is replaced."""
    if not is_complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    """Write a table; with ``partition_by``, about one file per partition, or several for a large one."""
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table back with its declared schema, keeping column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())
