"""Batch and streaming readers with declared schemas.

A location is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Nothing is read until an action runs; Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, types as T

from taskpulse import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table of a location with its declared schema.

    Of ``stages``, only the columns that the file has are read: what closes a
    stage depends on whether the export has ``is_closed`` at all.
    """
    path, schema = table_path(location, name), schemas.TABLES[name]
    if name == "stages":
        present = spark.read.parquet(path).columns
        schema = T.StructType([field for field in schema if field.name in present])
    return spark.read.schema(schema).parquet(path)


def feed_glob(location: str, name: str = "task_changes") -> str:
    """A glob matching a table's Parquet data as either one file or a folder of files.

    The streaming file source needs a folder or a glob, never a bare file.
    """
    return f"{table_path(location, name)}*"


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       name: str = "task_changes") -> DataFrame:
    """Read a folder of a change log's Parquet files as a stream, schema declared up front."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass
class Tables:
    """Lazy handles on every table of one location; each is read on first use."""

    spark: SparkSession
    location: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]


def load_tables(spark: SparkSession, location: str) -> Tables:
    """Handles on tasks, stages, assignees, changes and the other tables of a location."""
    return Tables(spark, location)
