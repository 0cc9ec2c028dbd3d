"""Small helpers for the persistent tables the streaming and merge jobs keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when there is no such folder yet.

    Any other problem with the table is raised: taking it for a missing table
    would let the next write replace what it holds.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if storage.exists(folder) else None
