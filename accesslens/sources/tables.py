"""Readers for the log tables of a warehouse folder.

A warehouse folder holds one Parquet table per log source, named
``<table>.parquet`` (``access_log``, ``raw_lines``, ``shipper_batches``,
``topic_messages``, ``error_log``, ``metric_samples``).  Each reader works in
batch or as a Structured Streaming source over the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.schema import TABLES


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    warehouse: str,
    name: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read one log table with its declared schema.

    Batch reads go through the vectorised Parquet reader, so later filters and
    projections reach the scan.  Streaming reads use the file source, which
    tracks processed files in the checkpoint and resumes after a restart.
    """
    schema = TABLES[name]
    path = table_path(warehouse, name)
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        if is_directory(spark, path):
            return reader.parquet(path)
        # A single-file table: watch its folder, restricted to that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(warehouse)
    return spark.read.schema(schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
