"""Parquet tables of readings, offsets and stored history.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "reading_messages"
FILES = "reading_files"
LOAD_OFFSETS = "load_offsets"
STREAM_OFFSETS = "stream_offsets"
HISTORY = "cleaned_history"


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, table))


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The path and its file system (HDFS, object store, local), as the cluster's own library sees them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return bool(fs.exists(found))


def completed_parts(spark: SparkSession, root: str, key: str) -> list[int]:
    """Numbers N of the sub-folders ``<key>=N`` of ``root`` whose write completed (``_SUCCESS``)."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    root_path, fs = hadoop_path(spark, root)
    found = []
    for status in fs.listStatus(root_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{key}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet dataset, or an empty frame of the given schema when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
