"""Loading newly cleaned readings into the stored cleaned table.

Two ways, as a team might run them:

* **append** keeps every stored row and adds the new ones, as the stream consumer does.
  The table is partitioned by ``load_id``; writing a load again replaces its partition,
  and a log of completed loads lets a retry skip the write entirely.
* **merge** (upsert) keeps one row per (update time, station): the newest new row wins,
  otherwise one stored row survives. The merged table is written as a new version next
  to the old one (``version=N``), so readers switch only once it is complete, and merging
  the same input again produces the same table.

Both aggregate by key before joining, so a hot station is combined on the map side and
the join reuses the aggregation's partitioning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import schema
from smogline.operators import stations
from smogline.plans import messages as M
from smogline.session import pin_utc, run_dir
from smogline.sources import sinks
from smogline.sources.tables import HISTORY, read_table

KEY = ["last_updated_datetime", "station_name"]
VALUES = list(schema.CLEANED_COLUMNS[2:])
STORED = list(schema.CLEANED_COLUMNS)
VERSION = "version"


def append_load(spark: SparkSession, rows: DataFrame, table: str, log: str, load_id: str,
                source: str = "new") -> bool:
    """Append ``rows`` to the table as load ``load_id`` unless that load already completed."""
    if sinks.is_complete(spark, log, "cleaned", load_id):
        return False
    out = rows.select(*STORED).withColumn("source", F.lit(source))
    sinks.write_load(out, table, load_id)
    written = spark.read.parquet(table).filter(F.col(sinks.LOAD_COL) == load_id).count()
    sinks.mark_complete(spark, log, "cleaned", load_id, written)
    return True


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(sinks.LOAD_COL)


def merge_rows(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert by (time, station): the new row with the highest (partition, offset) wins."""
    newest = new_rows.groupBy(*KEY).agg(F.max(F.struct("partition", "offset", *VALUES)).alias("n"))
    stored = history.groupBy(*KEY).agg(F.min(F.struct(*VALUES)).alias("h"))
    joined = newest.join(stored, KEY, "full")
    has_new = F.col("n").isNotNull()
    return joined.select(
        *KEY, *[F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"h.{c}")).alias(c) for c in VALUES],
        F.when(has_new, F.lit("new")).otherwise(F.lit("history")).alias("source"),
        (has_new & F.col("h").isNotNull()).alias("replaced"))


def latest_version(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    table = spark.read.parquet(root)
    top = table.agg(F.max(VERSION)).first()[0]
    return int(top), table.filter(F.col(VERSION) == top).drop(VERSION)


def write_version(df: DataFrame, root: str, version: int) -> None:
    (df.select(*STORED).withColumn(VERSION, F.lit(version))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(root))


def merge_into(spark: SparkSession, root: str, new_rows: DataFrame, result_path: str) -> DataFrame:
    """Merge into the latest version of the table at ``root``; write the next version.

    The merge's rows (with ``source`` and ``replaced``) are written to ``result_path``
    first, so the new version is built from a written table rather than from lineage
    that re-reads the version being replaced.
    """
    version, current = latest_version(spark, root)
    return replace_version(merge_rows(current, new_rows), root, version, result_path)


def replace_version(rows: DataFrame, root: str, version: int, result_path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(result_path)
    written = rows.sparkSession.read.parquet(result_path)
    write_version(written, root, version + 1)
    return written


def repair(spark: SparkSession, root: str, result_path: str) -> DataFrame:
    """Replace the latest version of the table at ``root`` by one without repeats and stray names."""
    version, current = latest_version(spark, root)
    return replace_version(stations.repaired(current), root, version, result_path)


def append_cleaned_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append cleaned readings to a copy of the stored table, once even if retried."""
    pin_utc(spark)
    work = run_dir(spark, "append_cleaned_to_history")
    table, log = os.path.join(work, "cleaned"), os.path.join(work, "loads")
    sinks.write_load(read_table(spark, folder, HISTORY).select(*STORED).withColumn("source", F.lit("history")),
                     table, "history")
    new_rows = M.cleaned_readings(spark, folder)
    append_load(spark, new_rows, table, log, "messages")
    append_load(spark, new_rows, table, log, "messages")
    return read_appended(spark, table)


def merge_cleaned_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert cleaned readings into a copy of the stored table, one row per key."""
    pin_utc(spark)
    work = run_dir(spark, "merge_cleaned_into_history")
    root = os.path.join(work, "cleaned")
    write_version(read_table(spark, folder, HISTORY), root, 0)
    return merge_into(spark, root, M.cleaned_readings(spark, folder), os.path.join(work, "merge_1"))


def repair_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a copy of the stored table with one row per time and station, under one name each."""
    pin_utc(spark)
    work = run_dir(spark, "repair_stored_history")
    root = os.path.join(work, "cleaned")
    write_version(read_table(spark, folder, HISTORY), root, 0)
    return repair(spark, root, os.path.join(work, "repaired"))
