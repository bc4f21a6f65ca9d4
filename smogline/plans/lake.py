"""A copy of the stored cleaned table for a data lake, split by day, and the stations it knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import schema
from smogline.operators import stations
from smogline.plans import files, loads
from smogline.plans import messages as M
from smogline.session import pin_utc, run_dir
from smogline.sources import catalog
from smogline.sources.sinks import stored
from smogline.sources.snapshots import Snapshots, replace_days
from smogline.sources.tables import FILES, HISTORY, MESSAGES, read_table

TABLE = "cleaned"


def _day() -> Column:
    return F.to_date("last_updated_datetime")


def first_copy(history: DataFrame, lake: Snapshots) -> None:
    """Start the copy with one row per time and station."""
    rows = history.groupBy(*loads.KEY).agg(F.min(F.struct(*loads.VALUES)).alias("row")).select(*loads.KEY, "row.*", _day().alias("day"))
    lake.publish(0, lake.write_days(rows, TABLE, "0", "station_name"))


def merge_days(new_rows: DataFrame, lake: Snapshots) -> DataFrame:
    """Merge readings into the copy, writing only days they fall on; returns what changed on each day.

    All changed days appear at once, in the next snapshot. The newest reading of a key wins, as
    in :func:`loads.merge_rows`.
    """
    number, parts = (lake.latest() or 0) + 1, lake.parts()
    new_rows = stored(new_rows, "lake-merge")
    days = {f"day={d}" for d, in new_rows.select(_day()).distinct().collect()}  # one value per date
    current = lake.read_days(TABLE, parts, days, catalog.cleaned_columns()).drop("day")
    merged = stored(loads.merge_rows(current, new_rows).withColumn("day", _day()), "lake-merge")
    parts = replace_days(parts, TABLE, days, lake.write_days(merged.drop("source", "replaced"), TABLE, str(number), "station_name"))
    if not lake.publish(number, parts):
        raise RuntimeError(f"another load has changed {lake.root}")
    changed = merged.groupBy("day").agg(F.count(F.when(F.expr("source = 'new' and not replaced"), 1)).alias("added"),
                                        F.count(F.when(F.col("replaced"), 1)).alias("replaced"))
    total = lake.read_days(TABLE, parts, None, catalog.cleaned_columns()).groupBy("day").agg(F.count("*").alias("total"))
    return (total.join(changed, "day", "left").na.fill(0, ["added", "replaced"])
            .select("day", "total", "added", "replaced", (F.col("added") + F.col("replaced") > 0).alias("rewritten")))


def publish_history_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored table to a lake by day, merge the stream's readings and list each day's changes."""
    pin_utc(spark)
    lake = Snapshots(spark, run_dir(spark, "publish_history_to_lake"))
    first_copy(read_table(spark, folder, HISTORY), lake)
    return merge_days(M.cleaned_readings(spark, folder), lake)


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every station of the stream, the landing files and the stored table, with its usual name and position."""
    pin_utc(spark)
    typed = {"messages": M.decode(read_table(spark, folder, MESSAGES), filtered=True),
             "file_lines": files.scan_cells(read_table(spark, folder, FILES))}
    sources = {name: rows.select(F.col(schema.NAME).alias("name"), F.col(schema.LAT).alias("latitude"),
                                 F.col(schema.LON).alias("longitude"), F.col(schema.TIME).alias("at")) for name, rows in typed.items()}
    history = read_table(spark, folder, HISTORY).select(
        F.col("station_name").alias("name"), "latitude", "longitude", F.col("last_updated_datetime").alias("at"))
    return stations.directory(sources | {"history_rows": history})
