"""Restating the cleaned table as if a faulty station had never reported.

A faulty station does harm beyond its own rows: its values are part of the batch means that
filled other stations' gaps. So its rows go, and the gaps of its batches are filled anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import schema
from smogline.operators import checks
from smogline.operators.stations import station_key
from smogline.plans import loads
from smogline.plans import messages as M
from smogline.session import pin_utc, run_dir
from smogline.sources.tables import MESSAGES, read_table


def without_station(decoded: DataFrame, station: str) -> DataFrame:
    """Cleaned rows of all other stations, with the index each had before and whether it changed.

    ``station`` is a name as :func:`station_key` gives it. Repeats are told by exact name, so taking the
    station out after the dedup leaves the same readings. Both cleanings then share one
    shuffle by batch, and no join is needed to compare them.
    """
    values = F.struct(*schema.MEASURES, "air_index")
    readings = M.deduplicate(decoded).withColumn("reading", F.struct(*schema.READING_FIELDS))
    before = checks.to_cleaned_types(M.cleaned_candidates(readings, extra=("reading",)), [*M.IDS, "batch_id", "reading", "reason"])
    others = (before.filter(~F.coalesce(station_key("station_name") == station, F.lit(False)))
              .select(*M.IDS, "batch_id", F.when(F.col("reason").isNull(), values).alias("previous"), "reading.*"))
    after = M.cleaned_candidates(others, extra=("previous",)).filter(F.col("reason").isNull())
    return checks.to_cleaned_types(after, [*M.IDS, "previous"]).select(
        *M.IDS, *schema.CLEANED_COLUMNS, F.col("previous.air_index").alias("previous_index"),
        (~values.eqNullSafe(F.col("previous"))).alias("changed"))


def restate(spark: SparkSession, root: str, decoded: DataFrame, station: str, result_path: str) -> DataFrame:
    """Replace the latest version of the cleaned table at ``root`` by one without the station's influence.

    ``decoded`` are the messages that the table was made from. Readers see the old version until
    the new one is complete.
    """
    version, _ = loads.latest_version(spark, root)
    return loads.replace_version(without_station(decoded, station), root, version, result_path)


def restate_without_station(spark: SparkSession, folder: str, station: str = "TARNMOOR CENTRAL DEPOT") -> DataFrame:
    """Store the cleaned readings, then restate them without one station; returns the restated rows."""
    pin_utc(spark)
    work = run_dir(spark, "restate_without_station")
    root = os.path.join(work, "cleaned")
    loads.write_version(M.cleaned_readings(spark, folder), root, 0)
    return restate(spark, root, M.decode(read_table(spark, folder, MESSAGES)), station, os.path.join(work, "restated"))
