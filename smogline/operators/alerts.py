"""Alerts: unbroken runs of a station's readings with a high air index.

Readings are first reduced to stretches, runs within one station's day. Stretches of all days,
put together in time order, give the alerts, so a late reading only needs its own day read again
to open, extend, join or split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL = 100
READINGS = "station string, at timestamp, air_index int"
STRETCHES = "station string, begun timestamp, ended timestamp, high boolean, readings bigint, peak_index int"
ALERT = ["station", "raised_at", "last_high_at", "cleared_at", "readings", "peak_index"]


def highest(readings: DataFrame) -> DataFrame:
    """One reading per station and time: the one with the highest index."""
    return readings.groupBy("station", "at", F.to_date("at").alias("day")).agg(F.max("air_index").alias("air_index"))


def _numbered(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Number the unbroken runs of equal ``high`` within each group."""
    w = Window.partitionBy(*group).orderBy(order)
    starts = F.coalesce(F.lag("high").over(w) != F.col("high"), F.lit(True)).cast("int")
    return rows.withColumn("_starts", starts).withColumn("run", F.sum("_starts").over(w)).drop("_starts")


def stretches(readings: DataFrame, level: int = LEVEL) -> DataFrame:
    """Each station's day as runs of readings at or above ``level`` and runs below it."""
    rows = _numbered(readings.withColumn("high", F.col("air_index") >= level), ["station", "day"], "at")
    return rows.groupBy("station", "day", "run", "high").agg(
        F.min("at").alias("begun"), F.max("at").alias("ended"), F.count("*").alias("readings"),
        F.max("air_index").alias("peak_index")).drop("run")


def alerts(days: DataFrame) -> DataFrame:
    """Alerts from the stretches of all days: when each was raised, last high and cleared, how long and how bad."""
    runs = (_numbered(days, ["station"], "begun").groupBy("station", "run", "high")
            .agg(F.min("begun").alias("raised_at"), F.max("ended").alias("last_high_at"),
                 F.sum("readings").alias("readings"), F.max("peak_index").alias("peak_index")))
    after = F.lead("raised_at").over(Window.partitionBy("station").orderBy("run"))
    return runs.withColumn("cleared_at", after).filter("high").select(*ALERT)


def changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts that are new, changed or withdrawn since ``before``; withdrawn ones as they were."""
    old, new = F.struct(*[F.col(f"b.{c}") for c in ALERT]), F.struct(*[F.col(f"n.{c}") for c in ALERT])
    joined = before.alias("b").join(now.alias("n"), [F.col(f"b.{c}") == F.col(f"n.{c}") for c in ("station", "raised_at")], "full")
    kind = (F.when(F.col("b.station").isNull(), "new").when(F.col("n.station").isNull(), "withdrawn")
            .when(~old.eqNullSafe(new), "changed"))
    row = F.when(F.col("n.station").isNull(), old).otherwise(new)
    return joined.select(kind.alias("change"), row.alias("a")).filter("change is not null").select("change", "a.*")
