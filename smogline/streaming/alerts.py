"""Alerts kept up to date by the stream consumer.

The state is two tables split by day: the readings of closed chunks, and the stretches of high and
low readings. Each micro-batch rewrites the days that its readings fall on, and reports the alerts
that are new, changed or withdrawn. State and reports are published in the micro-batch's snapshot,
so a restart continues from exactly what was reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import alerts as A
from smogline.operators.stations import station_key
from smogline.sources import sinks
from smogline.sources.snapshots import Part, replace_days
from smogline.streaming.consumer import OPEN, ReadingConsumer, Tables

CLOSED, STRETCHES, REPORTS = "alert_readings", "alert_stretches", "alert_reports"


class AlertFollower:
    """Called by the consumer after each micro-batch; adds the alert tables to its snapshot."""

    def __init__(self, level: int = A.LEVEL):
        self.level = level

    def __call__(self, consumer: ReadingConsumer, epoch: int) -> list[Part]:
        tables, before = consumer.snapshots, consumer.parts
        load = F.col(sinks.LOAD_COL).cast("string")
        recent = [p for p in before if p.table == "cleaned" and p.key in (str(epoch), str(consumer.last))]
        rows = tables.read("cleaned", recent).select(
            station_key("station_name").alias("station"), F.col("last_updated_datetime").alias("at"), "air_index",
            OPEN, (load == str(epoch)).alias("_now"))
        rows = rows.filter(F.col("_now") | F.col(OPEN)).persist()
        try:
            # rows that were open before may have changed or gone; there are as many days as readings arrive for
            days = {f"day={d}" for d, in rows.select(F.to_date("at")).distinct().collect()}
            now = rows.filter("_now").drop("_now")
            closed = A.highest(tables.read_days(CLOSED, before, days, A.READINGS).drop("day")
                               .unionByName(now.filter(~F.col(OPEN)).drop(OPEN)))
            parts = replace_days(before, CLOSED, days, tables.write_days(closed, CLOSED, str(epoch), "station"))
            known = tables.read_days(CLOSED, parts, days, A.READINGS).drop("day").unionByName(now.filter(OPEN).drop(OPEN))
            parts = replace_days(parts, STRETCHES, days, tables.write_days(
                A.stretches(A.highest(known), self.level), STRETCHES, str(epoch), "station"))
            touched = rows.select("station").distinct()
            was, is_ = (A.alerts(tables.read_days(STRETCHES, p, None, A.STRETCHES).join(touched, "station", "left_semi"))
                        for p in (before, parts))
            sinks.write_load(A.changes(was, is_), consumer.tables.path(REPORTS), str(epoch))
            return parts
        finally:
            rows.unpersist()


def current_alerts(spark: SparkSession, tables: Tables) -> DataFrame:
    """All alerts as of the last finished micro-batch."""
    consumer = ReadingConsumer(spark, tables)
    return A.alerts(consumer.snapshots.read_days(STRETCHES, consumer.parts, None, A.STRETCHES))
