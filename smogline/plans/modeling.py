"""Forecast, anomaly and clustering jobs over the stored cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators import gaps
from smogline.operators import modeling as Mo
from smogline.plans import messages as M
from smogline.session import pin_utc
from smogline.sources.tables import HISTORY, MESSAGES, read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, folder, HISTORY)


def pm2_next_hour_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's forecast mean fine dust for the hour after its latest stored hour."""
    return Mo.next_hour_forecast(_history(spark, folder))


def reading_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each stored reading is against its station's history."""
    return Mo.anomaly_scores(_history(spark, folder))


def station_pollution_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stations grouped by position and typical pollution levels."""
    return Mo.pollution_clusters(_history(spark, folder))


def index_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well each station's next daily air index could have been predicted on past days."""
    return Mo.index_backtest(_history(spark, folder))


def learned_gap_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Missing pollutant and temperature midpoints estimated from the side of the pair that arrived."""
    pin_utc(spark)
    return gaps.estimates(M.deduplicate(M.decode(read_table(spark, folder, MESSAGES))), M.SCOPE)
