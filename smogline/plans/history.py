"""Dashboard and audit jobs over the stored cleaned table (``cleaned_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators import history as H
from smogline.operators import regions, stations
from smogline.session import pin_utc
from smogline.sources.tables import HISTORY, read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, folder, HISTORY)


def history_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows, distinct keys, stations and time range of the stored table."""
    return H.history_counts(_history(spark, folder))


def history_repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once, with the number of distinct versions among the copies."""
    return H.repeat_rows(_history(spark, folder))


def preview_history(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten stored rows in time and station order."""
    return H.preview(_history(spark, folder), 10)


def station_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean of every stored measure and of the index, per station."""
    return H.hourly_means(_history(spark, folder))


def station_daily_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily index summary per station: mean, maximum and readings."""
    return H.daily_index(_history(spark, folder))


def worst_stations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the five stations with the highest mean index."""
    return H.worst_daily(H.daily_index(_history(spark, folder)), 5)


def daily_network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: stations reporting, readings, mean and maximum index, mean fine dust."""
    return H.network_daily(_history(spark, folder))


def air_index_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Stored index values in buckets of ten."""
    return H.index_histogram(_history(spark, folder), 10)


def station_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's most recent stored reading."""
    return H.latest_reading(_history(spark, folder))


def monthly_station_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: mean fine dust and index, and the change from the previous month."""
    return H.monthly_trend(_history(spark, folder))


def station_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than an hour in which a station stored no reading."""
    return H.reporting_gaps(_history(spark, folder), 60)


def air_index_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose index differs from the one recomputed from their stored measures."""
    return H.index_audit(_history(spark, folder))


def approx_distinct_stations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct stations per day (HyperLogLog++), with exact reading counts."""
    return H.approx_distinct_daily(_history(spark, folder))


def approx_index_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of the stored index per station."""
    return H.approx_quantiles(_history(spark, folder))


def station_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day, the share of minutes with a stored reading, for maintenance planning."""
    return stations.uptime_daily(_history(spark, folder))


def sensor_neighbour_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Fine dust per station and month against stations within 5 km, to find drifting sensors."""
    return stations.neighbour_bias(_history(spark, folder))


def pollution_map_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's fine dust on an even grid, estimated from the stations around each cell."""
    return regions.pollution_map(_history(spark, folder))


def regional_pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """High pollution that spread over neighbouring stations and successive days."""
    return regions.episodes(_history(spark, folder))


# Reference SQL (DuckDB dialect) for the jobs above, over a view named cleaned_history.
# Times are returned as UTC timestamps without zone.

HISTORY_COUNTS_SQL = """
SELECT count(*) AS rows,
       count(DISTINCT h) AS distinct_rows,
       count(DISTINCT (last_updated_datetime, station_name)) AS distinct_keys,
       count(DISTINCT station_name) AS stations,
       min(last_updated_datetime) AT TIME ZONE 'UTC' AS first_update,
       max(last_updated_datetime) AT TIME ZONE 'UTC' AS last_update
FROM (SELECT *, (last_updated_datetime, station_name, latitude, longitude, pm2, pm10, no2, so2, co,
                 temperature, humidity, air_pressure, air_index) AS h FROM cleaned_history)
"""

HISTORY_REPEAT_ROWS_SQL = """
SELECT last_updated_datetime AT TIME ZONE 'UTC' AS last_updated_datetime, station_name,
       count(*) AS copies,
       count(DISTINCT (latitude, longitude, pm2, pm10, no2, so2, co, temperature, humidity,
                       air_pressure, air_index)) AS versions
FROM cleaned_history
GROUP BY last_updated_datetime, station_name
HAVING count(*) > 1
"""

PREVIEW_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY last_updated_datetime, station_name, latitude NULLS FIRST,
           longitude NULLS FIRST, pm2 NULLS FIRST, pm10 NULLS FIRST, no2 NULLS FIRST, so2 NULLS FIRST,
           co NULLS FIRST, temperature NULLS FIRST, humidity NULLS FIRST, air_pressure NULLS FIRST,
           air_index NULLS FIRST) AS rank,
       last_updated_datetime AT TIME ZONE 'UTC' AS last_updated_datetime, station_name, latitude, longitude,
       pm2, pm10, no2, so2, co, temperature, humidity, air_pressure, air_index
FROM cleaned_history
ORDER BY rank
LIMIT 10
"""

STATION_HOURLY_MEANS_SQL = """
SELECT station_name, date_trunc('hour', last_updated_datetime AT TIME ZONE 'UTC') AS hour_start,
       count(*) AS readings,
       sum(pm2)::DOUBLE / count(pm2) AS pm2, sum(pm10)::DOUBLE / count(pm10) AS pm10,
       sum(no2)::DOUBLE / count(no2) AS no2, sum(so2)::DOUBLE / count(so2) AS so2,
       sum(co)::DOUBLE / count(co) AS co, sum(temperature)::DOUBLE / count(temperature) AS temperature,
       sum(humidity)::DOUBLE / count(humidity) AS humidity,
       sum(air_pressure)::DOUBLE / count(air_pressure) AS air_pressure,
       avg(air_index::DOUBLE) AS air_index
FROM cleaned_history
GROUP BY ALL
"""

STATION_DAILY_INDEX_SQL = """
SELECT station_name, CAST(last_updated_datetime AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS readings, count(air_index) AS indexed, avg(air_index::DOUBLE) AS mean_index,
       max(air_index) AS max_index, sum(pm2)::DOUBLE / count(pm2) AS mean_pm2,
       sum(pm10)::DOUBLE / count(pm10) AS mean_pm10
FROM cleaned_history
GROUP BY ALL
"""

WORST_STATIONS_DAILY_SQL = """
SELECT day, rank, station_name, mean_index, readings FROM (
  SELECT day, station_name, mean_index, readings,
         row_number() OVER (PARTITION BY day ORDER BY mean_index DESC, station_name) AS rank
  FROM (SELECT station_name, CAST(last_updated_datetime AT TIME ZONE 'UTC' AS DATE) AS day,
               count(*) AS readings, avg(air_index::DOUBLE) AS mean_index
        FROM cleaned_history GROUP BY ALL)
  WHERE mean_index IS NOT NULL)
WHERE rank <= 5
"""

DAILY_NETWORK_SUMMARY_SQL = """
SELECT CAST(last_updated_datetime AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT station_name) AS stations, count(*) AS readings,
       avg(air_index::DOUBLE) AS mean_index, max(air_index) AS max_index,
       sum(pm2)::DOUBLE / count(pm2) AS mean_pm2
FROM cleaned_history
GROUP BY ALL
"""

AIR_INDEX_HISTOGRAM_SQL = """
SELECT CAST(floor(air_index / 10.0) * 10 AS INTEGER) AS bucket, count(*) AS rows,
       count(DISTINCT station_name) AS stations
FROM cleaned_history
GROUP BY ALL
"""

MONTHLY_STATION_TREND_SQL = """
SELECT *, mean_index - lag(mean_index) OVER (PARTITION BY station_name ORDER BY month) AS change
FROM (SELECT station_name, CAST(date_trunc('month', last_updated_datetime AT TIME ZONE 'UTC') AS DATE) AS month,
             count(*) AS readings, sum(pm2)::DOUBLE / count(pm2) AS mean_pm2,
             sum(pm10)::DOUBLE / count(pm10) AS mean_pm10, avg(air_index::DOUBLE) AS mean_index
      FROM cleaned_history GROUP BY ALL)
"""

STATION_REPORTING_GAPS_SQL = """
SELECT station_name, gap_start, gap_end,
       CAST(floor(epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS BIGINT) AS gap_minutes
FROM (SELECT station_name, lag(t) OVER (PARTITION BY station_name ORDER BY t) AS gap_start, t AS gap_end
      FROM (SELECT DISTINCT station_name, last_updated_datetime AT TIME ZONE 'UTC' AS t FROM cleaned_history))
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""

AIR_INDEX_AUDIT_SQL = """
SELECT last_updated_datetime AT TIME ZONE 'UTC' AS last_updated_datetime, station_name, air_index,
       recomputed, air_index - recomputed AS difference
FROM (SELECT *, CAST(round((pm2 * 0.05 + pm10 * 0.025 + no2 * 0.015 + so2 * 0.05 + co * 0.05) * 10, 0)
                     AS INTEGER) AS recomputed
      FROM cleaned_history
      WHERE pm2 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND so2 IS NOT NULL AND co IS NOT NULL)
WHERE air_index IS NULL OR air_index <> recomputed
"""
