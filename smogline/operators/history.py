"""Analytics over the stored cleaned table.

Station groups can be heavily skewed (one station may hold a third of all rows), so every
per-station result is built from aggregations, which combine partial results on the map
side, rather than from windows over a whole station's rows. Windows only run over
already-aggregated rows (days, months or bounded buckets of a station).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.index import decimal_air_index

TS = "last_updated_datetime"
STATION = "station_name"
STORED_MEASURES = schema.MEASURES


def decimal_mean(c: Column) -> Column:
    """Mean of non-null stored decimals as a double: exact sum, then one division."""
    return F.sum(c).cast("double") / F.count(c)


def double_mean(c: Column) -> Column:
    return F.avg(c.cast("double"))


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that nulls compare equal when counting distinct rows."""
    return F.struct(*df.columns)


def history_counts(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row(history)).alias("distinct_rows"),
        F.count_distinct(F.struct(TS, STATION)).alias("distinct_keys"),
        F.count_distinct(STATION).alias("stations"),
        F.min(TS).alias("first_update"),
        F.max(TS).alias("last_update"))


def repeat_rows(history: DataFrame) -> DataFrame:
    return (history.groupBy(TS, STATION)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(whole_row(history)).alias("versions"))
            .filter(F.col("copies") > 1))


def preview(history: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by time, station (binary order), then the other columns, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in history.columns]
    top = history.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *history.columns)


def hourly_means(history: DataFrame) -> DataFrame:
    return (history.groupBy(STATION, F.date_trunc("hour", TS).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[decimal_mean(F.col(m)).alias(m) for m in STORED_MEASURES],
                 double_mean(F.col("air_index")).alias("air_index")))


def daily_index(history: DataFrame) -> DataFrame:
    return (history.groupBy(STATION, F.to_date(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("air_index").alias("indexed"),
                 double_mean(F.col("air_index")).alias("mean_index"),
                 F.max("air_index").alias("max_index"),
                 decimal_mean(F.col("pm2")).alias("mean_pm2"),
                 decimal_mean(F.col("pm10")).alias("mean_pm10")))


def worst_daily(daily: DataFrame, n: int = 5) -> DataFrame:
    """Per day, the ``n`` stations with the highest mean index; ties by name."""
    ranked = daily.filter(F.col("mean_index").isNotNull()).withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("day").orderBy(F.col("mean_index").desc(), F.col(STATION).asc())))
    return ranked.filter(F.col("rank") <= n).select("day", "rank", STATION, "mean_index", "readings")


def network_daily(history: DataFrame) -> DataFrame:
    return (history.groupBy(F.to_date(TS).alias("day"))
            .agg(F.count_distinct(STATION).alias("stations"),
                 F.count(F.lit(1)).alias("readings"),
                 double_mean(F.col("air_index")).alias("mean_index"),
                 F.max("air_index").alias("max_index"),
                 decimal_mean(F.col("pm2")).alias("mean_pm2")))


def index_histogram(history: DataFrame, width: int = 10) -> DataFrame:
    bucket = (F.floor(F.col("air_index") / width) * width).cast("int")
    return (history.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(STATION).alias("stations")))


def latest_reading(history: DataFrame) -> DataFrame:
    """Each station's latest time, how many rows it has then, and one of those rows' values.

    Two aggregations (per station and time, then per station) instead of a window over
    a station's rows, so a hot station is combined on the map side.
    """
    per_time = (history.groupBy(STATION, TS)
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min(F.struct("pm2", "pm10", "air_index")).alias("v")))
    latest = per_time.groupBy(STATION).agg(F.max(F.struct(TS, "n", "v")).alias("l"))
    return latest.select(STATION, F.col(f"l.{TS}").alias("last_update"),
                         F.col("l.n").alias("rows_at_latest"),
                         F.col("l.v.pm2").alias("pm2"), F.col("l.v.pm10").alias("pm10"),
                         F.col("l.v.air_index").alias("air_index"))


def monthly_trend(history: DataFrame) -> DataFrame:
    monthly = (history.groupBy(STATION, F.trunc(TS, "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("readings"),
                    decimal_mean(F.col("pm2")).alias("mean_pm2"),
                    decimal_mean(F.col("pm10")).alias("mean_pm10"),
                    double_mean(F.col("air_index")).alias("mean_index")))
    prev = F.lag("mean_index").over(Window.partitionBy(STATION).orderBy("month"))
    return monthly.withColumn("change", F.col("mean_index") - prev)


def reporting_gaps(history: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Consecutive distinct update times of a station more than ``max_minutes`` apart.

    A station's times are split into days: pairs inside a day come from a window over
    (station, day), and pairs across days from each day's first and last time. No task
    ever holds more than one station-day of times.
    """
    times = history.select(STATION, TS).distinct().withColumn("day", F.to_date(TS))
    within = times.select(
        STATION, F.lag(TS).over(Window.partitionBy(STATION, "day").orderBy(TS)).alias("gap_start"),
        F.col(TS).alias("gap_end"))
    bounds = times.groupBy(STATION, "day").agg(F.min(TS).alias("first"), F.max(TS).alias("last"))
    across = bounds.select(
        STATION, F.lag("last").over(Window.partitionBy(STATION).orderBy("day")).alias("gap_start"),
        F.col("first").alias("gap_end"))
    pairs = within.unionByName(across).filter(F.col("gap_start").isNotNull())
    minutes = F.floor((F.unix_micros(F.col("gap_end")) - F.unix_micros(F.col("gap_start"))) / 60_000_000)
    return (pairs.withColumn("gap_minutes", minutes.cast("bigint"))
            .filter((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > max_minutes * 60_000_000)
            .select(STATION, "gap_start", "gap_end", "gap_minutes"))


def index_audit(history: DataFrame) -> DataFrame:
    """Stored rows whose index is null or differs from the exact decimal recomputation."""
    full = history.filter(F.col("pm2").isNotNull() & F.col("pm10").isNotNull() & F.col("no2").isNotNull()
                          & F.col("so2").isNotNull() & F.col("co").isNotNull())
    audited = full.withColumn("recomputed", decimal_air_index())
    return (audited.filter(F.col("air_index").isNull() | (F.col("air_index") != F.col("recomputed")))
            .select(TS, STATION, "air_index", "recomputed",
                    (F.col("air_index") - F.col("recomputed")).alias("difference")))


def approx_distinct_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (history.groupBy(F.to_date(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct(STATION, rsd).cast("double").alias("stations")))


def approx_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("air_index", [0.5, 0.95], accuracy)
    return (history.filter(F.col("air_index").isNotNull()).groupBy(STATION)
            .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
            .select(STATION, "values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))

