"""Forecasts, anomaly scores and station clusters over the stored cleaned table.

All three reduce readings to per-station (or per-station-hour) aggregates first, which
combine on the map side, and join those small aggregates back; no step gathers one
station's rows into a single task. Aggregates that several steps need are stored once. Clustering uses Spark MLlib's distributed k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.operators.history import STATION, TS, decimal_mean
from smogline.operators.stations import station_key
from smogline.sources.sinks import stored

POLLUTANTS = ("pm2", "pm10", "no2", "so2", "co")
# Scale that makes the median absolute deviation estimate a normal standard deviation.
MAD_SCALE = 1.4826
# Robust z-score above which a reading is flagged (Iglewicz and Hoaglin).
FLAG_THRESHOLD = 3.5


def hourly_pm2(history: DataFrame) -> DataFrame:
    return (history.filter(F.col("pm2").isNotNull())
            .groupBy(STATION, F.date_trunc("hour", TS).alias("hour"))
            .agg(decimal_mean(F.col("pm2")).alias("pm2")))


def next_hour_forecast(history: DataFrame, half_life_hours: float = 6.0) -> DataFrame:
    """Next-hour mean fine dust per station: a daily profile plus a decaying recent level.

    profile(h): how the station's hourly means at hour of day h differ from its overall
    hourly mean. level: the mean of the station's hourly means with their hour's profile
    removed, weighted by 0.5 ** (age / half_life) with age in hours before its latest
    hour. The forecast for the hour after the latest one is level + profile(that hour).
    """
    hourly = stored(hourly_pm2(history).withColumn("hod", F.hour("hour")), "pm2-forecast")
    last = hourly.groupBy(STATION).agg(F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("hours"),
                                       F.avg("pm2").alias("overall"))
    profile = (hourly.groupBy(STATION, "hod").agg(F.avg("pm2").alias("hod_mean"))
               .join(last.select(STATION, "overall"), STATION)
               .select(STATION, "hod", (F.col("hod_mean") - F.col("overall")).alias("profile")))
    aged = (hourly.join(profile, [STATION, "hod"]).join(last.select(STATION, "last_hour"), STATION)
            .withColumn("age", (F.unix_seconds("last_hour") - F.unix_seconds("hour")) / 3600.0))
    weight = F.pow(F.lit(0.5), F.col("age") / half_life_hours)
    level = aged.groupBy(STATION).agg(
        (F.sum(weight * (F.col("pm2") - F.col("profile"))) / F.sum(weight)).alias("level"))
    target = (last.withColumn("forecast_hour", F.col("last_hour") + F.expr("INTERVAL 1 HOUR"))
              .withColumn("hod", F.hour("forecast_hour")))
    joined = (target.join(level, STATION).join(profile, [STATION, "hod"], "left")
              .withColumn("profile", F.coalesce("profile", F.lit(0.0))))
    return joined.select(STATION, "last_hour", "forecast_hour", "hours",
                         (F.col("level") + F.col("profile")).alias("pm2_forecast"),
                         "level", "profile")


def index_backtest(history: DataFrame, test_days: int = 30) -> DataFrame:
    """Predict each station's daily air index from the days before, over the last ``test_days`` dates.

    A prediction is the station's mean so far, moved towards its last day index. How far is learned
    anew for each day from running sums over all stations: how much of a day's distance from the mean was left
    on the next one, on all earlier days. No row of the day itself or later takes part.
    """
    daily = (history.filter(F.col("air_index").isNotNull()).groupBy(station_key(STATION).alias("station"), F.to_date(TS).alias("day"))
             .agg(decimal_mean(F.col("air_index")).alias("actual")))
    w = Window.partitionBy("station").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    known = stored(daily.select("*", F.lag("actual").over(w).alias("baseline"), F.avg("actual").over(before).alias("mean"))
                   .filter("baseline is not null"), "index-backtest")
    distance = F.col("baseline") - F.col("mean")
    # decimals, so that the sums do not depend on the order of the rows
    sums = known.groupBy("day").agg(F.sum((distance * (F.col("actual") - F.col("mean"))).cast("decimal(28,6)")).alias("left"),
                                    F.sum((distance * distance).cast("decimal(28,6)")).alias("whole"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per date
    share = F.sum("left").over(earlier).cast("double") / F.nullif(F.sum("whole").over(earlier).cast("double"), F.lit(0.0))
    learned = sums.select("day", F.least(F.greatest(F.coalesce(share, F.lit(1.0)), F.lit(0.0)), F.lit(1.0)).alias("share"))
    last = history.agg(F.max(F.to_date(TS))).scalar()
    return (known.filter(F.col("day") > F.date_sub(last, test_days)).join(learned, "day")
            .select("station", "day", "actual", "baseline", (F.col("mean") + F.col("share") * distance).alias("predicted")))


def anomaly_scores(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Robust z-score of each stored reading's pollutants against its station's history.

    score is the largest |x - median| / (1.4826 * MAD) over pm2, pm10, no2, so2 and co;
    measure names which one; flagged marks scores above 3.5. A station whose MAD is 0
    for a measure scores that measure only when the value differs from the median
    (infinite score).
    """
    rows = history.select(TS, STATION, "air_index", *[F.col(m).cast("double").alias(m) for m in POLLUTANTS])
    medians = stored(rows.groupBy(STATION).agg(
        *[F.percentile_approx(m, 0.5, accuracy).alias(f"{m}_med") for m in POLLUTANTS]), "anomaly-scores")
    dev = rows.join(medians, STATION).select(
        "*", *[F.abs(F.col(m) - F.col(f"{m}_med")).alias(f"{m}_dev") for m in POLLUTANTS])
    mads = stored(dev.groupBy(STATION).agg(
        *[F.percentile_approx(f"{m}_dev", 0.5, accuracy).alias(f"{m}_mad") for m in POLLUTANTS]), "anomaly-scores")
    scored = dev.join(mads, STATION)
    z = []
    for m in POLLUTANTS:
        d, mad = F.col(f"{m}_dev"), F.col(f"{m}_mad")
        z.append(F.when(mad > 0, d / (MAD_SCALE * mad))
                 .when(d > 0, F.lit(float("inf"))).when(d == 0, F.lit(0.0)))
    best = F.greatest(*[F.struct(F.coalesce(zv, F.lit(-1.0)).alias("z"), F.lit(m).alias("m"))
                        for zv, m in zip(z, POLLUTANTS)])
    out = scored.select(TS, STATION, "air_index", best.alias("b"))
    return out.select(TS, STATION, "air_index",
                      F.when(F.col("b.z") >= 0, F.col("b.z")).alias("score"),
                      F.when(F.col("b.z") >= 0, F.col("b.m")).alias("measure"),
                      (F.col("b.z") > FLAG_THRESHOLD).alias("flagged"))


def station_features(history: DataFrame) -> DataFrame:
    return (history.groupBy(STATION)
            .agg(F.avg(F.col("latitude").cast("double")).alias("latitude"),
                 F.avg(F.col("longitude").cast("double")).alias("longitude"),
                 F.count(F.lit(1)).alias("readings"),
                 *[F.coalesce(decimal_mean(F.col(m)), F.lit(0.0)).alias(f"mean_{m}") for m in POLLUTANTS],
                 F.avg("air_index").alias("mean_index")))


def pollution_clusters(history: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means over standardised position and mean pollutant levels of each station."""
    features = stored(station_features(history), "station-clusters")
    cols = ["latitude", "longitude", *[f"mean_{m}" for m in POLLUTANTS]]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="skip").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        STATION, F.col("cluster").cast("int"), "readings", "latitude", "longitude",
        "mean_pm2", "mean_pm10", "mean_index")
