"""Stations told apart by folded name: uptime, repaired history, neighbour bias and a directory.

Sensors send their station's name in changing case and padding, so these jobs group by
:func:`station_key`. Every result is built from aggregations by station and day or by
station and value, which combine on the map side when one station has most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.numeric import to_decimal
from smogline.operators.history import STATION, TS, decimal_mean
from smogline.sources.sinks import stored

MINUTES_A_DAY = 1440
EARTH_KM = 6371.0


def stripped_name(name: Column | str) -> Column:
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def station_key(name: Column | str) -> Column:
    """The name without surrounding white space, upper-cased: equal for all spellings of a station."""
    return F.upper(stripped_name(name))


def most_frequent(counted: DataFrame, *values: str) -> DataFrame:
    """Per ``station`` the ``values`` with the highest total ``n``; ties go to the lowest values."""
    totals = counted.groupBy("station", *values).agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("order"), *values)).alias("best")
    return totals.groupBy("station").agg(best).select("station", *[f"best.{v}" for v in values])


def directory(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per station over ``sources``, which have ``name``, ``latitude``, ``longitude`` and ``at``.

    A station goes by its most frequent spelling and position; ``sources`` names the columns that count
    its rows. Rows are counted by name and position first, so a station with most rows is no burden.
    """
    position = [to_decimal(F.col(c).cast("double"), 10, 7).alias(c) for c in ("latitude", "longitude")]
    counted = None
    for source, rows in sources.items():
        named = rows.filter(F.col("name").isNotNull() & (F.char_length("name") <= schema.MAX_NAME_LENGTH))
        part = named.select("name", *position, "at").groupBy("name", "latitude", "longitude").agg(
            F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")).withColumn("source", F.lit(source))
        counted = part if counted is None else counted.unionByName(part)
    counted = stored(counted.withColumn("station", station_key("name")), "station-directory")
    names = most_frequent(counted.withColumn("station_name", stripped_name("name")), "station_name")
    places = most_frequent(counted.filter("latitude is not null and longitude is not null"), "latitude", "longitude")
    rows = [F.sum(F.when(F.col("source") == s, F.col("n")).otherwise(0)).alias(s) for s in sources]
    totals = counted.groupBy("station").agg(F.count_distinct("name").alias("spellings"), *rows,
                                            F.min("first").alias("first_update"), F.max("last").alias("last_update"))
    return totals.join(names, "station").join(places, "station", "left").select(
        "station_name", "spellings", "latitude", "longitude", *sources, "first_update", "last_update")


def uptime_daily(history: DataFrame) -> DataFrame:
    """Share of each day's minutes with a reading, from a station's first day to the network's last."""
    days = (history.filter(F.col(TS).isNotNull() & F.col(STATION).isNotNull())
            .groupBy(station_key(STATION).alias("station"), F.to_date(TS).alias("day"))
            .agg(F.count_distinct(F.date_trunc("minute", TS)).alias("minutes")))
    last = history.agg(F.max(F.to_date(TS))).scalar()
    calendar = (days.groupBy("station").agg(F.min("day").alias("first"))
                .withColumn("last", last).select("station", F.explode(F.sequence("first", "last")).alias("day")))
    reported = F.coalesce("minutes", F.lit(0).cast("bigint"))
    return calendar.join(days, ["station", "day"], "left").select(
        "station", "day", reported.alias("minutes_reported"), (reported / MINUTES_A_DAY).alias("uptime"))


def repaired(history: DataFrame) -> DataFrame:
    """One row per time and station under its usual name, with how many rows and versions it replaces."""
    values = F.struct(*schema.CLEANED_COLUMNS[2:])
    keyed = history.withColumn("station", station_key(STATION))
    names = most_frequent(keyed.groupBy("station", stripped_name(STATION).alias("name")).agg(F.count("*").alias("n")), "name")
    rows = keyed.groupBy(TS, "station").agg(F.min(values).alias("kept"), F.count("*").alias("copies"),
                                            F.count_distinct(values).alias("versions"))
    return rows.join(names, "station").select(TS, F.col("name").alias(STATION), "kept.*", "copies", "versions")


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the positions of the aliased tables ``a`` and ``b``."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{t}.{c}") for t in (a, b) for c in ("latitude", "longitude"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cubes(km: float) -> list[Column]:
    """Numbers of the cube of ``km`` edge that holds ``latitude``, ``longitude`` on the globe.

    Positions up to ``km`` apart are in the same or in touching cubes.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(v * EARTH_KM / km) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def neighbour_bias(history: DataFrame, km: float = 5.0) -> DataFrame:
    """Per station and month, its fine dust against that of the stations within ``km`` on the same days.

    Stations meet by cubes of ``km`` edge that cut the globe: two that close are in the same
    or in touching cubes, so only nearby stations are compared.
    """
    daily = (history.filter(F.col("pm2").isNotNull())
             .groupBy(station_key(STATION).alias("station"), F.to_date(TS).alias("day"))
             .agg(*[decimal_mean(F.col(c)).alias(c) for c in ("pm2", "latitude", "longitude")]))
    own = daily.withColumns(dict(zip("xyz", cubes(km))))
    near = own
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    days = (own.alias("a").join(near.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("day", "x", "y", "z")])
            .filter((F.col("a.station") != F.col("b.station")) & (distance_km("a", "b") <= km))
            .groupBy("a.station", "a.day").agg(F.first("a.pm2").alias("own"), F.avg("b.pm2").alias("others"),
                                               F.collect_set("b.station").alias("names")))
    return (days.groupBy("station", F.trunc("day", "month").alias("month"))
            .agg(F.count("*").alias("days"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("names")))).cast("bigint").alias("neighbours"),
                 F.avg("own").alias("own_pm2"), F.avg("others").alias("neighbour_pm2"))
            .withColumn("bias", F.col("own_pm2") - F.col("neighbour_pm2")))
