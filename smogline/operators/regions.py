"""Pollution between and across stations: a daily map, and episodes that spread over a region.

Both start from one row per station and day, so a station with most readings is combined on
the map side and weighs no more than others afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.operators.history import STATION, TS, decimal_mean
from smogline.operators.stations import EARTH_KM, cubes, distance_km, station_key
from smogline.sources.sinks import stored

CELLS_A_DEGREE = 100
CELLS_AROUND = 360 * CELLS_A_DEGREE
#: Mean air index from which a station's day counts as high.
ALERT_LEVEL = 100


def station_days(history: DataFrame, value: str) -> DataFrame:
    """Mean ``value`` and mean position of each station on each day, over rows that have the value."""
    return (history.filter(F.col(value).isNotNull())
            .groupBy(F.to_date(TS).alias("day"), station_key(STATION).alias("station"))
            .agg(*[decimal_mean(F.col(c)).alias(c) for c in (value, "latitude", "longitude")]))


def _reached_cells(days: DataFrame, km: float) -> DataFrame:
    """One row per station-day and grid cell that may be within ``km``: all such cells and few others.

    The cells are found row by row of the grid: at each latitude the reach leaves a range of
    longitudes, which is the whole circle near a pole and may cross the date line.
    """
    reach = math.degrees(km / EARTH_KM)
    top = 90 * CELLS_A_DEGREE
    row = [F.floor((F.col("latitude") + side * reach) * CELLS_A_DEGREE) for side in (-1, 1)]
    rows = days.withColumn("lat_cell", F.explode(F.sequence(F.greatest(row[0], F.lit(-top)), F.least(row[1], F.lit(top - 1)))))
    centre = (F.col("lat_cell") + 0.5) / CELLS_A_DEGREE
    left = math.sin(km / EARTH_KM / 2) ** 2 - F.pow(F.sin(F.radians(centre - F.col("latitude")) / 2), 2)
    share = F.try_divide(F.greatest(left, F.lit(0.0)), F.cos(F.radians(centre)) * F.cos(F.radians("latitude")))
    width = F.degrees(2 * F.asin(F.sqrt(F.least(F.coalesce(share, F.lit(1.0)), F.lit(1.0)))))
    first = F.floor((F.col("longitude") - width) * CELLS_A_DEGREE - 0.5)
    last = F.ceil((F.col("longitude") + width) * CELLS_A_DEGREE - 0.5)
    cell = F.explode(F.sequence(first, F.least(last, first + CELLS_AROUND - 1)))
    half = CELLS_AROUND // 2
    return rows.withColumn("lon_cell", cell).withColumn("lon_cell", F.pmod(F.col("lon_cell") + half, F.lit(CELLS_AROUND)) - half)


def pollution_map(history: DataFrame, km: float = 5.0) -> DataFrame:
    """Per day and grid cell of 0.01 degrees, the fine dust that the stations within ``km`` suggest.

    Stations weigh by the inverse square of their distance to the cell's centre; one exactly
    there decides alone. Rows whose position is not on the globe are left out.
    """
    on_globe = history.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    cells = _reached_cells(station_days(on_globe, "pm2"), km)
    centre = F.struct(*[((F.col(c) + 0.5) / CELLS_A_DEGREE).alias(n) for c, n in (("lat_cell", "latitude"), ("lon_cell", "longitude"))])
    near = (cells.withColumn("place", F.struct("latitude", "longitude")).withColumn("centre", centre)
            .withColumn("km", distance_km("place", "centre")).filter(F.col("km") <= km))
    weight = F.try_divide(F.lit(1.0), F.col("km") * F.col("km"))
    return (near.groupBy("day", F.col("lat_cell").cast("int").alias("lat_cell"), F.col("lon_cell").cast("int").alias("lon_cell"))
            .agg(F.count("*").alias("stations"),
                 F.coalesce(F.avg(F.when(F.col("km") == 0, F.col("pm2"))),
                            F.try_divide(F.sum(F.col("pm2") * weight), F.sum(weight))).alias("pm2")))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (bigint ``a``, ``b``): the lowest node it is connected to.

    Every node points to a node at or below it. Each pass lowers a root that is linked to a lower
    one, then lets every node point where its target points, so long chains shorten quickly. Passes are
    tables in the shared folder; the driver only learns whether anything changed.
    """
    links = stored(links.union(links.select("b", "a")).distinct(), "connected")
    roots = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "connected")
    while True:
        target = roots.select(F.col("node").alias("b"), F.col("root").alias("other"))
        offered = links.join(target, "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
        lower = stored(roots.join(offered, "node").select("node", "root", F.least("root", "other").alias("best")), "connected")
        # a root hears the lowest offer made to any node that points to it
        hooks = lower.groupBy(F.col("root").alias("node")).agg(F.min("best").alias("hook"))
        hooked = stored(lower.join(hooks, "node", "left")
                        .select("node", F.least("best", "hook").alias("root")), "connected")
        up = hooked.select(F.col("node").alias("root"), F.col("root").alias("above"))
        after = stored(hooked.join(up, "root").select("node", F.col("above").alias("root")), "connected")
        if after.join(roots.withColumnRenamed("root", "before"), "node").filter("root <> before").isEmpty():
            return after
        roots = after


def episodes(history: DataFrame, level: float = ALERT_LEVEL, km: float = 5.0) -> DataFrame:
    """Episodes of high pollution, each followed from station to station and day to day.

    A station's day is high if its mean index reaches ``level``. High days at most one day apart belong
    together if they are the same station's or their positions are within ``km``, directly or
    through others. High days in one small cube of a date are always that close, so cubes are what is linked
    and a crowded place adds few links.
    """
    # the diagonal of a small cube is a little shorter than the straight line between positions km apart
    small = 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2) / math.sqrt(3) * 0.999
    high = station_days(history, "air_index").filter(F.col("air_index") >= level)
    high = stored(high.withColumns(dict(zip("xyz", cubes(km)))).withColumn("cube", F.struct(*[c.alias(n) for c, n in zip(cubes(small), "xyz")])),
                  "episodes")
    groups = stored(high.select("day", "cube").distinct().withColumn("id", F.monotonically_increasing_id()), "episodes")
    high = stored(high.join(groups, ["day", "cube"]).drop("cube"), "episodes")

    def next_days(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.explode(F.array(F.col("day"), F.date_add("day", 1))))

    around = next_days(high)
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    near = (high.alias("a").join(around.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("day", "x", "y", "z")])
            .filter((F.col("a.id") != F.col("b.id")) & (distance_km("a", "b") <= km)))
    same = high.alias("a").join(next_days(high).alias("b"), ["day", "station"])
    pair = [F.col("a.id").alias("a"), F.col("b.id").alias("b")]
    roots = connected(near.select(*pair).union(same.select(*pair)).distinct())
    first = F.min(F.struct("day", "station"))
    return (high.join(roots, high.id == roots.node).groupBy("root")
            .agg(first.alias("first"), F.max("day").alias("last_day"), F.count_distinct("station").alias("stations"),
                 F.count("*").alias("station_days"), F.max("air_index").alias("peak_index"))
            .select(F.col("first.day").alias("first_day"), F.col("first.station").alias("first_station"),
                    "last_day", "stations", "station_days", "peak_index"))
