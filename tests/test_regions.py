"""The daily map and regional episodes against plain Python that compares everything."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from smogline.operators import regions
from smogline.plans import history
from tests.conftest import data_dir
from tests.test_stations import distance, key

COLUMNS = ("last_updated_datetime timestamp, station_name string, latitude decimal(10,7), longitude decimal(10,7), "
           "pm2 decimal(6,2), air_index int")
DAY = dt.datetime(2026, 1, 1, 12)


def table(spark, rows):
    return spark.createDataFrame([(DAY + dt.timedelta(days=d), n, *[None if v is None else Decimal(str(v)) for v in (lat, lon, pm2)], index)
                                  for d, n, lat, lon, pm2, index in rows], COLUMNS)


def daily(rows, value):
    found = defaultdict(list)
    for r in rows:
        if r[value] is not None:
            found[r.last_updated_datetime.date(), key(r.station_name)].append([float(r[c]) for c in (value, "latitude", "longitude")])
    return {k: [sum(v) / len(v) for v in zip(*x)] for k, x in found.items()}


def plain_episodes(rows, level=100, km=5):
    high = {k: v for k, v in daily(rows, "air_index").items() if v[0] >= level}
    left, result = set(high), set()
    while left:
        todo = [left.pop()]
        group = list(todo)
        while todo:
            day, name = todo.pop()
            near = {o for o in left if abs((o[0] - day).days) <= 1
                    and (o[1] == name or distance(high[o][1:], high[day, name][1:]) <= km)}
            left -= near
            todo += near
            group += near
        first = min(group)
        result.add((*first, max(d for d, _ in group), len({n for _, n in group}), len(group), round(max(high[g][0] for g in group), 9)))
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_episodes_equal_following_every_link(spark, scale):
    rows = spark.read.parquet(data_dir(scale) + "/cleaned_history.parquet").collect()
    got = history.regional_pollution_episodes(spark, data_dir(scale)).collect()
    assert {(*r[:5], round(r.peak_index, 9)) for r in got} == plain_episodes(rows) and len(got) == len(plain_episodes(rows))


def test_episode_follows_long_chains_and_moving_stations(spark):
    chain = [(d, f"S{d:02}", 10 + 0.04 * d, 20, 1, 150) for d in range(40)]
    moved = [(0, "Van", 50, 50, 1, 120), (1, "van ", 60, 60, 1, 130), (3, "Van", 60, 60, 1, 130)]
    low = [(0, "Low", 10, 20, 1, 99), (0, "None", 10, 20, 1, None)]
    rows = table(spark, (chain + moved + low)[::-1])
    got = {tuple(r) for r in regions.episodes(rows).collect()}
    day = lambda d: (DAY + dt.timedelta(days=d)).date()
    assert got == {(day(0), "S00", day(39), 40, 40, 150.0), (day(0), "VAN", day(1), 1, 2, 130.0), (day(3), "VAN", day(3), 1, 1, 130.0)}
    assert regions.episodes(rows.filter("air_index < 100")).isEmpty()


def plain_map(stations, km=5):
    """Cells of one day from (pm2, latitude, longitude), looking at every cell of nearby rows."""
    cells = defaultdict(list)
    for pm2, lat, lon in stations:
        for i in range(max(-9000, math.floor(lat * 100) - 6), min(8999, math.floor(lat * 100) + 6) + 1):
            wide = abs(lat) > 85
            start = -18000 if wide else math.floor(lon * 100) - 60
            for j in range(start, start + (36000 if wide else 121)):
                j = (j + 18000) % 36000 - 18000
                a, b = math.radians(lat), math.radians((i + 0.5) / 100)
                h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians((j + 0.5) / 100 - lon) / 2) ** 2
                d = 2 * 6371 * math.asin(math.sqrt(min(h, 1)))
                if d <= km:
                    cells[i, j].append((pm2, d))
    result = {}
    for cell, found in cells.items():
        centre = [p for p, d in found if d == 0]
        mean = sum(centre) / len(centre) if centre else sum(p / d ** 2 for p, d in found) / sum(1 / d ** 2 for _, d in found)
        result[cell] = (len(found), mean)
    return result


def check_map(got, days):
    expected = {(day, *cell): v for day, found in days.items() for cell, v in plain_map(found).items()}
    assert len(got) == len(expected) and {(r.day, r.lat_cell, r.lon_cell) for r in got} == expected.keys()
    for r in got:
        assert (r.stations, r.pm2) == pytest.approx(expected[r.day, r.lat_cell, r.lon_cell], rel=1e-9)


def test_map_equals_looking_at_every_cell(spark):
    folder = data_dir("odd")
    days = defaultdict(list)
    for (day, _), found in daily(spark.read.parquet(f"{folder}/cleaned_history.parquet").collect(), "pm2").items():
        days[day].append(found)
    some = sorted(days)[:12]
    got = history.pollution_map_daily(spark, folder)
    assert {r.day for r in got.select("day").distinct().collect()} == set(days)
    check_map(got.filter(got.day <= some[-1]).collect(), {d: days[d] for d in some})


def test_map_at_poles_date_line_and_cell_centres(spark):
    places = [(5, 89.97, 10), (7, -90, 0), (3, 0.5, 179.999), (4, 0.5, -179.99), (9, 12.805, 77.405), (2, 12.805, 77.415), (6, 45, 180)]
    rows = [(0, f"S{i}", lat, lon, pm2, 1) for i, (pm2, lat, lon) in enumerate(places)]
    rows += [(0, "Off", 91, 0, 5, 1), (0, "Off", 0, -181, 5, 1), (0, "None", 0, 0, None, 1)]
    check_map(regions.pollution_map(table(spark, rows)).collect(), {DAY.date(): places})
