"""Station jobs against plain Python over the same stored rows."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from smogline import schema
from smogline.operators import stations
from smogline.plans import history, loads
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark):
    folder = data_dir(request.param)
    return folder, spark.read.parquet(f"{folder}/cleaned_history.parquet").collect()


def key(name):
    return name.strip().upper()


def test_uptime_covers_every_day_up_to_the_last(spark, stored):
    folder, rows = stored
    minutes = defaultdict(set)
    for r in rows:
        minutes[key(r.station_name)].add(r.last_updated_datetime.replace(second=0, microsecond=0))
    last = max(r.last_updated_datetime for r in rows).date()
    expected = {}
    for station, seen in minutes.items():
        per_day, day = Counter(m.date() for m in seen), min(seen).date()
        while day <= last:
            expected[station, day] = (per_day[day], per_day[day] / 1440)
            day += timedelta(days=1)
    got = history.station_uptime_daily(spark, folder).collect()
    assert len(got) == len(expected) and {(r.station, r.day): (r.minutes_reported, r.uptime) for r in got} == expected


def test_repair_keeps_every_key_once_and_is_stable(spark, stored):
    folder, rows = stored
    values = schema.CLEANED_COLUMNS[2:]
    groups, names = defaultdict(list), defaultdict(Counter)
    for r in rows:
        groups[r.last_updated_datetime, key(r.station_name)].append(tuple(r[c] for c in values))
        names[key(r.station_name)][r.station_name.strip()] += 1
    result = loads.repair_stored_history(spark, folder)
    got = result.collect()
    assert len(got) == len(groups)
    for r in got:
        group, spelled = groups[r.last_updated_datetime, key(r.station_name)], names[key(r.station_name)]
        assert tuple(r[c] for c in values) in group
        assert (r.copies, r.versions) == (len(group), len(set(group)))
        assert r.station_name == min(spelled, key=lambda n: (-spelled[n], n.encode()))
    again = stations.repaired(result.drop("copies", "versions")).drop("copies", "versions")
    assert sorted(map(str, again.collect())) == sorted(map(str, result.drop("copies", "versions").collect()))


def distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
    return 6371 * math.acos(min(1, cosine))


def test_neighbour_bias_equals_comparing_all_stations(spark, stored):
    folder, rows = stored
    days = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.pm2 is not None:
            days[r.last_updated_datetime.date()][key(r.station_name)].append(
                (float(r.pm2), float(r.latitude), float(r.longitude)))
    months = defaultdict(list)
    for day, found in days.items():
        means = {s: [sum(v) / len(v) for v in zip(*x)] for s, x in found.items()}
        for s, (pm2, *place) in means.items():
            near = {o: m[0] for o, m in means.items() if o != s and distance(place, m[1:]) <= 5}
            if near:
                months[s, day.replace(day=1)].append((pm2, sum(near.values()) / len(near), set(near)))
    got = {(r.station, r.month): r for r in history.sensor_neighbour_bias(spark, folder).collect()}
    assert got.keys() == months.keys()
    for k, found in months.items():
        own, others = (sum(x[i] for x in found) / len(found) for i in (0, 1))
        r = got[k]
        assert (r.days, r.neighbours) == (len(found), len(set().union(*[x[2] for x in found])))
        assert (r.own_pm2, r.neighbour_pm2, r.bias) == pytest.approx((own, others, own - others), abs=1e-9)
