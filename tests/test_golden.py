"""Hand-worked readings whose cleaned values follow from the rules one by one."""

import json
from decimal import Decimal

from smogline.plans import messages as M

# Made-up readings: (offset, station, time, pairs as (max, min), humidity, pressure).
# Offsets 0-4 form one batch and 100-102 the next. "nan" stands for a bare NaN token.
ROWS = [
    (0, "A", "09:00", {"PM2": (30, 10), "PM10": (60, 20), "NO2": (50, 30), "SO2": (None, None),
                       "CO": (90, 70), "TEMPRATURE": (30, 20)}, 40, 1000),
    (1, "A", "09:00", {"PM2": (99, 99), "PM10": (99, 99), "NO2": (99, 99), "SO2": (None, None),
                       "CO": (99, 99), "TEMPRATURE": (99, 99)}, 99, 999),
    (2, "B", "09:00", {"PM2": (0, 0), "PM10": (0, 0), "NO2": (0, 0), "SO2": (0, 0),
                       "CO": (0, 0), "TEMPRATURE": (0, 0)}, 0, 0),
    (3, "C", "09:00", {"PM2": ("nan", 10), "PM10": (80, None), "NO2": (20, 20), "SO2": (None, None),
                       "CO": (40, 20), "TEMPRATURE": (-2, -8)}, "nan", None),
    (4, "D", "09:00", {"PM2": (50, 31), "PM10": (100, 60), "NO2": (10, 10), "SO2": (None, None),
                       "CO": (10, 10), "TEMPRATURE": (None, None)}, 61, 1010),
    (100, "A", "09:00", {"PM2": (5, 5), "PM10": (0, 0), "NO2": (0, 0), "SO2": (0, 0),
                         "CO": (0, 0), "TEMPRATURE": (20, 20)}, 50, 1000),
    (101, "B", "09:15", {"PM2": (2.01, 0), "PM10": (8, 8), "NO2": (0, 0), "SO2": (4, 2),
                         "CO": (0, 0), "TEMPRATURE": (20, 20)}, 50, 1000),
    (102, "C", "09:15", {"PM2": (None, None), "PM10": (None, None), "NO2": (None, None), "SO2": (None, None),
                         "CO": (None, None), "TEMPRATURE": (None, None)}, None, None),
]

# offset: pm2, pm10, no2, so2, co, temperature, humidity, air_pressure, air_index
EXPECTED = {
    0: ("20", "40", "40", "0", "80", "25", "40", "1000", 66),
    2: ("0", "0", "0", "0", "0", "0", "0", "0", 0),
    3: ("30.25", "60", "20", "0", "30", "-5", "50.5", "1005", 48),
    4: ("40.5", "80", "10", "0", "10", "10", "61", "1010", 47),
    100: ("5", "0", "0", "0", "0", "20", "50", "1000", 3),
    101: ("1.01", "8", "0", "3", "0", "20", "50", "1000", 4),
    102: ("3.01", "8", "0", "3", "0", "20", "50", "1000", 5),
}


def literal(v):
    return "NaN" if v == "nan" else json.dumps(v)


def payload(station, time, pairs, humidity, pressure):
    fields = {"NAME": json.dumps(station), "LASTUPDATEDATETIME": json.dumps(f"13-05-2019 {time}"),
              "Lattitude": "12.9716", "Longitude": "77.5946", "HUMIDITY": literal(humidity),
              "AIR_PRESSURE": literal(pressure)}
    for p, (hi, lo) in pairs.items():
        fields[f"{p}_MAX"], fields[f"{p}_MIN"] = literal(hi), literal(lo)
    return ("{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}").encode()


def test_golden_rows(spark):
    rows = [(0, off, bytearray(payload(*rest))) for off, *rest in ROWS]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {r.offset: r for r in M.stored_cleaned(M.cleaned_candidates(M.deduplicate(M.decode(messages)))).collect()}
    assert set(got) == set(EXPECTED)
    for off, want in EXPECTED.items():
        r = got[off]
        values = (r.pm2, r.pm10, r.no2, r.so2, r.co, r.temperature, r.humidity, r.air_pressure)
        assert values == tuple(Decimal(v) for v in want[:8]), off
        assert r.air_index == want[8], off
