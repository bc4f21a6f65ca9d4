"""The reading format, the stored tables' column types and the index weights.

These values are part of the data format and must not change: the field spellings
(including ``TEMPRATURE`` and ``Lattitude``) are what senders put on the wire, and the
decimal types are those of the stored raw and cleaned tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 fields of one reading message, in message order.
READING_FIELDS: tuple[str, ...] = (
    "NAME", "HUMIDITY", "LIGHT",
    "NO_MAX", "NO_MIN", "NO2_MAX", "NO2_MIN", "OZONE_MAX", "OZONE_MIN",
    "PM10_MAX", "PM10_MIN", "PM2_MAX", "PM2_MIN", "SO2_MAX", "SO2_MIN",
    "CO_MAX", "CO_MIN", "CO2_MAX", "CO2_MIN", "TEMPRATURE_MAX", "TEMPRATURE_MIN",
    "SOUND", "UV_MAX", "UV_MIN", "AIR_PRESSURE", "LASTUPDATEDATETIME", "Lattitude", "Longitude",
)

NAME = "NAME"
TIME = "LASTUPDATEDATETIME"
LAT = "Lattitude"
LON = "Longitude"

TEXT_FIELDS: tuple[str, ...] = (NAME, TIME)
NUMERIC_FIELDS: tuple[str, ...] = tuple(f for f in READING_FIELDS if f not in TEXT_FIELDS)
# Every numeric field except the coordinates.
MEASURE_FIELDS: tuple[str, ...] = tuple(f for f in NUMERIC_FIELDS if f not in (LAT, LON))

# Min/max pairs reported by a station, in message order.
PAIRS: tuple[str, ...] = ("NO", "NO2", "OZONE", "PM10", "PM2", "SO2", "CO", "CO2", "TEMPRATURE", "UV")
# Pollutant fields checked for negative values (all pairs but temperature).
POLLUTANT_PAIR_FIELDS: tuple[str, ...] = tuple(
    f"{p}_{side}" for p in ("NO", "NO2", "OZONE", "PM10", "PM2", "SO2", "CO", "CO2", "UV")
    for side in ("MAX", "MIN"))

# Column order of the CSV landing files.
FILE_FIELDS: tuple[str, ...] = (
    "NAME", "LASTUPDATEDATETIME", "Lattitude", "Longitude",
    "PM2_MAX", "PM2_MIN", "PM10_MAX", "PM10_MIN", "NO_MAX", "NO_MIN", "NO2_MAX", "NO2_MIN",
    "OZONE_MAX", "OZONE_MIN", "SO2_MAX", "SO2_MIN", "CO_MAX", "CO_MIN", "CO2_MAX", "CO2_MIN",
    "TEMPRATURE_MAX", "TEMPRATURE_MIN", "UV_MAX", "UV_MIN", "HUMIDITY", "AIR_PRESSURE", "LIGHT", "SOUND",
)

# The wire time format of LASTUPDATEDATETIME.
TIME_FORMAT = "dd-MM-yyyy HH:mm"

# Raw table: column order and decimal (precision, scale); None marks a non-decimal column.
RAW_TABLE: tuple[tuple[str, tuple[int, int] | None], ...] = (
    ("NAME", None),
    ("HUMIDITY", (5, 2)), ("LIGHT", (10, 2)),
    ("NO_MAX", (8, 2)), ("NO_MIN", (8, 2)), ("NO2_MAX", (8, 2)), ("NO2_MIN", (8, 2)),
    ("OZONE_MAX", (8, 2)), ("OZONE_MIN", (8, 2)), ("PM10_MAX", (8, 2)), ("PM10_MIN", (8, 2)),
    ("PM2_MAX", (8, 2)), ("PM2_MIN", (8, 2)), ("SO2_MAX", (8, 2)), ("SO2_MIN", (8, 2)),
    ("CO_MAX", (8, 2)), ("CO_MIN", (8, 2)), ("CO2_MAX", (10, 2)), ("CO2_MIN", (10, 2)),
    ("SOUND", (8, 2)), ("TEMPRATURE_MAX", (5, 2)), ("TEMPRATURE_MIN", (5, 2)),
    ("UV_MAX", (8, 2)), ("UV_MIN", (8, 2)), ("AIR_PRESSURE", (8, 2)),
    ("LASTUPDATEDATETIME", None), ("Lattitude", (10, 7)), ("Longitude", (10, 7)),
)
RAW_DECIMALS: dict[str, tuple[int, int]] = {c: t for c, t in RAW_TABLE if t is not None}

# Longest station name either table stores, in characters.
MAX_NAME_LENGTH = 100

# Cleaned measures and the source fields they come from. Pairs become rounded midpoints.
MIDPOINT_SOURCES: dict[str, str] = {
    "pm2": "PM2", "pm10": "PM10", "no2": "NO2", "so2": "SO2", "co": "CO", "temperature": "TEMPRATURE",
}
SINGLE_SOURCES: dict[str, str] = {"humidity": "HUMIDITY", "air_pressure": "AIR_PRESSURE"}
MEASURES: tuple[str, ...] = ("pm2", "pm10", "no2", "so2", "co", "temperature", "humidity", "air_pressure")

# Cleaned table: column order and decimal (precision, scale) of each stored measure.
CLEANED_DECIMALS: dict[str, tuple[int, int]] = {
    "latitude": (10, 7), "longitude": (10, 7),
    "pm2": (6, 2), "pm10": (6, 2), "no2": (6, 2), "so2": (6, 2), "co": (8, 2),
    "temperature": (5, 2), "humidity": (5, 2), "air_pressure": (7, 2),
}
CLEANED_COLUMNS: tuple[str, ...] = (
    "last_updated_datetime", "station_name", "latitude", "longitude",
    "pm2", "pm10", "no2", "so2", "co", "temperature", "humidity", "air_pressure", "air_index",
)

# Air index: weighted sum of five pollutant measures, in this order, times a factor of 10.
INDEX_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("pm2", 0.05), ("pm10", 0.025), ("no2", 0.015), ("so2", 0.05), ("co", 0.05),
)
INDEX_FACTOR = 10.0

# Records per producer chunk; a batch is one partition's records with equal offset // 100.
CHUNK_SIZE = 100

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def reading_struct() -> T.StructType:
    """The message schema: two text fields and 26 doubles, all nullable."""
    return T.StructType([
        T.StructField(f, T.StringType() if f in TEXT_FIELDS else T.DoubleType(), True)
        for f in READING_FIELDS
    ])
