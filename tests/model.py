"""A slow, row-by-row Python model of the reading rules, used to check the Spark jobs.

It follows the written rules directly (json module, Decimal rounding) and shares no code
with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ["NAME", "HUMIDITY", "LIGHT", "NO_MAX", "NO_MIN", "NO2_MAX", "NO2_MIN", "OZONE_MAX",
          "OZONE_MIN", "PM10_MAX", "PM10_MIN", "PM2_MAX", "PM2_MIN", "SO2_MAX", "SO2_MIN",
          "CO_MAX", "CO_MIN", "CO2_MAX", "CO2_MIN", "TEMPRATURE_MAX", "TEMPRATURE_MIN", "SOUND",
          "UV_MAX", "UV_MIN", "AIR_PRESSURE", "LASTUPDATEDATETIME", "Lattitude", "Longitude"]
TEXT = {"NAME", "LASTUPDATEDATETIME"}
NUMERIC = [f for f in FIELDS if f not in TEXT]
RAW_TYPES = {"HUMIDITY": (5, 2), "LIGHT": (10, 2), "CO2_MAX": (10, 2), "CO2_MIN": (10, 2),
             "TEMPRATURE_MAX": (5, 2), "TEMPRATURE_MIN": (5, 2), "Lattitude": (10, 7),
             "Longitude": (10, 7)}
RAW_ORDER = ["HUMIDITY", "LIGHT", "NO_MAX", "NO_MIN", "NO2_MAX", "NO2_MIN", "OZONE_MAX", "OZONE_MIN",
             "PM10_MAX", "PM10_MIN", "PM2_MAX", "PM2_MIN", "SO2_MAX", "SO2_MIN", "CO_MAX", "CO_MIN",
             "CO2_MAX", "CO2_MIN", "SOUND", "TEMPRATURE_MAX", "TEMPRATURE_MIN", "UV_MAX", "UV_MIN",
             "AIR_PRESSURE", "Lattitude", "Longitude"]
CLEANED_TYPES = {"pm2": (6, 2), "pm10": (6, 2), "no2": (6, 2), "so2": (6, 2), "co": (8, 2),
                 "temperature": (5, 2), "humidity": (5, 2), "air_pressure": (7, 2)}
PAIRS = {"pm2": "PM2", "pm10": "PM10", "no2": "NO2", "so2": "SO2", "co": "CO", "temperature": "TEMPRATURE"}
MEASURES = list(CLEANED_TYPES)


def raw_type(field):
    return RAW_TYPES.get(field, (8, 2))


def parse_time(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y %H:%M")
    except ValueError:
        return None


def decode(value: bytes | None):
    """(fields dict, corrupt flag, time text) following the message format's rules."""
    empty = {f: None for f in FIELDS}
    if value is None or len(value) == 0:
        return empty, True, None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return empty, True, None
    if not isinstance(obj, dict):
        return empty, True, None
    out, corrupt, time_text = {}, False, None
    for f in FIELDS:
        v = obj.get(f)
        if f in TEXT:
            if isinstance(v, str):
                out[f] = v
            elif isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
                out[f] = None
            elif v is None:
                out[f] = None
            elif isinstance(v, (bool, dict, list)):
                out[f] = None
                corrupt = True
            else:
                out[f] = json.dumps(v)
        else:
            if isinstance(v, bool) or isinstance(v, (str, dict, list)):
                out[f] = None
                corrupt = True
            elif v is None:
                out[f] = None
            else:
                out[f] = float(v)
    time_text = out["LASTUPDATEDATETIME"]
    out["LASTUPDATEDATETIME"] = parse_time(time_text)
    return out, corrupt, time_text


def half_up(x: float, scale: int) -> float:
    if math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def fits(x, precision, scale):
    if x is None:
        return True
    if math.isnan(x) or math.isinf(x):
        return False
    try:
        d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return abs(d) < Decimal(10) ** (precision - scale)


def dedup(records, scope, order):
    """records: dicts with decoded fields; returns survivors with 'dropped', NaN -> None."""
    groups = {}
    for r in records:
        key = (scope(r), r["LASTUPDATEDATETIME"], r["NAME"])
        groups.setdefault(key, []).append(r)
    out = []
    for rows in groups.values():
        rows.sort(key=order)
        s = dict(rows[0])
        s["dropped"] = len(rows) - 1
        for f in NUMERIC:
            if s[f] is not None and math.isnan(s[f]):
                s[f] = None
        out.append(s)
    return out


def clean(survivors, scope):
    """Adds measures, imputed means, air_index and the cleaned reason to each survivor."""
    for r in survivors:
        for m, p in PAIRS.items():
            hi, lo = r[f"{p}_MAX"], r[f"{p}_MIN"]
            r[m] = None if hi is None or lo is None else half_up((hi + lo) / 2, 2)
        r["humidity"], r["air_pressure"] = r["HUMIDITY"], r["AIR_PRESSURE"]
    batches = {}
    for r in survivors:
        batches.setdefault(scope(r), []).append(r)
    for rows in batches.values():
        for m in MEASURES:
            vals = [r[m] for r in rows if r[m] is not None and r[m] != 0 and math.isfinite(r[m])]
            mean = float(sum(Decimal(repr(v)) for v in vals)) / len(vals) if vals else 0.0
            for r in rows:
                r[f"was_null_{m}"] = r[m] is None
                if r[m] is None:
                    r[m] = mean
    for r in survivors:
        x = (r["pm2"] * 0.05 + r["pm10"] * 0.025 + r["no2"] * 0.015 + r["so2"] * 0.05 + r["co"] * 0.05) * 10
        idx = half_up(x, 0)
        r["air_index"] = int(idx) if math.isfinite(idx) and -2**31 <= idx <= 2**31 - 1 else None
        r["reason"] = cleaned_reason(r)
    return survivors


def cleaned_reason(r):
    if r["LASTUPDATEDATETIME"] is None:
        return "null_time"
    if r["NAME"] is None:
        return "null_station"
    if len(r["NAME"]) > 100:
        return "long_station"
    if r["Lattitude"] is None or r["Longitude"] is None:
        return "null_coordinates"
    if not fits(r["Lattitude"], 10, 7) or not fits(r["Longitude"], 10, 7):
        return "coordinate_overflow"
    if any(not fits(r[m], *CLEANED_TYPES[m]) for m in MEASURES):
        return "measure_overflow"
    if r["air_index"] is None:
        return "index_overflow"
    return None


def raw_reason(r):
    if r["NAME"] is None:
        return "null_station", None
    if len(r["NAME"]) > 100:
        return "long_station", None
    for f in RAW_ORDER:
        if r[f] is not None and not fits(r[f], *raw_type(f)):
            return "overflow", f
    return None, None


def messages_model(rows):
    """rows: (partition, offset, value). Returns survivors with cleaning applied."""
    recs = []
    for p, o, v in rows:
        fields, corrupt, _ = decode(v)
        fields.update(partition=p, offset=o, batch_id=o // 100, corrupt=corrupt)
        recs.append(fields)
    survivors = dedup(recs, lambda r: (r["partition"], r["batch_id"]), lambda r: r["offset"])
    return clean(survivors, lambda r: (r["partition"], r["batch_id"]))


def parse_cell_number(text):
    if text is None:
        return None
    s = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return float(s)
    return None


def files_model(lines, starts=None):
    """lines: dicts of raw cells with file_name and row_no. starts: file -> resume row."""
    starts = starts or {}
    recs = []
    for line in lines:
        start = starts.get(line["file_name"], 0)
        if line["row_no"] < start:
            continue
        r = {"file_name": line["file_name"], "row_no": line["row_no"],
             "batch_id": (line["row_no"] - start) // 100}
        for f in FIELDS:
            cell = line[f]
            if f == "NAME":
                r[f] = cell if cell not in (None, "") else None
            elif f == "LASTUPDATEDATETIME":
                r[f] = parse_time(cell)
            else:
                r[f] = parse_cell_number(cell)
        recs.append(r)
    survivors = dedup(recs, lambda r: (r["file_name"], r["batch_id"]), lambda r: r["row_no"])
    return clean(survivors, lambda r: (r["file_name"], r["batch_id"]))
