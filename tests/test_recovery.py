"""Recovering readings whose update time is written differently, against a plain version."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from smogline.plans import messages as M
from smogline.plans import recovery as R
from smogline.sources.snapshots import Part, Snapshots
from tests import model
from tests.conftest import data_dir


def plain_time(text):
    text = text.strip()
    if m := re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?", text):
        day, month, year, *clock = (int(x or 0) for x in m.groups())
    elif m := re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)", text):
        year, month, day, *clock = map(int, m.groups())
    else:
        return None
    try:
        return dt.datetime(year, month, day, *clock).replace(second=0)
    except ValueError:
        return None


def test_other_spellings_of_times(spark):
    texts = ["1-2-2026 3:04", " 01-02-2026 03:04:59\t", "2026-02-01T03:04:05", "31-02-2026 10:00", "1-2-2026 24:00", "1-2-2026 1:60",
             "1-2-2026 1:00:60", "2026-2-1T03:04:05", "1-2-26 3:04", "1/2/2026 3:04", "", "NaN", "1-2-2026  3:04", "2026-02-01T03:04:05Z"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", R.parse_other_time(F.col("t")).alias("at")).collect()
    assert {r.t: r["at"] for r in found} == {t: plain_time(t) for t in texts}


@pytest.fixture(scope="module")
def recovered(spark):
    return R.recover_rejected_readings(spark, data_dir("sf0.01")).collect()


def plain_recovery(messages):
    """(partition, offset) to time, name, two measures and index of each recovered record, one record at a time."""
    records = []
    for partition, offset, value in messages:
        fields, _, text = model.decode(value)
        records.append(fields | {"partition": partition, "offset": offset, "batch": (partition, offset // 100), "text": text})
    survivors = model.dedup(records, lambda r: r["batch"], lambda r: r["offset"])
    late = []
    for r in records:
        if r["text"] is not None and r["LASTUPDATEDATETIME"] is None and (at := plain_time(r["text"])):
            # cleaned within a copy of its batch, then again with its gaps filled by the batch's means alone
            values = {f: None if v is not None and f in model.NUMERIC and v != v else v for f, v in r.items()}
            late.append(values | {"LASTUPDATEDATETIME": at})
    means = {}
    for r in model.clean([dict(x, batch=x["batch"]) for x in survivors] + [
            {f: None for f in model.FIELDS} | {"batch": b, "probe": True} for b in {x["batch"] for x in survivors}], lambda r: r["batch"]):
        if r.get("probe"):
            means[r["batch"]] = {m: r[m] for m in model.MEASURES}
    stored = {(r["LASTUPDATEDATETIME"], r["NAME"]) for r in model.clean([dict(x) for x in survivors], lambda r: r["batch"]) if not r["reason"]}
    found = {}
    for r in sorted(late, key=lambda r: (r["partition"], r["offset"])):
        [r] = model.clean([r], lambda r: 0)  # without other rows, gaps become 0
        for m in model.MEASURES:
            r[m] = means[r["batch"]][m] if r[f"was_null_{m}"] else r[m]
        index = sum(r[m] * w for m, w in (("pm2", 0.05), ("pm10", 0.025), ("no2", 0.015), ("so2", 0.05), ("co", 0.05))) * 10
        r["air_index"] = int(model.half_up(index, 0)) if abs(index) < 2 ** 31 - 1 else None
        key = (r["LASTUPDATEDATETIME"], r["NAME"])
        if model.cleaned_reason(r) is None and key not in stored:
            stored.add(key)
            found[r["partition"], r["offset"]] = (*key, model.half_up(r["pm2"], 2), model.half_up(r["humidity"], 2), r["air_index"])
    return found


def test_recovered_rows_equal_plain_version(spark, recovered):
    messages = spark.read.parquet(data_dir("sf0.01") + "/reading_messages.parquet").select("partition", "offset", "value").collect()
    got = {(r.partition, r.offset): (r.last_updated_datetime, r.station_name, float(r.pm2), float(r.humidity), r.air_index) for r in recovered}
    assert got == plain_recovery(messages) and len(got) > 10


def test_second_run_adds_nothing_and_explains_every_record(spark, tmp_path, recovered):
    messages = spark.read.parquet(data_dir("sf0.01") + "/reading_messages.parquet")
    decoded = M.decode(messages, filtered=True, time_text=True).persist()
    tables = Snapshots(spark, str(tmp_path))
    M.stored_cleaned(M.cleaned_candidates(M.deduplicate(decoded.drop("time_text")))).write.parquet(f"{tmp_path}/cleaned/load=stream")
    assert tables.publish(0, [Part("cleaned", "cleaned/load=stream")]) and not tables.publish(0, [])
    before = tables.read("cleaned").count()
    for _ in range(2):
        R.recover(decoded, tables)
        assert tables.read("cleaned").count() == before + len(recovered)
    refused = tables.read("quarantine")
    assert refused.count() == decoded.filter("time_text is not null and LASTUPDATEDATETIME is null").count()
    assert refused.filter("outcome = 'already_stored'").count() >= len(recovered)
