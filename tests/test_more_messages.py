"""Remaining message jobs against brute-force versions built from the row-by-row model."""

import math

import pyarrow.parquet as pq
import pytest
from smogline.plans import messages as M
from tests import model
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    scale = request.param
    table = pq.read_table(f"{data_dir(scale)}/reading_messages.parquet").to_pylist()
    recs = []
    for r in table:
        fields, corrupt, _ = model.decode(r["value"])
        recs.append({**r, **fields, "corrupt": corrupt, "batch_id": r["offset"] // 100})
    survivors = model.clean(model.dedup([dict(r) for r in recs], lambda r: (r["partition"], r["batch_id"]),
                                        lambda r: r["offset"]),
                            lambda r: (r["partition"], r["batch_id"]))
    return scale, recs, survivors


def stored_value(x, scale):
    return round(x, scale)


def test_global_dedup(spark, data):
    scale, recs, _ = data
    groups = {}
    for r in recs:
        if r["NAME"] is None or r["LASTUPDATEDATETIME"] is None:
            continue
        groups.setdefault((r["NAME"], r["LASTUPDATEDATETIME"]), []).append(r)
    want = {}
    for k, rows in groups.items():
        first = min(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        payloads = {r["value"] for r in rows if r["value"] is not None}
        want[k] = (first["partition"], first["offset"], len(rows), len(payloads))
    got = {(r.NAME, r.LASTUPDATEDATETIME): (r.partition, r.offset, r.copies, r.distinct_payloads)
           for r in M.global_dedup_readings(spark, data_dir(scale)).collect()}
    assert got == want


def test_cross_batch_repeats(spark, data):
    scale, _, survivors = data
    groups = {}
    for s in survivors:
        if s["reason"] is None:
            groups.setdefault((s["LASTUPDATEDATETIME"], s["NAME"]), []).append(s)
    want = {}
    for k, rows in groups.items():
        if len(rows) > 1:
            vals = {tuple(stored_value(r[m], 2) for m in model.MEASURES) + (r["air_index"],) for r in rows}
            want[k] = (len(rows), len({(r["partition"], r["batch_id"]) for r in rows}), len(vals) > 1)
    got = {(r.last_updated_datetime, r.station_name): (r.copies, r.batches, r.differing)
           for r in M.cross_batch_repeats(spark, data_dir(scale)).collect()}
    assert got == want


def test_reject_summary(spark, data):
    scale, recs, survivors = data
    ts = {(r["partition"], r["offset"]): r["timestamp"] for r in recs}
    want = {}
    for s in survivors:
        day = ts[(s["partition"], s["offset"])].date()
        for target, reason in (("raw", model.raw_reason(s)[0]), ("cleaned", s["reason"])):
            if reason:
                n, names = want.get((target, reason, day), (0, set()))
                want[(target, reason, day)] = (n + 1, names | ({s["NAME"]} if s["NAME"] is not None else set()))
    want = {k: (n, len(names)) for k, (n, names) in want.items()}
    got = {(r.target, r.reason, r.day): (r.rejects, r.stations)
           for r in M.reject_summary(spark, data_dir(scale)).collect()}
    assert got == want


def test_batch_preview_and_counts(spark, data):
    scale, _, survivors = data
    folder = data_dir(scale)
    batches = {}
    for s in survivors:
        if s["reason"] is None:
            batches.setdefault((s["partition"], s["batch_id"]), []).append(s["offset"])
    want = {(p, b, i + 1): o for (p, b), offs in batches.items() for i, o in enumerate(sorted(offs)[:5])}
    got = {(r.partition, r.batch_id, r.rank): r.offset for r in M.batch_preview(spark, folder).collect()}
    assert got == want
    counts = {}
    for s in survivors:
        for m in model.MEASURES:
            key = (s["partition"], s["batch_id"], m)
            v, z, n = counts.get(key, (0, 0, 0))
            if s[f"was_null_{m}"]:
                n += 1
            elif s[m] == 0:
                z += 1
            else:
                v += 1
            counts[key] = (v, z, n)
    got = {(r.partition, r.batch_id, r.measure): (r.valid, r.zeros, r.missing)
           for r in M.valid_measure_counts(spark, folder).collect()}
    assert got == counts
    rates = {}
    for s in survivors:
        if s["NAME"] is None:
            continue
        for m in model.MEASURES:
            n, i = rates.get((s["NAME"], m), (0, 0))
            rates[(s["NAME"], m)] = (n + 1, i + s[f"was_null_{m}"])
    got = {(r.station_name, r.measure): (r.readings, r.imputed)
           for r in M.imputation_rate_by_station(spark, folder).collect()}
    assert got == rates
