"""Restating the cleaned table without a station, and estimates for gaps."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.numeric import is_finite
from smogline.operators import gaps
from smogline.plans import loads, modeling, restate
from smogline.plans import messages as M
from tests.conftest import data_dir

STATION = "TARNMOOR CENTRAL DEPOT"
VALUES = [*schema.MEASURES, "air_index"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_rows_equal_cleaning_without_the_stations_messages(spark, scale, tmp_path):
    folder = data_dir(scale)
    names = {(r.partition, r.offset): r.NAME for r in M.decode_messages(spark, folder).select("partition", "offset", "NAME").collect()}
    faulty = [k for k, name in names.items() if name and name.strip().upper() == STATION]
    assert faulty
    gone = spark.createDataFrame(faulty, "partition int, offset bigint")
    spark.read.parquet(f"{folder}/reading_messages.parquet").join(gone, ["partition", "offset"], "left_anti").write.parquet(f"{tmp_path}/reading_messages.parquet")
    before = {(r.partition, r.offset): r for r in M.cleaned_readings(spark, folder).collect()}
    expected = {(r.partition, r.offset): r for r in M.cleaned_readings(spark, str(tmp_path)).collect()}
    rows = restate.restate_without_station(spark, folder).collect()
    assert len(rows) == len(expected) and any(r.changed for r in rows) and not all(r.changed for r in rows)
    touched = {(p, o // 100) for p, o in faulty}
    for r in rows:
        k = (r.partition, r.offset)
        assert all(r[c] == expected[k][c] for c in schema.CLEANED_COLUMNS)
        old = before.get(k)
        assert r.previous_index == (old and old.air_index)
        assert r.changed == (old is None or any(old[c] != r[c] for c in VALUES))
        assert not r.changed or (r.partition, r.offset // 100) in touched


def test_restating_replaces_the_stored_table(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path / "cleaned")
    loads.write_version(M.cleaned_readings(spark, folder), root, 0)
    rows = restate.restate(spark, root, M.decode(spark.read.parquet(f"{folder}/reading_messages.parquet")), STATION, str(tmp_path / "restated"))
    version, table = loads.latest_version(spark, root)
    assert version == 1 and sorted(map(str, table.select(*loads.STORED).collect())) == sorted(map(str, rows.select(*loads.STORED).collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_halve_the_error_of_batch_means(spark, scale):
    folder = data_dir(scale)
    result = modeling.learned_gap_filling(spark, folder)
    rows = result.collect()
    midpoints = {(r.partition, r.offset): r for r in M.pair_midpoints(spark, folder).collect()}
    assert len(rows) == 6 * len(midpoints) == len({(r.partition, r.offset, r.measure) for r in rows})
    assert all(r.midpoint == midpoints[r.partition, r.offset][r.measure] for r in rows)
    assert result.filter(~F.coalesce(is_finite(F.col("estimate")), F.lit(False))).isEmpty()
    for measure in schema.MIDPOINT_SOURCES:
        known = [r for r in rows if r.measure == measure and r.midpoint is not None and abs(r.midpoint) < float("inf")]
        learned, mean = (median(abs(r[c] - r.midpoint) for r in known) for c in ("estimate", "batch_mean"))
        assert learned <= mean / 2, measure


def test_estimate_of_a_known_midpoint_ignores_its_maximum(spark):
    # readings made up for the test, at the edges of what doubles hold
    pairs = [(10.0 + i, 8.0 + i) for i in range(30)] + [(None, 5.0), (6.0, None), (None, None), (float("inf"), None),
                                                        (None, float("-inf")), (None, 1.79e308), (1.0, 0.0)]
    fields = [f"{s}_{side}" for s in schema.MIDPOINT_SOURCES.values() for side in ("MAX", "MIN")]

    def run(changed=None):
        rows = [(0, i, 0, 50.0, 900.0, *((1e6 if i == changed else a, b) * 6)) for i, (a, b) in enumerate(pairs)]
        columns = "partition int, offset bigint, batch_id bigint, HUMIDITY double, AIR_PRESSURE double, "
        deduped = spark.createDataFrame(rows, columns + ", ".join(f"{f} double" for f in fields))
        return {r.offset: r for r in gaps.estimates(deduped, M.SCOPE).filter("measure = 'co'").collect()}

    first = run()
    assert all(run(i)[i].estimate == first[i].estimate for i in (0, 17))
    assert first[30].estimate > 5 and first[31].estimate < 6 and first[35].estimate == 1.79e308
    assert all(first[i].estimate == first[i].batch_mean for i in (32, 33, 34)) and first[36].estimate == 0
