"""The lake copy, the station directory and the index backtest."""

from collections import Counter

from pyspark.sql import functions as F

from smogline.operators import modeling, stations
from smogline.plans import lake as L
from smogline.plans import loads
from smogline.plans import messages as M
from smogline.sources.snapshots import Snapshots
from tests.conftest import data_dir


def test_merge_by_day_equals_whole_merge_and_leaves_other_days(spark, tmp_path):
    folder = data_dir("sf0.001")
    history = spark.read.parquet(f"{folder}/cleaned_history.parquet")
    # move some readings into the stored days, so that keys meet
    old = history.limit(40).selectExpr("cast(9 as int) partition", "monotonically_increasing_id() offset", "*").withColumn("pm2", F.lit(1).cast("decimal(6,2)"))
    new = M.cleaned_readings(spark, folder).filter("partition = 0").unionByName(old).persist()
    lake = Snapshots(spark, str(tmp_path))
    L.first_copy(history, lake)
    first = lake.parts()
    report = {r.day: r for r in L.merge_days(new, lake).collect()}
    merged = loads.merge_rows(history, new)
    stored = lambda: sorted(map(tuple, lake.read("cleaned").select(*loads.STORED).collect()))
    whole = sorted(map(tuple, merged.select(*loads.STORED).collect()))
    assert stored() == whole and sum(r.total for r in report.values()) == len(whole)
    wanted = Counter((r.d, r.source, r.replaced) for r in merged.select(F.to_date("last_updated_datetime").alias("d"), "source", "replaced").collect())
    assert all((r.added, r.replaced) == (wanted[d, "new", False], wanted[d, "new", True]) for d, r in report.items())
    touched = {f"day={d}" for d, r in report.items() if r.rewritten}
    assert {p for p in first if p.key not in touched} == {p for p in lake.parts() if p.key not in touched} and len(touched) < len(report)
    L.merge_days(new, lake)
    assert stored() == whole


def test_directory_picks_usual_name_and_place(spark):
    columns = "name string, latitude double, longitude double, at timestamp"
    a = spark.createDataFrame([(" North", 1.0, 2.0, None), ("north", 1.0, 2.0, None), ("north", 3.0, None, None), ("x" * 101, 1.0, 1.0, None), (None, 1.0, 1.0, None)], columns)
    b = spark.createDataFrame([("NORTH", 4.0, 5.0, None), ("South", 1e9, 1.0, None)], columns)
    got = {r.station_name: r for r in stations.directory({"a": a, "b": b}).collect()}
    assert set(got) == {"north", "South"}
    r = got["north"]
    assert (r.spellings, float(r.latitude), float(r.longitude), r.a, r.b) == (3, 1.0, 2.0, 3, 1) and got["South"].latitude is None


def test_backtest_beats_last_value_and_ignores_the_future(spark):
    history = spark.read.parquet(data_dir("sf0.01") + "/cleaned_history.parquet")
    rows = modeling.index_backtest(history).collect()
    error = lambda column: sum(abs(r[column] - r.actual) for r in rows)
    assert rows and error("predicted") <= error("baseline") and all(r.predicted is not None for r in rows)
    day = sorted({r.day for r in rows})[10]
    later = F.to_date("last_updated_datetime") >= F.lit(day)
    changed = history.withColumn("air_index", F.when(later, F.col("air_index") * 3 + 50).otherwise(F.col("air_index")))
    again = {(r.station, r.day): r.predicted for r in modeling.index_backtest(changed).collect()}
    assert all(again[r.station, r.day] == r.predicted for r in rows if r.day <= day)
