import csv
import json
import os
import random

import pytest

from smogline import schema
from smogline.sources import catalog
from smogline.sources.csv_files import read_landing_files


def test_wide_landing_files_with_line_breaks_in_quotes(spark, tmp_path):
    # A made-up file: 40 unknown columns first, a quoted line break and doubled quotes, a short line.
    fields = [f"EXTRA{i}" for i in range(40)] + list(schema.FILE_FIELDS)
    row = {f: "7" for f in fields} | {"NAME": '"North\nGate ""B"", 2"', "SOUND": ""}
    lines = [fields, [row[f] for f in fields], [], ["x"] * 41]
    (tmp_path / "wide.csv").write_bytes("\r\n".join(",".join(x) for x in lines).encode())
    first, short = read_landing_files(spark, str(tmp_path)).orderBy("row_no").collect()
    assert (first.row_no, first.NAME, first.HUMIDITY, first.LIGHT, first.SOUND) == (0, 'North\nGate "B", 2', "7", "7", "")
    assert short.row_no == 1 and short[fields[40]] == "x" and short[fields[-1]] == ""


@pytest.mark.parametrize("block, count", [(7, 12), (500, 200), (1 << 20, 200)])
def test_large_files_are_read_in_blocks(spark, tmp_path, block, count):
    # Made-up files whose quoted cells hold commas, quotes and line breaks; Python's own reader is the judge.
    rng = random.Random(block)
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        rows = [["".join(rng.choices('xy ,"\n', k=rng.randrange(8))) for _ in range(3)] for _ in range(count)]
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as out:
            csv.writer(out, lineterminator=end).writerows([rng.sample("ABC", 3), *rows])
    expected = {}
    for name in ("a.csv", "b.csv"):
        with open(tmp_path / name, newline="", encoding="utf-8-sig") as source:
            expected |= {(name, i): row for i, row in enumerate(csv.DictReader(source))}
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(block))
    try:
        rows = read_landing_files(spark, str(tmp_path), ("A", "B", "C")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(rows) == 2 * count
    assert {(os.path.basename(r.file_name), r.row_no): {f: r[f] for f in "ABC"} for r in rows} == expected


def test_create_tables_with_stored_types(spark, tmp_path):
    catalog.create_tables(spark, "aq_test", str(tmp_path), reset=True)
    cols = dict(spark.table("aq_test.cleaned_readings").dtypes)
    assert cols["latitude"] == "decimal(10,7)" and cols["co"] == "decimal(8,2)" and cols["air_index"] == "int"
    raw = dict(spark.table("aq_test.raw_readings").dtypes)
    assert raw["HUMIDITY"] == "decimal(5,2)" and raw["CO2_MAX"] == "decimal(10,2)" and raw["id"] == "bigint"


def test_strict_checks_stop_on_refused_rows(spark):
    import pytest
    from smogline.operators import checks

    ok = spark.createDataFrame([(1, None)], "id int, reason string")
    assert checks.enforce(ok, "fail").count() == 1
    bad = spark.createDataFrame([(1, None), (2, "null_time")], "id int, reason string")
    assert checks.enforce(bad).count() == 2
    with pytest.raises(Exception, match="row refused by storage checks: null_time"):
        checks.enforce(bad, "fail").collect()


def test_starting_offsets_fill_new_partitions():
    from smogline.sources import kafka

    got = json.loads(kafka.starting_offsets([("aq-readings", 0, 2312), ("other", 1, 5)], "aq-readings", [0, 1]))
    assert got == {"aq-readings": {"0": 2312, "1": -2}}
    assert kafka.starting_offsets([], "aq-readings") == "earliest"
