"""Property tests on generated messages: the Spark jobs agree with the row-by-row model."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from smogline.plans import messages as M
from tests import model

# Made-up stations and times, including spelling variants and unparseable times.
STATIONS = ["Depot", "depot", "Depot ", None, "Ring Road"]
TIMES = ["13-05-2019 09:00", "13-05-2019 09:15", "31-02-2019 10:00", "1-5-2019 9:07", None]
VALUES = [None, "nan", "inf", 0, -3.5, 1.005, 2.5, 10, 99.995, 1e6, 12.34]
JUNK = [b"", b"{}", b'[{"NAME": "Depot"}]', b'{"NAME": "Depot", "PM2_MAX": 1', b'{"PM2_MAX": "12.5"}',
        b'{"NAME": true, "LASTUPDATEDATETIME": "13-05-2019 09:00"}',
        b'{"NAME": "Depot", "LASTUPDATEDATETIME": ["13-05-2019 09:00"], "HUMIDITY": "NaN"}',
        b'{"NAME": "true", "LASTUPDATEDATETIME": {"t": 1}, "PM2_MAX": NaN}']


def literal(v):
    return {"nan": "NaN", "inf": "Infinity"}.get(v) if isinstance(v, str) else json.dumps(v)


@st.composite
def message(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(JUNK))
    fields = {"NAME": json.dumps(draw(st.sampled_from(STATIONS))),
              "LASTUPDATEDATETIME": json.dumps(draw(st.sampled_from(TIMES))),
              "Lattitude": literal(draw(st.sampled_from([12.97, None, 1e4]))), "Longitude": "77.59"}
    for f in model.NUMERIC:
        if f not in fields and f != "Longitude":
            fields[f] = literal(draw(st.sampled_from(VALUES)))
    return ("{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}").encode()


@st.composite
def messages(draw):
    offsets = draw(st.lists(st.integers(0, 230), min_size=1, max_size=40, unique=True))
    return [(draw(st.integers(0, 1)), o, draw(message())) for o in offsets]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(messages())
def test_decode_agrees_with_model(spark, rows):
    df = spark.createDataFrame([(p, o, bytearray(v)) for p, o, v in rows],
                               "partition int, offset bigint, value binary")
    got = {(r.partition, r.offset): r for r in M.decode(df).collect()}
    for p, o, v in rows:
        fields, corrupt, _ = model.decode(v)
        r = got[(p, o)]
        assert r.corrupt == corrupt, v
        assert (r.NAME, r.LASTUPDATEDATETIME) == (fields["NAME"], fields["LASTUPDATEDATETIME"]), v


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(messages())
def test_cleaning_agrees_with_model(spark, rows):
    df = spark.createDataFrame([(p, o, bytearray(v)) for p, o, v in rows],
                               "partition int, offset bigint, value binary")
    cands = M.cleaned_candidates(M.deduplicate(M.decode(df)))
    got = {(r.partition, r.offset): (r.reason, r.air_index) for r in cands.collect()}
    survivors = model.messages_model(rows)
    want = {(s["partition"], s["offset"]): (s["reason"], s["air_index"]) for s in survivors}
    assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rebuilt = M.cleaned_candidates(M.deduplicate(M.decode(df)))
        again = {(r.partition, r.offset): (r.reason, r.air_index) for r in rebuilt.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == got


# Made-up landing cells: padded numbers, decimal commas, missing tokens and near-miss times.
CELLS = ["12.5", " 7 ", "-0.25", "+3", "1,5", "NA", "NaN", "nan", "", "1e3", ".5", "5.", "Infinity", "\t8.0"]
TIME_CELLS = ["13-05-2019 09:07", "13-5-2019 09:07", "31-02-2019 10:00", "13-05-2019 09:07:00", "", "NaN"]
NAME_CELLS = ["Depot", " Depot ", "", "DEPOT"]


@st.composite
def landing_lines(draw):
    n = draw(st.integers(1, 12))
    lines = []
    for i in range(n):
        row = {"file_name": draw(st.sampled_from(["a.csv", "b.csv"])), "row_no": i,
               "NAME": draw(st.sampled_from(NAME_CELLS)), "LASTUPDATEDATETIME": draw(st.sampled_from(TIME_CELLS))}
        for f in model.NUMERIC:
            row[f] = draw(st.sampled_from(CELLS))
        lines.append(row)
    return lines
