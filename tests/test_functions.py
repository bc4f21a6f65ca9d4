"""Column functions at their boundaries."""

import datetime as dt
import math

from pyspark.sql import functions as F

from smogline import schema
from smogline.functions import codec, index, numeric


def one(spark, expr, value, kind):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


def test_decimal_fit_rounds_half_up_before_checking(spark):
    def fits(v):
        return one(spark, lambda c: numeric.fits_decimal(c, 5, 2), v, "double")

    assert fits(999.994) is True
    assert fits(999.995) is False
    assert fits(-999.995) is False
    assert fits(float("inf")) is False
    assert fits(float("nan")) is False


def test_decimal_fit_agrees_with_the_cast_at_every_limit(spark):
    types = sorted({t for t in [*schema.RAW_DECIMALS.values(), *schema.CLEANED_DECIMALS.values()]})
    for precision, scale in types:
        limit = float(10 ** (precision - scale)) - 0.5 * 10.0 ** -scale
        near = [limit]
        for towards in (0.0, math.inf):
            v = limit
            for _ in range(4):
                near.append(v := math.nextafter(v, towards))
        df = spark.createDataFrame([(s * v,) for v in [*near, 0.0, 10.0 ** (precision - scale)] for s in (1, -1)], "v double")
        cast = F.col("v").try_cast(f"decimal({precision},{scale})").isNotNull()
        rows = df.select("v", numeric.fits_decimal(F.col("v"), precision, scale).alias("fits"), cast.alias("cast")).collect()
        assert {r.fits for r in rows} == {True, False}
        assert [r.v for r in rows if r.fits != r["cast"]] == []
    assert one(spark, lambda c: numeric.fits_decimal(c, 5, 2), None, "double") is False


def test_round_half_up_on_shortest_form(spark):
    def r(v, s):
        return one(spark, lambda c: numeric.round_half_up(c, s), v, "double")

    assert r(1.005, 2) == 1.01
    assert r(-2.5, 0) == -3.0
    assert r(2.675, 2) == 2.68
    assert math.isinf(r(float("inf"), 2))


def test_parse_time_accepts_only_real_padded_minutes(spark):
    def p(v):
        return one(spark, codec.parse_time, v, "string")

    assert p("13-05-2019 09:07") == dt.datetime(2019, 5, 13, 9, 7)
    for bad in ("1-5-2019 9:07", "13-05-2019 9:07", "13-05-2019 09:07:33", "31-02-2019 00:00",
                "2019-05-13T09:07:00", "NaN", "13-05-2019 24:00", ""):
        assert p(bad) is None, bad


def test_number_cells(spark):
    def n(v):
        return one(spark, codec.parse_number_cell, v, "string")

    assert n(" 12.50 ") == 12.5 and n("-3") == -3.0 and n("+4.25") == 4.25
    for bad in ("", "NA", "NaN", "nan", "1,5", "1e3", "Infinity", ".5", None):
        assert n(bad) is None, bad


def test_air_index_nulls_when_not_finite_or_too_large(spark):
    df = spark.createDataFrame(
        [(20.0, 40.0, 40.0, 0.0, 80.0), (float("inf"), 0.0, 0.0, 0.0, 0.0), (1e10, 0.0, 0.0, 0.0, 0.0)],
        "pm2 double, pm10 double, no2 double, so2 double, co double")
    got = [r.a for r in df.select(index.air_index().alias("a")).collect()]
    assert got == [66, None, None]


def test_nonzero_mean_skips_zero_null_and_infinite(spark):
    df = spark.createDataFrame([(0.0,), (None,), (float("inf"),), (1.0,), (2.005,), (-3.0,)], "v double")
    got = df.agg(numeric.nonzero_mean(F.col("v")).alias("m")).first().m
    assert abs(got - (1.0 + 2.005 - 3.0) / 3) < 1e-12
    empty = spark.createDataFrame([(0.0,), (None,)], "v double")
    assert empty.agg(numeric.nonzero_mean(F.col("v")).alias("m")).first().m == 0.0


def test_means_of_very_small_and_huge_values(spark):
    for values, mean in [([1e-11, 3e-11], 2e-11), ([1e308, 1e308], 1e308), ([1e25, 1.5, -1e25], 0.5), ([0.1234567890123], 0.1234567890123)]:
        for order in (values, values[::-1]):
            df = spark.createDataFrame([(v,) for v in order], "v double").coalesce(1)
            got = df.agg(numeric.nonzero_mean(F.col("v")).alias("m")).first().m
            assert abs(got - mean) <= 1e-15 * max(map(abs, values))
