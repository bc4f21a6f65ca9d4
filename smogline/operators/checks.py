"""Checks the stored tables enforce, and conversion to their column types.

Instead of failing a whole write on one bad row, each row gets the first check it fails
as ``reason`` (null when it passes). Accepted rows are converted to the stored decimal
types; rejected rows go to a quarantine output with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.numeric import fits_decimal, overflows_decimal, to_decimal

CLEANED_REASONS = ("null_time", "null_station", "long_station", "null_coordinates",
                   "coordinate_overflow", "measure_overflow", "index_overflow")
RAW_REASONS = ("null_station", "long_station", "overflow")


def name_too_long(name: Column) -> Column:
    """More than the stored limit of characters (Unicode code points)."""
    return F.char_length(name) > schema.MAX_NAME_LENGTH


def cleaned_reason(df: DataFrame) -> Column:
    """First failing cleaned-table check of a cleaned candidate row, or null.

    Expects ``last_updated_datetime``, ``station_name``, ``latitude``, ``longitude``, the
    eight measures as doubles and ``air_index``.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    measure_bad = None
    for m in schema.MEASURES:
        p, s = schema.CLEANED_DECIMALS[m]
        bad = ~F.coalesce(fits_decimal(F.col(m), p, s), F.lit(False))
        measure_bad = bad if measure_bad is None else measure_bad | bad
    return (F.when(F.col("last_updated_datetime").isNull(), "null_time")
            .when(F.col("station_name").isNull(), "null_station")
            .when(name_too_long(F.col("station_name")), "long_station")
            .when(lat.isNull() | lon.isNull(), "null_coordinates")
            .when(~fits_decimal(lat, 10, 7) | ~fits_decimal(lon, 10, 7), "coordinate_overflow")
            .when(measure_bad, "measure_overflow")
            .when(F.col("air_index").isNull(), "index_overflow"))


def cleaned_candidates(cleaned: DataFrame, id_cols: list[str]) -> DataFrame:
    """Rename to the cleaned table's columns and attach the first failing check."""
    cands = cleaned.select(
        *id_cols,
        F.col(schema.TIME).alias("last_updated_datetime"),
        F.col(schema.NAME).alias("station_name"),
        F.col(schema.LAT).alias("latitude"),
        F.col(schema.LON).alias("longitude"),
        *schema.MEASURES, "air_index", "imputed")
    return cands.withColumn("reason", cleaned_reason(cands))


def to_cleaned_types(cands: DataFrame, id_cols: list[str]) -> DataFrame:
    """Accepted cleaned rows typed as stored: coordinates to 7 and measures to 2 decimals."""
    typed = [to_decimal(F.col(c), *schema.CLEANED_DECIMALS[c]).alias(c)
             for c in schema.CLEANED_COLUMNS[2:-1]]
    return cands.select(*id_cols, "last_updated_datetime", "station_name", *typed, "air_index")


def raw_overflow_field(df: DataFrame | None = None) -> Column:
    """The first field, in raw-table column order, that is infinite or does not fit its type."""
    checks = [F.when(overflows_decimal(F.col(c), *t), F.lit(c)) for c, t in schema.RAW_TABLE if t]
    return F.coalesce(*checks)


def raw_reason(overflow_field: Column | None = None) -> Column:
    """First failing raw-table check of a deduplicated reading, or null."""
    name = F.col(schema.NAME)
    overflow = raw_overflow_field() if overflow_field is None else overflow_field
    return (F.when(name.isNull(), "null_station")
            .when(name_too_long(name), "long_station")
            .when(overflow.isNotNull(), "overflow"))


def with_raw_checks(deduped: DataFrame) -> DataFrame:
    """Attach ``reason`` and the offending ``field`` (for overflows) to each reading.

    The overflow field is computed once as its own column and both outputs refer to it,
    which keeps the optimised plan's expressions small.
    """
    flagged = deduped.withColumn("_overflow", raw_overflow_field())
    with_reason = flagged.withColumn("reason", raw_reason(F.col("_overflow")))
    return (with_reason.withColumn("field", F.when(F.col("reason") == "overflow", F.col("_overflow")))
            .drop("_overflow"))


def to_raw_types(df: DataFrame) -> list[Column]:
    """The 28 source fields in raw-table order, decimals typed as stored."""
    out = []
    for c, t in schema.RAW_TABLE:
        out.append(to_decimal(F.col(c), *t).alias(c) if t else F.col(c))
    return out


def enforce(df: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """Rows with a ``reason`` are kept for quarantine, or stop the job with ``on_invalid="fail"``.

    Failing raises an error on the executors at the first refused row, naming its
    reason, like a database refusing an insert.
    """
    if on_invalid == "quarantine":
        return df
    if on_invalid != "fail":
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    stop = F.raise_error(F.concat(F.lit("row refused by storage checks: "), F.col("reason")))
    return df.withColumn("reason", F.when(F.col("reason").isNull(), F.col("reason")).otherwise(stop))
