"""Midpoints, batch means, gap filling and the index.

Per batch, each of the eight cleaned measures is filled, where missing, with the mean of
the batch's present, non-zero, finite values (0 if there are none). The means are
window aggregates over the batch, so they ride on the shuffle that dedup already made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.index import air_index
from smogline.functions.numeric import nonzero_mean, round_half_up


def midpoint(max_col: str, min_col: str, scale: int = 2):
    """(max + min) / 2 rounded half away from zero; null when either side is null."""
    return round_half_up((F.col(max_col) + F.col(min_col)) / F.lit(2.0), scale)


def with_measures(df: DataFrame) -> DataFrame:
    """Add the eight cleaned measures: six rounded midpoints, humidity and pressure.

    Column names match case-insensitively, so ``HUMIDITY`` and ``AIR_PRESSURE`` give way
    to the measures ``humidity`` and ``air_pressure``.
    """
    cols = [midpoint(f"{src}_MAX", f"{src}_MIN").alias(m) for m, src in schema.MIDPOINT_SOURCES.items()]
    cols += [F.col(src).alias(m) for m, src in schema.SINGLE_SOURCES.items()]
    taken = {m.lower() for m in schema.MEASURES} | {s.lower() for s in schema.SINGLE_SOURCES.values()}
    return df.select(*[c for c in df.columns if c.lower() not in taken], *cols)


def mean_col(measure: str) -> str:
    return f"mean_{measure}"


def with_batch_means(df: DataFrame, scope: Sequence[str],
                     measures: Sequence[str] = schema.MEASURES) -> DataFrame:
    """Add ``mean_<measure>`` columns: the batch's mean of present, non-zero, finite values."""
    batch = Window.partitionBy(*scope)
    return df.withColumns({mean_col(m): nonzero_mean(F.col(m), batch) for m in measures})


def batch_means(df: DataFrame, scope: Sequence[str],
                measures: Sequence[str] = schema.MEASURES) -> DataFrame:
    """One row per batch with its reading count and the mean of each measure."""
    return df.groupBy(*scope).agg(F.count(F.lit(1)).alias("readings"),
                                  *[nonzero_mean(F.col(m)).alias(m) for m in measures])


def impute(df: DataFrame, measures: Sequence[str] = schema.MEASURES) -> DataFrame:
    """Fill null measures with their batch mean, unrounded; count how many were filled."""
    imputed = None
    for m in measures:
        flag = F.col(m).isNull().cast("int")
        imputed = flag if imputed is None else imputed + flag
    filled = {m: F.coalesce(F.col(m), F.col(mean_col(m))) for m in measures}
    return df.withColumn("imputed", imputed).withColumns(filled)


def with_air_index(df: DataFrame) -> DataFrame:
    """Add ``air_index`` from the gap-filled, unrounded measures."""
    return df.withColumn("air_index", air_index())


def clean_batches(deduped: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Midpoints, batch means, gap filling and index over deduplicated readings."""
    measured = with_measures(deduped)
    means = with_batch_means(measured, scope)
    return with_air_index(impute(means)).drop(*[mean_col(m) for m in schema.MEASURES])


def valid_zero_missing(c) -> tuple:
    """Counts for one measure: non-null non-zero values, zeros, and nulls."""
    return (F.count(F.when(c.isNotNull() & (c != 0), 1)),
            F.count(F.when(c == 0, 1)),
            F.count(F.when(c.isNull(), 1)))

