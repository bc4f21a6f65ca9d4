"""Removing repeated readings.

A reading is identified by its parsed update time and its exact station name. The
stream removes repeats only inside one batch (one partition's records with equal
``offset // 100``), keeping the earliest source position; a repeat in another batch is
kept. Batches are small and bounded, so clustering by batch spreads even a station that
sends a third of all records across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.numeric import nan_to_null

DEDUP_KEYS = (schema.TIME, schema.NAME)


def cluster_by_batch(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Hash-partition by batch so that every later per-batch window reuses one shuffle."""
    return df.repartition(*scope)


def dedup_in_batches(df: DataFrame, scope: Sequence[str], order_col: str,
                     keys: Sequence[str] = DEDUP_KEYS, dropped_col: str = "dropped") -> DataFrame:
    """Keep the row with the lowest ``order_col`` per batch and key; null keys compare equal.

    ``dropped_col`` counts the other rows of the survivor's group.
    """
    group = Window.partitionBy(*scope, *keys)
    ordered = group.orderBy(order_col)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.withColumn("_rank", F.row_number().over(ordered))
            .withColumn(dropped_col, F.count(F.lit(1)).over(whole) - 1)
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def nan_fields_to_null(df: DataFrame, fields: Sequence[str] = schema.NUMERIC_FIELDS) -> DataFrame:
    """NaN becomes null in every numeric reading field; Infinity stays."""
    return df.withColumns({f: nan_to_null(F.col(f)) for f in fields})


def dedup_readings(decoded: DataFrame, scope: Sequence[str], order_col: str) -> DataFrame:
    """Per-batch dedup of decoded readings followed by NaN cleanup, clustered by batch."""
    return nan_fields_to_null(dedup_in_batches(cluster_by_batch(decoded, scope), scope, order_col))
