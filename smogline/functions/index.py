"""The weighted air index."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.numeric import is_finite


def index_value(measures: dict[str, Column] | None = None) -> Column:
    """The unrounded index: (pm2*0.05 + pm10*0.025 + no2*0.015 + so2*0.05 + co*0.05) * 10.

    Terms are added in this order in double arithmetic. Temperature, humidity and
    pressure do not count, and there is no cap, floor or category.
    """
    measures = measures or {}
    total = None
    for name, weight in schema.INDEX_WEIGHTS:
        term = measures.get(name, F.col(name)) * F.lit(weight)
        total = term if total is None else total + term
    return total * F.lit(schema.INDEX_FACTOR)


def air_index(measures: dict[str, Column] | None = None) -> Column:
    """The index rounded half away from zero to an int; null if not finite or out of int range."""
    rounded = F.round(index_value(measures), 0)
    in_range = is_finite(rounded) & rounded.between(schema.INT_MIN, schema.INT_MAX)
    return F.when(in_range, rounded.cast("int"))


def decimal_air_index(measures: dict[str, Column] | None = None) -> Column:
    """The index recomputed exactly in decimal from stored decimal measures."""
    measures = measures or {}
    total = None
    for name, weight in schema.INDEX_WEIGHTS:
        term = measures.get(name, F.col(name)) * F.lit(Decimal(str(weight)))
        total = term if total is None else total + term
    rounded = F.round(total * F.lit(Decimal(int(schema.INDEX_FACTOR))), 0)
    return F.when(rounded.between(schema.INT_MIN, schema.INT_MAX), rounded.cast("int"))
