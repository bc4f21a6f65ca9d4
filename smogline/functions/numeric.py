"""Rounding, finiteness and decimal-fit checks on double columns.

Spark's ``round`` on a double and its cast from double to decimal both round half away
from zero on the value's shortest decimal form (1.005 gives 1.01, -2.5 gives -3), which
is the rule the stored tables follow.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def is_infinite(c: Column) -> Column:
    return F.abs(c) == F.lit(INF)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; infinities and every other value stay."""
    return F.when(~F.isnan(c), c)


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals, in double."""
    return F.round(c, scale)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """The value as decimal(precision, scale), or null when it does not fit or is not finite."""
    return F.when(is_finite(c), c.try_cast(T.DecimalType(precision, scale)))


def fits_decimal(c: Column, precision: int, scale: int) -> Column:
    """True when a non-null value is finite and fits decimal(precision, scale) after rounding.

    The smallest value that rounds up to one digit too many has ``precision + 1`` digits. Up to 15 digits, doubles
    compare as their decimal forms do, so no value has to be converted; NaN is larger than any number.
    """
    if precision >= 15:
        return is_finite(c) & c.try_cast(T.DecimalType(precision, scale)).isNotNull()
    too_large = Decimal(10) ** (precision - scale) - Decimal(5).scaleb(-scale - 1)
    return c.isNotNull() & (F.abs(c) < F.lit(float(too_large)))


def overflows_decimal(c: Column, precision: int, scale: int) -> Column:
    """True when a non-null value cannot be stored as decimal(precision, scale)."""
    return c.isNotNull() & ~fits_decimal(c, precision, scale)


def is_valid_measure(c: Column) -> Column:
    """A value that feeds a batch mean: present, non-zero and finite. Negatives count."""
    return is_finite(c) & (c != 0)


def exact_mean(values: Column, window=None) -> Column:
    """Aggregate: mean of the given finite values (nulls skipped), whatever order they arrive in.

    Values of up to 9 decimals are summed exactly, as decimals. Finer or huge ones, which
    readings hardly have, are collected and added in order of size, so groups must be small, such as
    batches. With ``window`` every aggregate is taken over that window instead of a group.
    """
    def agg(c: Column) -> Column:
        return c if window is None else c.over(window)

    n = agg(F.count(values))
    dec = F.when(F.abs(values) < 1e20, values.try_cast(T.DecimalType(38, 9)))
    plain = F.coalesce(dec.cast("double") == values, F.lit(False))
    rest = agg(F.collect_list(F.when(~plain, values)))
    total = F.coalesce(agg(F.sum(F.when(plain, dec))).cast("double"), F.lit(0.0))
    # each part is divided by itself, because the sum of huge values may have no double
    return F.when(n > 0, F.aggregate(F.array_sort(rest), total / n, lambda mean, value: mean + value / n))


def nonzero_mean(c: Column, window=None) -> Column:
    """Aggregate: the mean of present, non-zero, finite values, or 0 when there are none."""
    return F.coalesce(exact_mean(F.when(is_valid_measure(c), c), window), F.lit(0.0))
