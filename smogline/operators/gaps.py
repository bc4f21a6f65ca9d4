"""Estimates for midpoints that a missing side left open, learned from complete pairs.

A batch mean mixes all stations, while one side of a pair already tells the level at its
sensor. So the usual ratio of midpoint to either side is learned per measure, as a median that outliers
cannot move. Complete pairs are estimated too, from their minimum alone, to show how good the estimates are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions.numeric import is_finite
from smogline.operators.clean import mean_col, with_batch_means, with_measures
from smogline.operators.reports import stack_columns
from smogline.sources.sinks import stored

#: Readings are dealt to this many groups; each is estimated with what the others teach.
FOLDS = 10
#: Ratios are counted in steps of 0.001 and larger ones as this one, so few distinct values remain.
LARGEST_RATIO = 100.0
SIDES = ("low", "high")


def ratios(pairs: DataFrame) -> DataFrame:
    """Per ``measure`` and ``fold``, the median ratio of midpoint to each side in all other folds.

    Ratios are counted before they are shuffled. The result has at most one row per measure and fold.
    """
    def ratio(side: str) -> Column:
        return F.round(F.greatest(F.lit(-LARGEST_RATIO), F.least(F.lit(LARGEST_RATIO), F.try_divide("midpoint", side))), 3)

    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.when(F.col(s) != 0, ratio(s)).alias("ratio")) for s in SIDES])
    counts = (pairs.filter(is_finite(F.col("midpoint"))).select("measure", "fold", F.inline(sides))
              .filter(F.col("ratio").isNotNull()).groupBy("measure", "fold", "side", "ratio").agg(F.count("*").alias("n")))
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    return (counts.withColumn("fold", F.explode(others)).groupBy("measure", "fold")
            .agg(*[F.percentile(F.when(F.col("side") == s, F.col("ratio")), 0.5, F.col("n")).alias(f"{s}_ratio") for s in SIDES]))


def _scaled(side: str) -> Column:
    """The estimate from one side; the side itself where no ratio is known or the product has no double."""
    value = F.col(side)
    product = value * F.coalesce(f"{side}_ratio", F.lit(1.0))
    return F.when(is_finite(value), F.when(is_finite(product), product).otherwise(value))


def estimates(deduped: DataFrame, scope: Sequence[str]) -> DataFrame:
    """One row per reading and measure with its midpoint, its batch's mean and the estimate.

    A gap is estimated from the side that is present, and gets the batch mean if neither is a finite
    number. The estimate beside a known midpoint uses neither that reading's maximum nor ratios learned from it.
    """
    measures = schema.MIDPOINT_SOURCES
    wide = with_batch_means(with_measures(deduped), scope, list(measures))
    columns = {m: [m, mean_col(m), f"{source}_MIN", f"{source}_MAX"] for m, source in measures.items()}
    pairs = stored(stack_columns(wide, ["partition", "offset"], "measure", columns, ["midpoint", "batch_mean", *SIDES])
                   .withColumn("fold", F.pmod(F.xxhash64("partition", "offset"), F.lit(FOLDS)).cast("int")), "gap-filling")
    from_high = F.when(F.col("midpoint").isNull(), _scaled("high"))
    return (pairs.join(F.broadcast(ratios(pairs)), ["measure", "fold"], "left")
            .select("partition", "offset", "measure", "midpoint", "batch_mean",
                    F.coalesce(_scaled("low"), from_high, "batch_mean").alias("estimate")))
