"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.common import stored


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """For pairs (u, v), link every v and u itself to the smallest node around u.

    The minimum is aggregated and joined back, so a node with very many links is combined
    on the map side and its rows can be split between tasks.
    """
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(lowest, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (bigint columns ``u``, ``v``).

    The component is the smallest node reachable. Links are rewritten towards ever smaller
    nodes until nothing changes; each round is a table in the shared folder. The number of
    rounds grows with the logarithm of the longest chain, and only a checksum reaches the
    driver. Null ends and self-links are ignored; no links give no rows.
    """
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u is not null and v is not null and u <> v").distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_toward_minimum(both).filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        pairs = _toward_minimum(large)
        small = pairs.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            pairs.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
