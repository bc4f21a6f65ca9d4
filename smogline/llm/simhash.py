"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within a few bits of each other agree on some of their blocks. Distinct
fingerprints are grouped by the blocks they could share, compared inside each group, and
the links found are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import broadcast_if_small, map_rows, stored, table
from smogline.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks that a close pair is sure to share; more make finer groups but more keys.
SHARED_BLOCKS = 2
#: Fingerprints compared in one task at a time; larger groups are dealt out in slices.
GROUP_ROWS = 50_000


def fingerprint(data: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; zero without words."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # sums of up to 255 rows fit a byte, which keeps the addition vectorised
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def block_keys(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(key, fp): each fingerprint under every combination of blocks a close one may share.

    With ``max_bits + SHARED_BLOCKS`` blocks, differing bits leave at least SHARED_BLOCKS equal.
    """
    n = max_bits + SHARED_BLOCKS
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [F.shiftrightunsigned("fp", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    keys = [F.xxhash64(F.lit(i), *(blocks[k] for k in chosen))
            for i, chosen in enumerate(combinations(range(n), SHARED_BLOCKS))]
    return fingerprints.select(F.explode(F.array(*keys)).alias("key"), "fp")


def deal_large_groups(keyed: DataFrame, group_rows: int) -> DataFrame:
    """Split groups of over ``group_rows`` fingerprints into slices and compare all pairs of slices.

    Every pair of fingerprints still meets in at least one unit of bounded size.
    """
    sizes = (keyed.groupBy("key").count().filter(F.col("count") > group_rows)
             .select("key", F.ceil(2 * F.col("count") / group_rows).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    units = F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    return (keyed.join(sizes, "key", "left")
            .select(F.explode(F.when(F.col("slices").isNull(), F.array("key")).otherwise(units)).alias("key"), "fp"))


def links_within(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all close pairs of a group would connect.

    Each fingerprint reached is compared with those not reached yet, so a tight group of n
    costs one pass and gives n - 1 links.
    """
    links, left = [], fps
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            close = np.bitwise_count(left ^ at) <= max_bits
            if close.any():
                found = left[close]
                links += [(int(at), int(x)) for x in found]
                frontier += list(found)
                left = left[~close]
    return links


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (u, v) between distinct fingerprints (column ``fp``) that connect all close ones."""

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)
        for batch in source:
            rest = np.concatenate([rest, [c.to_numpy(zero_copy_only=False) for c in batch.columns]], axis=1)
            whole = np.searchsorted(rest[0], rest[0, -1]) if len(rest[0]) else 0
            yield linked(rest[:, :whole])
            rest = rest[:, whole:]
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        key, fp = rows
        starts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1)) if len(key) else np.empty(0, np.int64)
        sizes = np.diff(starts, append=len(key))
        two = starts[sizes == 2]
        two = two[np.bitwise_count((fp[two] ^ fp[two + 1]).view(np.uint64)) <= max_bits]
        more = [p for a, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist())
                for p in links_within(fp[a:a + n].view(np.uint64), max_bits)]
        more = np.array(more, np.uint64).view(np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([fp[two], more[:, 0]])),
                                           pa.array(np.concatenate([fp[two + 1], more[:, 1]]))], names=["u", "v"])

    keyed = deal_large_groups(block_keys(fingerprints, max_bits), group_rows)
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "u bigint, v bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    The component is the smallest ``doc_id`` reachable over fingerprints that differ in at
    most ``max_bits`` bits. A null text counts as empty; texts without words share the zero
    fingerprint and are linked like any other. Rows without an id get the component of
    their text but never name one; a component of such rows only is null.
    """
    rows = stored(map_rows(docs.select("doc_id", F.col("text").cast("binary")),
                           lambda doc_id, text: [(doc_id, fingerprint(text, shingle_words))],
                           "doc_id bigint, fp bigint"), "simhash")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    nodes = components(close_links(distinct, max_bits))
    # fingerprints without links stand for themselves
    member = (distinct.join(nodes, distinct.fp == nodes.node, "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(lowest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its group, with all columns.

    Rows without an id cannot be named in a group and stay. Rows that repeat an id count as
    one document: where they are equal in text, one stays.
    """
    found = stored(near_duplicates(docs, shingle_words, max_bits), "simhash")
    ids = stored(found.filter("doc_id is not null").groupBy("doc_id")
                 .agg(F.count("*").alias("copies"), F.min("component_id").alias("first_id"))
                 .filter("first_id < doc_id or copies > 1"), "simhash")
    repeated = broadcast_if_small(ids.filter("first_id = doc_id").select("doc_id"))
    single = docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(once).select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
