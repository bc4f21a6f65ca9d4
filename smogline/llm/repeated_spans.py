"""Long repeated strings: cut every byte that lies in a string of 400 bytes found elsewhere too.

Every 400-byte window picks an anchor, the least hash of a short string inside it, so equal
windows pick equal anchors. The stretches of text around equal anchors form a small
collection of strings, lined up at the anchor. That collection is sorted column by column:
each round inserts one symbol of every string and updates the order of the strings (the
column's Burrows-Wheeler transform) and the common prefixes of neighbours. Windows that
agree in full with a neighbour's are repeats. Collections reach their task through Spark's
sorted shuffle files, and only one batch of them is in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import map_rows, stored, table, text_key

MATCH = 400
#: Length of the strings that anchors are chosen from.
GRAM = 32
#: Strings sorted together in memory, about 3 kB each; larger collections are compared by window digests.
BATCH_ROWS = 20_000
_BLOCK = 1 << 22  # window starts looked at together, so that positions fit 24 bits
_C = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def _gram_hashes(a: np.ndarray) -> np.ndarray:
    h, width = _BYTE[a], 1
    while width < GRAM:
        h = (h[:-width] * _C) ^ (h[width:] + np.uint64(width))
        h ^= h >> np.uint64(31)
        width *= 2
    return h * _C


def anchors(data: bytes, match: int = MATCH) -> Iterator[tuple[int, int, int, int]]:
    """(first window, last window, anchor, anchor hash) of each run of windows with the same anchor."""
    last = len(data) - match
    for base in range(0, last + 1, _BLOCK):
        a = np.frombuffer(data, np.uint8, min(len(data) - base, _BLOCK + match - 1), base)
        h = _gram_hashes(a)
        # the leftmost of equal hashes wins, so the choice depends on the window's bytes alone
        best = (h & ~np.uint64((1 << 24) - 1)) | np.arange(len(h), dtype=np.uint64)
        need, width = match - GRAM + 1, 1
        while 2 * width <= need:
            best, width = np.minimum(best[:-width], best[width:]), 2 * width
        if need > width:
            best = np.minimum(best[:len(best) - (need - width)], best[need - width:])
        at = (best & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        ends = np.append(first[1:], len(at)) - 1
        found = at[first]
        yield from zip((first + base).tolist(), (ends + base).tolist(), (found + base).tolist(),
                       h[found].view(np.int64).tolist())


def segments(docs: DataFrame, match: int = MATCH) -> DataFrame:
    """(text key, first, last, anchor, g, d) for each run of windows; ``d`` is a digest of its bytes."""

    def found(k1: int, k2: int, data: bytes | None) -> Iterator[tuple]:
        if data and len(data) >= match:
            view = memoryview(data)
            for first, last, anchor, g in anchors(data, match):
                yield k1, k2, first, last, anchor, g, xxhash.xxh3_64_intdigest(view[first:last + match]) - (1 << 63)

    return map_rows(docs.select(*text_key("text"), F.col("text").cast("binary")), found,
                    "_k1 bigint, _k2 bigint, first bigint, last bigint, anchor bigint, g bigint, d bigint")


def repeated_windows(columns: np.ndarray, match: int = MATCH) -> np.ndarray:
    """For strings given as columns (column, string), which windows another string has at the same place.

    Returns booleans (window start, string).
    """
    width, n = columns.shape
    out = np.zeros((width - match + 1, n), bool)
    order = np.arange(n)
    begun = np.zeros(n, np.int64)  # column at which the common prefix with the string before begins
    for column in range(width):
        symbols = columns[column][order]
        into = np.argsort(symbols, kind="stable")
        # neighbours with the same symbol agree since the latest break between their old places
        spans = np.empty(2 * n, np.int64)
        spans[0], spans[2::2], spans[1::2] = 0, into[:-1] + 1, into + 1
        spans[spans == n] = n - 1
        latest = np.maximum.reduceat(begun, spans)[::2]
        symbols = symbols[into]
        changed = np.ones(n, bool)
        changed[1:] = symbols[1:] != symbols[:-1]
        begun = np.where(changed, column + 1, latest)
        order = order[into]
        if column >= match - 1:
            same = begun <= column + 1 - match
            same[:-1] |= same[1:]
            out[column - match + 1, order[same]] = True
    return out


def _compare(match: int):
    """Batches of aligned strings, sorted by anchor, to the repeated ranges of each."""
    left = match - GRAM
    width = left + match

    def ranges(rows: list[tuple]) -> Iterator[tuple]:
        columns = np.full((len(rows), width), 256, np.uint16)  # 256 stands for no text
        for i, (_, _, _, first, anchor, data) in enumerate(rows):
            at = left - (anchor - first)
            columns[i, at:at + len(data)] = np.frombuffer(data, np.uint8)
        hit = repeated_windows(np.ascontiguousarray(columns.T), match).T
        edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, start), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        for i, a, b in zip(row.tolist(), start.tolist(), end.tolist()):
            _, k1, k2, first, anchor, data = rows[i]
            shift = anchor - left
            a, b = max(a + shift, first), min(b - 1 + shift, first + len(data) - match)
            if a <= b:
                yield k1, k2, a, b + match

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in source:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(rows) >= BATCH_ROWS and row[0] != rows[-1][0]:
                    yield spans_of(ranges(rows))
                    rows = []
                rows.append(row)
        if rows:
            yield spans_of(ranges(rows))

    return compare


def spans_of(found: Iterator[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["_k1", "_k2", "start", "end"])


def repeated_spans(docs: DataFrame, match: int = MATCH, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """(text key, start, end) byte spans that together cover all repeated strings of ``match`` bytes; they may overlap."""
    runs = stored(segments(docs, match), "repeated-spans")
    distinct = stored(runs.groupBy("g", "d").agg(F.count("*").alias("n"), F.min(
        F.struct("_k1", "_k2", "first", "last", "anchor")).alias("at")), "repeated-spans")
    # the same bytes more than once: every window repeats
    whole = (runs.join(distinct.filter("n > 1").select("g", "d"), ["g", "d"])
             .select("_k1", "_k2", F.col("first").alias("start"), (F.col("last") + match).alias("end")).distinct())

    # different stretches around equal anchors may still share some windows
    sizes = distinct.groupBy("g").agg(F.count("*").alias("size"), F.min("n").alias("least")).filter("size > 1 and least = 1")
    wanted = (distinct.join(sizes, "g").groupBy("at._k1", "at._k2")
              .agg(F.collect_list(F.struct("g", "at.first", "at.last", "at.anchor",
                                           (F.col("size") > batch_rows).alias("large"))).alias("wanted")))
    k1, k2 = text_key("text")
    texts = (docs.select(F.col("text").cast("binary").alias("data"), k1, k2).join(wanted, ["_k1", "_k2"])
             .dropDuplicates(["_k1", "_k2"]))
    strings = stored(map_rows(
        texts.select("_k1", "_k2", "data", "wanted.g", "wanted.first", "wanted.last", "wanted.anchor", "wanted.large"),
        lambda k1, k2, data, *runs: [(g, k1, k2, first, anchor, data[first:last + match], large)
                                     for g, first, last, anchor, large in zip(*runs)],
        "g bigint, _k1 bigint, _k2 bigint, first bigint, anchor bigint, data binary, large boolean"), "repeated-spans")
    part = (strings.filter("not large").drop("large").repartition("g").sortWithinPartitions("g")
            .mapInArrow(_compare(match), "_k1 bigint, _k2 bigint, start bigint, end bigint"))
    return whole.union(part).union(_by_digest(strings.filter("large"), match))


def _by_digest(strings: DataFrame, match: int) -> DataFrame:
    """The same for collections too large for one task: group digests of their windows."""

    def digests(g: int, k1: int, k2: int, first: int, anchor: int, data: bytes) -> Iterator[tuple]:
        view = memoryview(data)
        for i in range(len(data) - match + 1):
            h = xxhash.xxh3_128_intdigest(view[i:i + match])
            yield k1, k2, first + i, (h >> 64) - (1 << 63), (h & (1 << 64) - 1) - (1 << 63)

    windows = stored(map_rows(strings.drop("large"), digests,
                              "_k1 bigint, _k2 bigint, start bigint, h1 bigint, h2 bigint"), "repeated-spans")
    again = windows.groupBy("h1", "h2").count().filter("count > 1").select("h1", "h2")
    return windows.join(again, ["h1", "h2"]).select("_k1", "_k2", "start", (F.col("start") + match).alias("end"))


def cut(data: bytes, starts: list[int] | None, ends: list[int] | None) -> tuple[list[tuple[int, int]], bytes]:
    """The merged spans and the bytes outside them."""
    merged: list[list[int]] = []
    for a, b in sorted(zip(starts or (), ends or ())):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    edges = [0, *(x for span in merged for x in span), len(data)]
    return [tuple(x) for x in merged], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_spans(docs: DataFrame, match: int = MATCH) -> DataFrame:
    """``doc_id``, ``data`` (the text's bytes) and the arrays ``starts`` and ``ends`` of its repeated spans.

    A null text counts as empty. Texts under ``match`` bytes have no spans. Each row counts
    as a document of its own, so a repeated row repeats all its text.
    """
    spans = (repeated_spans(docs, match).groupBy("_k1", "_k2")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return (docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"), *text_key("text"))
            .join(spans, ["_k1", "_k2"], "left").select("doc_id", "data", "starts", "ends"))


def without_repeated_spans(docs: DataFrame, match: int = MATCH) -> DataFrame:
    """(doc_id, data): the bytes left of every text. A cut may split a multi-byte character."""
    return map_rows(with_spans(docs, match), lambda i, data, a, b: [(i, cut(data, a, b)[1])], "doc_id bigint, data binary")


def document_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, a digest of what is left, and what was removed.

    ``removed`` holds the [start, end) byte offsets of the removed spans in the original text.
    """

    def summary(doc_id: int, data: bytes, starts: list[int] | None, ends: list[int] | None) -> list[tuple]:
        spans, left = cut(data, starts, ends)
        return [(doc_id, len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest(),
                 [a for a, _ in spans], [b for _, b in spans])]

    found = map_rows(with_spans(table(spark, folder, "documents")), summary,
                     "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
                     "starts array<bigint>, ends array<bigint>")
    removed = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")).alias("removed")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", removed)
