"""Best-fit packing of documents into training sequences of a fixed capacity.

How pieces are packed depends only on their lengths, so the plan is made from the count of
pieces per length, a table that no corpus can make longer than the capacity. Each pattern
of the plan covers many sequences at once; pieces then find their place by their rank
among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from smogline.llm.common import in_slices, limit_batches, stored, table
from smogline.llm.tokens import WORD_VOCABULARY, encoder, vocabulary

CAPACITY = 4096
END_ID = 1
#: Pieces of one length ranked by a single task, about.
RANKED_TOGETHER = 100_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, vocabulary_json: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """The token pieces of every row of ``docs`` (``doc_id``, ``text``), each of at most ``capacity``.

    A document's ids end with ``end_id``. A null text counts as empty and is one piece with
    that id alone. ``with_ids`` adds the ids as little-endian unsigned 32-bit numbers.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def tokenised(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_batch
        for batch in in_slices(source):
            out = []
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, ids in zip(doc_ids, encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    data = ids[start:start + capacity].tobytes()
                    out.append((doc_id, piece, start, len(data) // 4, zlib.crc32(data), data))
            columns = list(zip(*out))
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array(columns[5], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select("doc_id", "text").mapInArrow(tokenised, PIECES + ", ids binary" * with_ids)


def best_two_fit(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Sequences for ``counts[length]`` pieces of each length, as (copies, {length: pieces}).

    Each sequence starts with the longest piece left and takes the longest that still fits,
    again and again. Its smallest piece then gives way to two others if they fill the
    widened gap more tightly. The pattern is repeated as often as the pieces last.
    """
    capacity = len(counts) - 1
    left, plan = counts.astype(np.int64).copy(), []
    while (present := np.flatnonzero(left)).size:
        # longest piece available up to each length
        fit = np.zeros(capacity + 1, np.int64)
        fit[present] = present
        fit = np.maximum.accumulate(fit)
        bin_, gap, used = {}, capacity, {}
        while (size := int(fit[gap])):
            while size and used.get(size, 0) >= left[size]:
                size = int(fit[size - 1])
            if not size:
                break
            n = min(gap // size, int(left[size]) - used.get(size, 0))
            bin_[size] = used[size] = used.get(size, 0) + n
            gap -= n * size
        smallest = min(bin_)
        if gap and len(bin_) > 1:
            room = gap + smallest
            free = left.copy()
            for size, n in bin_.items():
                free[size] -= n
            first = np.flatnonzero(free[:room])[1 if free[0] else 0:]
            fit = np.zeros(room + 1, np.int64)
            fit[first] = first
            fit = np.maximum.accumulate(fit)
            second = fit[room - first]
            # two pieces of one length need two of them
            second = np.where((second == first) & (free[first] < 2), fit[np.maximum(second - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                bin_[smallest] -= 1
                for size in (int(first[best]), int(second[best])):
                    bin_[size] = bin_.get(size, 0) + 1
                bin_ = {size: n for size, n in bin_.items() if n}
        copies = min(int(left[size]) // n for size, n in bin_.items())
        for size, n in bin_.items():
            left[size] -= copies * n
        plan.append((copies, bin_))
    return plan


def ranked(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``rank``, a gapless number from 0 among the pieces of each length.

    Frequent lengths are dealt into groups by hash; each group is numbered on its own and
    starts after the groups before it.
    """
    groups = F.ceil(F.col("n") / RANKED_TOGETHER)
    dealt = stored(pieces.join(F.broadcast(counts), "length")
                   .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), groups)).drop("n"),
                   "packing")
    sizes = dealt.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(W.partitionBy("length").orderBy("part"))
                                             - F.col("count")).alias("before"))
    own = W.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (dealt.withColumn("own", F.row_number().over(own) - 1).join(before, ["length", "part"])
            .withColumn("rank", F.col("own") + F.col("before")).drop("part", "own", "before"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Every row is placed once, also
    repeated ones; no pieces give no sequences. At most ``capacity`` counts reach the driver.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "packing")
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    per_length = np.zeros(capacity + 1, np.int64)
    for length, n in sizes:
        per_length[length] = n
    # per length: the rank at which each pattern's share begins, its pieces, sequence and offset
    places, sequence, taken = {}, 0, np.zeros(capacity + 1, np.int64)
    for copies, bin_ in best_two_fit(per_length):
        offset = 0
        for size, n in sorted(bin_.items(), reverse=True):
            places.setdefault(size, []).append((taken[size], n, sequence, offset))
            taken[size] += copies * n
            offset += size * n
        sequence += copies
    lookup = spark.sparkContext.broadcast({size: np.array(shares, np.int64) for size, shares in places.items()})
    rows = ranked(pieces, spark.createDataFrame(sizes, "length bigint, n bigint"))
    at, length_at = rows.columns.index("rank"), rows.columns.index("length")

    def placed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rank, length = (batch.column(i).to_numpy() for i in (at, length_at))
            found = np.zeros((len(rank), 4), np.int64)
            for size in np.unique(length):
                own, shares = length == size, lookup.value[size]
                found[own] = shares[np.searchsorted(shares[:, 0], rank[own], "right") - 1]
            first, n, sequence, offset = found.T
            copy, nth = np.divmod(rank - first, np.maximum(n, 1))
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            names = [c for i, c in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + copy), pa.array(offset + nth * length)],
                                             names=[*names, "sequence_id", "offset"])

    schema = rows.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return rows.mapInArrow(placed, schema).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary_json: str, capacity: int = CAPACITY) -> DataFrame:
    return pack(token_pieces(docs, vocabulary_json, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes in training sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY))
