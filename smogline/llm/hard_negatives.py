"""Hard negatives: rows of another class that an anchor scores almost as high as one of its own.

For each positive of an anchor, negatives are wanted whose score lies between two shares of the
positive's. These windows overlap. Their upper limits cut the scores into slots that do not, so
every task keeps only the best few rows of each slot. The slots from a window's upper limit down,
taken together in falling order, then begin with the window's own best rows.

Anchors are searched in blocks: one block at a time goes to all tasks, which multiply it with
their rows. Memory depends on the block alone, and each finished block is a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.session import run_dir
from smogline.llm.common import stored

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of its positive.
SHARES = (50, 95)
#: Components are rounded down to multiples of 1 / SCALE, so that scores are whole numbers.
SCALE = 256
#: Anchors searched at once, and rows multiplied with them at once.
BLOCK = 2048
RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")
_MOST = (1 << 63) - 1


def matrix(vectors: pa.Array, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Scaled components as whole numbers in doubles, and which rows have a vector of finite components.

    Shorter vectors are filled up with zeros, which add nothing to a score.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    present = ~np.asarray(vectors.is_null())
    lengths = np.where(present, lengths, 0)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    finite = np.isfinite(out).all(1)
    return np.floor(np.where(finite[:, None], out, 0) * scale), present & finite


def scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond 64 bits they stay at the limit."""
    width = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :width], anchors[:, :width]
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * width < 2.0 ** 53:
        return (rows @ anchors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(rows) @ whole(anchors).T, -_MOST, _MOST).astype(np.int64)


class Best:
    """The ``k`` best (score, id) seen for each of ``size`` groups; equal scores rank by id."""

    def __init__(self, size: int, k: int):
        self.k, self.held = k, np.empty((3, 0), np.int64)
        #: Lower scores cannot enter their group any more.
        self.least = np.full(size, -_MOST)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        wanted = score >= self.least[group]
        rows = np.concatenate([self.held, np.stack([group, score, ids])[:, wanted]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        last = rank == self.k - 1
        self.least[rows[0, last]] = rows[1, last]
        self.held = rows[:, rank < self.k]


def _blocks(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows that take part."""
    for batch in source:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            x, valid = matrix(part.column("embedding"))
            ids, labels = (part.column(c).to_numpy(zero_copy_only=False)[valid] for c in ("vec_id", "label"))
            yield ids.astype(np.int64), labels.astype(np.int64), x[valid]


def best_positives(rows: DataFrame, block, k: int) -> DataFrame:
    """(anchor, score, id): the best ``k`` other rows with each anchor's label."""

    def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors = block.value[:3]
        best = Best(len(ids), k)
        for row_ids, row_labels, x in _blocks(source):
            s = scores(x, anchors)
            row, anchor = np.nonzero((row_labels[:, None] == labels) & (row_ids[:, None] != ids) & (s >= best.least))
            best.add(anchor, s[row, anchor], row_ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.held], names=["anchor", "score", "id"])

    return first_of(rows.mapInArrow(search, "anchor bigint, score bigint, id bigint"), ["anchor"], k)


def best_per_slot(rows: DataFrame, block, slots: int, k: int) -> DataFrame:
    """(anchor, slot, score, id): the best ``k`` rows of other labels in each slot."""

    def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, upper, floor = block.value
        best = Best(len(ids) * slots, k)
        for row_ids, row_labels, x in _blocks(source):
            s = scores(x, anchors)
            row, anchor = np.nonzero((row_labels[:, None] != labels) & (s >= floor) & (s <= upper[:, 0]))
            found = s[row, anchor]
            slot = (found[:, None] <= upper[anchor]).sum(1) - 1
            best.add(anchor * slots + slot, found, row_ids[row])
        group, score, row_ids = best.held
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (group // slots, group % slots, score, row_ids)],
                                         names=["anchor", "slot", "score", "id"])

    return first_of(rows.mapInArrow(search, "anchor bigint, slot bigint, score bigint, id bigint"), ["anchor", "slot"], k)


def first_of(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The best ``k`` of what the tasks kept; Spark applies the limit before it shuffles, too."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k).drop("_rank")


def windows(positive_scores: np.ndarray, shares: tuple[int, int] = SHARES) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest whole score between the two percentages of each positive score."""
    exact = positive_scores.astype(object)
    return (-(-exact * shares[0] // 100)).astype(np.int64), (exact * shares[1] // 100).astype(np.int64)


def search_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, shares: tuple[int, int]) -> DataFrame:
    """The result for one block of anchors."""
    spark = rows.sparkSession
    x, valid = matrix(anchors.column("embedding").combine_chunks())
    ids, labels, x = anchors.column("vec_id").to_numpy()[valid], anchors.column("label").to_numpy()[valid], x[valid]
    # at most `positives` rows for each anchor of the block
    own = best_positives(rows, spark.sparkContext.broadcast((ids, labels, x)), positives).toArrow()
    anchor, score, positive = (own.column(c).to_numpy() for c in ("anchor", "score", "id"))
    order = np.lexsort((positive, -score, anchor))
    anchor, score, positive = anchor[order], score[order], positive[order]
    slot = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    lower, highest = windows(score, shares)
    upper = np.full((len(ids), positives), -_MOST)
    upper[anchor, slot] = highest
    floor = np.full(len(ids), _MOST)
    np.minimum.at(floor, anchor[lower <= highest], lower[lower <= highest])

    kept = best_per_slot(rows, spark.sparkContext.broadcast((ids, labels, x, upper, floor)), positives, negatives)
    falling = kept.groupBy("anchor").agg(F.array_sort(F.collect_list(
        F.struct("slot", (-F.col("score")).alias("minus"), "id"))).alias("slots"))  # `negatives` rows in each of few slots
    wanted = spark.createDataFrame(pa.table({
        "anchor": anchor, "anchor_id": ids[anchor], "first_slot": slot, "positive_id": positive, "positive_score": score, "lower": lower}))
    fits = F.filter("slots", lambda s: (s["slot"] >= F.col("first_slot")) & (-s["minus"] >= F.col("lower")))
    return (wanted.join(falling, "anchor").select("*", F.posexplode(F.slice(fits, 1, negatives)).alias("at", "n"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("n.id").alias("negative_id"),
                    "positive_score", (-F.col("n.minus")).alias("negative_score")))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SHARES, block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the positive's window.

    Both tables have ``vec_id``, ``embedding`` and ``label``. A positive has the anchor's label
    and another id; equal scores rank by id. Rows with a null id or label, or without a vector of
    finite components, take no part. Anchors that repeat an id are searched once for each row.
    """
    spark = rows.sparkSession
    columns = [F.col("vec_id").cast("bigint"), "embedding", F.col("label").cast("bigint")]
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    rows = rows.filter(whole).select(*columns)
    anchors = stored(anchors.filter(whole).select(*columns, F.monotonically_increasing_id().alias("_n")), "hard-negatives")
    blocks = -(-anchors.count() // block)
    path = run_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(f"{path}/block=0")
    for number in range(blocks):
        part = anchors.filter(F.pmod(F.xxhash64("_n"), F.lit(blocks)) == number).drop("_n").toArrow()
        if part.num_rows:
            search_block(rows, part, positives, negatives, shares).write.parquet(f"{path}/block={number + 1}")
    return spark.read.schema(RESULT).parquet(path).select(*[c.split()[0] for c in RESULT.split(", ")])
