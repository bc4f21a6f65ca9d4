"""Training order: write all token sequences to binary shards in a keyed random order.

A Feistel network permutes the sequence numbers, so every sequence has its own slot in
the order without a sort by random keys or a stored permutation. Shards hold consecutive
slots as records of one size: training reads them front to back, and resumes at any slot
by seeking to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import in_slices, limit_batches, stored, table
from smogline.llm.tokens import WORD_VOCABULARY, encoder, vocabulary
from smogline.session import run_dir

SEQUENCE_TOKENS = 2048
#: Ends every document, and fills up the last sequence of a task.
END_ID = 1
SHARD_SEQUENCES = 16_384
KEY = 20240229
#: How ids are stored: 16 bits hold vocabularies of up to 65,536 tokens; larger ones need "<u4".
ID_TYPE = "<u2"
ROUNDS = 4


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """The slot of each of ``numbers`` in a permutation of 0 .. total - 1 that ``key`` chooses.

    The network permutes the next larger power of four; slots beyond ``total`` are sent
    through it again until they fall inside (cycle-walking).
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = [(key + r) * 0x9E3779B97F4A7C15 % (1 << 64) for r in range(ROUNDS)]
    slots = np.asarray(numbers).astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> shift, slots[outside] & mask
        for k in keys:
            left, right = right, left ^ (_mixed(right, k) & mask)
        slots[outside] = (left << shift) | right
        outside &= slots >= np.uint64(total)
    return slots.astype(np.int64)


def sequences(docs: DataFrame, vocabulary_json: str, length: int = SEQUENCE_TOKENS, id_type: str = ID_TYPE) -> DataFrame:
    """(task, nth, ids, pieces): the texts of each task end to end, cut into sequences of ``length`` ids.

    ``ids`` are numbers of ``id_type``, which must hold the whole vocabulary; ``pieces`` says which tokens of which
    document stand in the sequence. Null and empty texts are an end mark alone.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    piece = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "offset")])
    names = ["task", "nth", "ids", "pieces"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(piece)]

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(shared.value).encode_batch, TaskContext.get().partitionId()
        if len(encoder(shared.value).last) - 1 > np.iinfo(id_type).max:
            raise ValueError(f"the vocabulary has ids beyond {id_type}")
        rest, pieces, filled, nth = [], [], 0, 0
        for batch in in_slices(source):
            out = []
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, ids in zip(doc_ids, encode(texts)):
                ids, start = np.append(ids, np.uint32(END_ID)), 0
                while start < len(ids):
                    n = min(length - filled, len(ids) - start)
                    rest.append(ids[start:start + n])
                    pieces.append({"doc_id": doc_id, "start": start, "length": n, "offset": filled})
                    start, filled = start + n, filled + n
                    if filled == length:
                        out.append((task, nth, np.concatenate(rest).astype(id_type).tobytes(), pieces))
                        rest, pieces, filled, nth = [], [], 0, nth + 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
        if filled:
            rest.append(np.full(length - filled, END_ID, np.uint32))
            last = (task, nth, np.concatenate(rest).astype(id_type).tobytes(), pieces)
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(last, types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "task bigint, nth bigint, ids binary, "
             "pieces array<struct<doc_id:bigint,start:bigint,length:bigint,offset:bigint>>")


def write_in_order(sequences_: DataFrame, path: str, shard_sequences: int = SHARD_SEQUENCES, key: int = KEY,
                   id_type: str = ID_TYPE) -> DataFrame:
    """Write ``sequences_`` (stored; as from :func:`sequences`) to shards under ``path``; returns (slot, shard, row, pieces).

    Shard k is the k-th file by name and holds slots k * shard_sequences onwards. Each
    record is the sequence's ids and one closing zero id. Nothing is written for no rows.
    """
    spark = sequences_.sparkSession
    sizes = sequences_.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").collect()  # one row per task
    first = dict(zip([r[0] for r in sizes], np.cumsum([0] + [r[1] for r in sizes]).tolist()))
    total = sum(r[1] for r in sizes)

    def slotted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            task, nth = (c.to_numpy() for c in batch.columns[:2])
            start = np.array([first[t] for t in task.tolist()], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(permuted(start + nth, total, key)), batch.column(2)],
                                             names=["slot", batch.schema.names[2]])

    def with_slots(column: str, kind: str) -> DataFrame:
        return (sequences_.select("task", "nth", column).mapInArrow(slotted, f"slot bigint, {column} {kind}")
                .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int")))

    shards = -(-total // shard_sequences)
    if shards:
        (with_slots("ids", "binary").repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
         .select(F.col("ids").cast("string").alias("value"))
         .write.option("lineSep", "\0" * np.dtype(id_type).itemsize).text(path))
    return with_slots("pieces", sequences_.schema["pieces"].dataType.simpleString()).select(
        "slot", "shard", (F.col("slot") % shard_sequences).alias("row"), "pieces")


def read_from(spark: SparkSession, path: str, slot: int, length: int = SEQUENCE_TOKENS,
              shard_sequences: int = SHARD_SEQUENCES, id_type: str = ID_TYPE) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` to the end of its shard, as arrays of ids."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop)
    names = sorted(str(f.getPath()) for f in files if f.getPath().getName().startswith("part-"))
    data = spark.read.format("binaryFile").load(names[slot // shard_sequences]).first().content
    yield from np.frombuffer(data, id_type).reshape(-1, length + 1)[slot % shard_sequences:, :-1]


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled training shards; returns where each piece of each document went.

    Pieces lie ``offset`` ids into the record ``row`` of their ``shard``.
    """
    made = stored(sequences(table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY)), "training-order", compression="zstd")
    placed = write_in_order(made, run_dir(spark, "training-shards"))
    return placed.select("slot", "shard", "row", F.inline("pieces"))
