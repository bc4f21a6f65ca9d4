"""How the tokens of two tokenisers match, text by text and over the whole corpus.

Both tokenisers cover the same bytes. Where tokens of both end at the same byte, a group ends.
Tokens that share bytes are linked, and a link counts once for every document that has it.
Most groups are one token of each side with the same bytes: the partner is known beforehand, so
these are counted in vectors as long as the vocabulary. Only other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smogline.llm.common import broadcast_if_small, limit_batches, stored, table
from smogline.llm.text_parts import parts, slices_by_bytes
from smogline.llm.tokens import Numbers, vocabulary
from smogline.llm.token_counts import BYTE_VOCABULARY

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Characters of text parts whose alignment a worker remembers, about 30 bytes of memory each.
REMEMBERED_SIZE = 1 << 22

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "same array<bigint>, same_times array<int>, other array<bigint>, other_times array<int>")


def piece_model(name: str = PIECE_VOCABULARY, folder: str | None = None) -> bytes:
    """The contents of a sentencepiece model in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns the byte-level tokens (A) of a space and a text with the pieces (B) of the text."""

    def __init__(self, a_json: str, b_model: bytes, remembered: int = REMEMBERED_SIZE):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.a_bytes = [bytes(alphabet[c] for c in self.a.id_to_token(i)) if set(self.a.id_to_token(i)) <= alphabet.keys() else b""
                        for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        # the piece with the same bytes as each A token, or -1; single-byte pieces only where there is no other
        by_bytes = {}
        for i in sorted(range(len(self.b_bytes)), key=lambda i: (self.b.is_byte(i), i)):
            if not (self.b.is_control(i) or self.b.is_unknown(i)):
                by_bytes.setdefault(self.b_bytes[i], i)
        self.same = np.array([by_bytes.get(x, -1) for x in self.a_bytes], np.int64)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.held = Numbers(), 0
        self.groups: list[str | None] = []
        self.totals = np.empty((0, 4), np.int64)  # A tokens, B tokens, groups, links of each part
        self.starts, self.links = np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, a: list[int], b: list[int]) -> tuple[str, int, list[int]]:
        """Groups as text, their number, and the links in order, each as A id * vocabulary of B + B id."""
        groups, links, pieces = [], [], len(self.b_bytes)
        i = j = first_a = first_b = 0
        a_end, b_end = len(self.a_bytes[a[0]]), len(self.b_bytes[b[0]])
        while True:
            links.append(a[i] * pieces + b[j])
            step = a_end - b_end
            if step <= 0:
                i += 1
            if step >= 0:
                j += 1
            if step == 0:
                groups.append(",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:j])))
                if i == len(a):
                    return ";".join(groups), len(groups), links
                first_a, first_b = i, j
            if step <= 0:
                a_end += len(self.a_bytes[a[i]])
            if step >= 0:
                b_end += len(self.b_bytes[b[j]])

    def _learn(self, new: list[str]) -> None:
        spaced = [" " + part for part in new]
        totals, sizes, links = [], [], []
        for text, a, b in zip(spaced, self.a.encode_batch_fast(spaced, add_special_tokens=False),
                              self.b.encode(new, num_threads=1)):
            a, data = a.ids, text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b)):
                groups, n, found = self.align(a, b)
                totals.append((len(a), len(b), n, len(found)))
                links += found
            else:
                groups = None
                totals.append((0, 0, 0, 0))
            self.groups.append(groups)
            self.held += len(text)
        totals = np.array(totals, np.int64)
        sizes = totals[:, 3]
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(sizes) - sizes)
        self.totals = np.concatenate([self.totals, totals])
        self.links = np.append(self.links, np.array(links, np.int64))

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: the four totals, a digest of its groups, its distinct links and how often it has each.

        A text that is null or empty, or whose tokens do not give its bytes back, has none.
        """
        if self.held > self.remembered:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        cut = [np.fromiter(map(number, parts(t)), np.int64) if t else None for t in texts]
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        none = np.empty(0, np.int64)
        for found in cut:
            groups = [None] if found is None else [self.groups[i] for i in found.tolist()]
            if None in groups:
                yield (0, 0, 0, 0), "", none, none
                continue
            totals = self.totals[found]
            n, ends = totals[:, 3], np.cumsum(totals[:, 3])
            links = self.links[np.repeat(self.starts[found] - (ends - n), n) + np.arange(ends[-1])]
            yield totals.sum(0).tolist(), hashlib.sha256(";".join(groups).encode()).hexdigest(), *np.unique(links, return_counts=True)


@lru_cache(maxsize=1)
def aligner(a_json: str, b_model: bytes) -> Aligner:
    """This worker's aligner, kept from task to task."""
    return Aligner(a_json, b_model)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), kind))


def aligned(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Each row's totals and distinct links; ``same`` are those of tokens with the same bytes, ``other`` all others."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((a_json, b_model))
    names = [column.split()[0] for column in ALIGNED.split(", ")]

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*shared.value)
        for batch in slices_by_bytes(source):
            totals, digests, links, times = zip(*tool.rows(batch.column("text").to_pylist()))
            exact = [tool.same[x // len(tool.b_bytes)] == x % len(tool.b_bytes) for x in links]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*totals)),
                 pa.array(digests, pa.string()),
                 _lists([x[e] for x, e in zip(links, exact)], pa.int64()), _lists([n[e] for n, e in zip(times, exact)], pa.int32()),
                 _lists([x[~e] for x, e in zip(links, exact)], pa.int64()), _lists([n[~e] for n, e in zip(times, exact)], pa.int32())],
                names=names)

    return docs.select("doc_id", "text").mapInArrow(rows, ALIGNED)


def count_in_vectors(rows: DataFrame, a_size: int, b_size: int) -> DataFrame:
    """(link, documents) of the ``same`` links: each task adds up one vector with a place for every A token."""

    def vectors(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, link = np.zeros((2, a_size), np.int64)
        for batch in source:
            links = batch.column("same").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            counts += np.bincount(links // b_size, minlength=a_size)
            link[links // b_size] = links
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(link[seen]), pa.array(counts[seen])], names=["link", "documents"])

    return (rows.select("same").mapInArrow(vectors, "link bigint, documents bigint")
            .groupBy("link").agg(F.sum("documents").alias("documents")))


def token_alignment(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its tokens, groups and links, and how common its links are.

    ``n_best`` counts links than which the corpus has no more common one for the same A token;
    ``count_sum`` adds up, over all links, how many documents have them. Texts that are null or
    empty, or that a tokeniser does not give back byte for byte, have zeros and no digest.
    Rows that repeat an id are documents of their own.
    """
    a_size, b_size = Tokenizer.from_str(a_json).get_vocab_size(), SentencePieceProcessor(model_proto=b_model).get_piece_size()
    rows = stored(aligned(docs, a_json, b_model).withColumn("_row", F.monotonically_increasing_id()),
                  "token-alignment", compression="zstd")

    exact = count_in_vectors(rows, a_size, b_size).withColumn("same", F.lit(True))
    others = rows.select(F.explode("other").alias("link")).groupBy("link").agg(F.count("*").alias("documents"))
    links = stored(exact.unionByName(others.withColumn("same", F.lit(False))), "token-alignment")
    token = F.expr(f"link div {b_size}")
    # one row per A token
    top = links.groupBy(token.alias("a")).agg(F.max("documents").alias("most"))
    rated = stored(links.withColumn("a", token).join(F.broadcast(top), "a")
                   .select("link", "documents", "same", (F.col("documents") == F.col("most")).alias("best")), "token-alignment")

    def sums(kind: str, ratings: DataFrame) -> DataFrame:
        each = rows.select("_row", F.explode(F.arrays_zip(F.col(kind).alias("link"), F.col(f"{kind}_times").alias("times"))).alias("x"))
        return (each.select("_row", "x.link", "x.times").join(ratings.drop("same"), "link")
                .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("times") * F.col("documents")).alias("count_sum")))

    # at most one row per A token has the same bytes; other pairs may be too many to broadcast
    per_row = (sums("same", F.broadcast(rated.filter("same"))).union(sums("other", broadcast_if_small(rated.filter("not same"))))
               .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    zero = F.lit(0).cast("bigint")
    return (rows.drop("same", "same_times", "other", "other_times").join(per_row, "_row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                    F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of a byte-level and a piece vocabulary match in every document."""
    return token_alignment(table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY), piece_model())
