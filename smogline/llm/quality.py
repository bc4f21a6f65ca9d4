"""Quality rules: keep documents that read more like trusted text than like the raw corpus.

Every document is scored by the mean log-likelihood ratio of its hashed byte n-grams
between two multinomials, one fitted on trusted documents and one on the whole corpus.
A mean hides a few bad words in a long text, so hashed words and word pairs that trusted
documents avoid are also summed over short windows, and the worst window counts. Fixed
thresholds decide, next to plain rules on length and repetition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import in_slices, limit_batches, map_rows, table
from smogline.llm.licenses import words_of

BUCKETS = 1 << 14
#: Trusted documents used to fit the target multinomial, at most.
MAX_TRUSTED = 200_000
#: Mean log ratio below which a text is rejected. Ordinary prose scatters around zero, so the
#: threshold leaves room for unusual but sound documents.
THRESHOLD = -0.2
#: Buckets of words and word pairs, and the words in a window.
WORD_BUCKETS = 1 << 18
WINDOW_WORDS = 32
#: Documents added to both sides of a word's ratio, so that rare words say nothing, and the log ratio
#: from which a word counts as avoided.
UNSEEN_DOCS, AVOIDED = 10, -0.7
#: Sum of a window's log ratios below which a text is rejected: one word that trusted documents
#: clearly avoid, or two that they seem to.
WINDOW_THRESHOLD = -1.2
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

_MIX = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)


def ngram_buckets(data: bytes) -> np.ndarray:
    """Hash buckets of all three-byte sequences of a text (none below three bytes)."""
    a = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(a) < 3:
        return np.empty(0, np.uint32)
    grams = a[:-2] | (a[1:-1] << 8) | (a[2:] << 16)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def word_buckets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words, and of all pairs of neighbours; case and ASCII punctuation don't count."""
    hashes = np.fromiter(map(zlib.crc32, words_of(data)), np.uint32)
    pairs = (hashes[:-1] * np.uint32(2654435761) ^ hashes[1:]) * np.uint32(2246822519)
    shift = np.uint32(32 - WORD_BUCKETS.bit_length() + 1)
    return hashes >> shift, pairs >> shift


class Ratios(NamedTuple):
    """log P(bucket | trusted) - log P(bucket | corpus) of byte n-grams, and of words that trusted documents avoid."""

    ngrams: np.ndarray
    words: np.ndarray


def worst_window(data: bytes, ratios: np.ndarray) -> float:
    """The lowest sum of word and pair ratios in any WINDOW_WORDS neighbouring words; 0 if none is avoided."""
    words, pairs = word_buckets(data)
    if not len(words):
        return 0.0
    at = ratios[words]
    at[1:] += ratios[pairs]
    sums = np.cumsum(at)
    sums[WINDOW_WORDS:] = sums[WINDOW_WORDS:] - sums[:-WINDOW_WORDS]
    return float(sums.min())


def repeated_words(words: list[bytes]) -> int:
    """Words inside an eight-word window that occurs at least twice in the text."""
    m = len(words) - WINDOW + 1
    if m < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(m, np.uint64)
    for k in range(WINDOW):
        keys += ids[k:k + m] * _MIX[k]
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    if not equal.any():
        return 0
    inside = np.zeros(len(words), bool)
    for k in range(WINDOW):
        inside[order[1:][equal] + k] = True
        inside[order[:-1][equal] + k] = True
    return int(inside.sum())


def text_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    words = data.split()
    continuation = int(((np.frombuffer(data, np.uint8) & 0xC0) == 0x80).sum())
    seen: set[bytes] = set()
    lines = 0
    for line in data.split(b"\n"):
        if line in seen:
            lines += 1
        elif line.strip():
            seen.add(line)
    symbols = sum(data.count(c) for c in SYMBOLS)
    return len(words), sum(map(len, words)) - continuation, symbols, lines, repeated_words(words)


def log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> Ratios:
    """Smoothed log ratios from all texts of ``docs``: n-grams by occurrences, words by documents.

    ``trusted`` names the trusted documents by ``doc_id``; beyond ``max_trusted`` of them, those
    with the smallest hash are used. Only bucket totals reach the driver.
    """
    limit_batches(docs.sparkSession)
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    ids = docs.sparkSession.sparkContext.broadcast(
        np.sort(np.array([r[0] for r in chosen.collect() if r[0] is not None], np.int64)))

    size = BUCKETS + WORD_BUCKETS + 1  # n-grams, words and pairs, and the number of documents

    def partial(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target, known = np.zeros(size, np.int64), np.zeros(size, np.int64), ids.value
        for batch in in_slices(source):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.bincount(ngram_buckets(text or b""), minlength=BUCKETS)
                words = np.unique(np.concatenate([*word_buckets(text or b""), [WORD_BUCKETS]]).astype(np.int64)) + BUCKETS
                raw[:BUCKETS] += counts
                raw[words] += 1
                at = np.searchsorted(known, doc_id) if doc_id is not None else len(known)
                if at < len(known) and known[at] == doc_id:
                    target[:BUCKETS] += counts
                    target[words] += 1
        full = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(raw[full]), pa.array(target[full])],
                                         names=["bucket", "raw", "target"])

    sums = (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(partial, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())
    counts = np.zeros((2, size))
    for bucket, raw, target in sums:
        counts[:, bucket] = target, raw
    if not counts[0].any():  # nothing trusted: no document stands out
        return Ratios(np.zeros(BUCKETS), np.zeros(WORD_BUCKETS))
    ngrams = counts[:, :BUCKETS] + 1
    share = ngrams / ngrams.sum(axis=1, keepdims=True)
    seen, everywhere = counts[:, BUCKETS:-1]
    expected = everywhere * (counts[0, -1] / counts[1, -1])
    words = np.log((seen + UNSEEN_DOCS) / (expected + UNSEEN_DOCS))
    return Ratios(np.log(share[0] / share[1]), np.where(words < AVOIDED, words, 0.0))


def judge(data: bytes | None, ratios: Ratios, threshold: float) -> tuple:
    data = data or b""
    n_words, chars, symbols, lines, repeats = text_counts(data)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words
    buckets = ngram_buckets(data)
    score = float(ratios.ngrams[buckets].mean()) if len(buckets) else 0.0
    worst = worst_window(data, ratios.words)
    kept = not failed and score >= threshold and worst >= WINDOW_THRESHOLD
    return n_words, chars, symbols, lines, repeats, failed, kept, score, worst


def quality_verdicts(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One verdict per row of ``docs`` (``doc_id``, ``text``), with the counts behind it.

    A null or empty text has no words and fails the length rule. Repeated rows each get a
    row. Other columns of ``docs`` are ignored.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))
    return map_rows(docs.select("doc_id", F.col("text").cast("binary")),
                    lambda doc_id, text: [(doc_id, *judge(text, ratios.value, threshold))],
                    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                    "n_repeat_words bigint, base_failed boolean, kept boolean, score double, worst_window double")


def keep_good(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))
    at = docs.columns.index("text")

    def passing(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(source):
            kept = [judge(t.encode() if t else None, ratios.value, threshold)[6]
                    for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    return labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, judged against those labelled as good."""
    return quality_verdicts(table(spark, folder, "documents"), trusted_documents(table(spark, folder, "labels")))
