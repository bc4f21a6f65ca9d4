"""Secret scan: find credentials in texts and sort out look-alikes with a random forest.

Long unbroken strings are candidates, and so is whatever is assigned to a credential's name or
stands as the password in a URL, whatever its characters. The forest judges each by its length, its character
transitions, how much of it ordinary words cover, the path it stands under and the words
before it. It is trained on labelled findings: reviewed ones where a team has them,
otherwise those that strict rules can label without doubt.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import broadcast_if_small, in_slices, limit_batches, map_rows, stored, table, text_key

#: A string that could be a credential: 16 or more characters of the usual encodings. It may follow an equals sign.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}={0,2}(?![A-Za-z0-9+/_=\-])")
#: What names a credential before a sign of assignment, and the eight or more characters assigned to it.
NAME = re.compile(r"""(?:key|token|secret|passw(?:or)?d|pwd|credentials?)["']?\s*$""", re.I)
VALUE = re.compile(r"""\s{0,8}["']?([^\s"'<>,;&]{7,}[^\s"'<>,;&.)])""")
#: The password in ``scheme://user:password@host``.
URL_PASSWORD = re.compile(r"://[^\s:/@]{1,64}:([^\s/@]{4,})@")
CREDENTIAL_WORD = re.compile(r"(?i)(?:api|auth|access|private)?[_\-]?(?:key|token|secret|passw(?:or)?d|pwd|credentials?)\b|://[^\s:/@]+:$")
ASSIGNMENT = re.compile(r"""[:=]\s*["']?$""")
PLACEHOLDER = re.compile(r"(?i)example|dummy|sample|placeholder|changeme|your[_\-]|xxxx|(.)\1{7}")
TEST_PATH = re.compile(r"(?i)\b(?:tests?|docs?|examples?|samples?|mocks?|fixtures?)\b")
CONTEXT_CHARS = 60

FEATURES = ["length", "switches", "digits", "entropy", "surprise", "dictionary", "test_path",
            "credential_word", "assigned", "placeholder"]
#: Frequent words that make up the dictionary.
DICTIONARY_WORDS = 20_000
#: Labelled findings the forest is trained on, at most.
MAX_FINDINGS = 20_000
TREES, DEPTH = 30, 6


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent lower-case words of four to eight letters, counted over all texts."""
    limit_batches(docs.sparkSession)
    word = re.compile(r"(?<![^\s])[a-z]{4,8}(?![^\s.,;:!?])")

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in in_slices(source):
            for text in batch.column(0).to_pylist():
                counts.update(word.findall(text or ""))
            if len(counts) > 1 << 17:  # hand over part of the sums, so that they fit in memory
                yield sums(counts)
                counts.clear()
        yield sums(counts)

    def sums(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    counts = docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r[0] for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def describe(value: str, before: str, path: str, words: frozenset[str], pairs: dict[str, float]) -> list[float]:
    """The features of one candidate, in the order of FEATURES.

    ``pairs`` holds the log probability of letter pairs in dictionary words.
    """
    kinds = list(map(_kind, value))
    lower, n = value.lower(), len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    least = pairs[""]
    surprise = -sum(pairs.get(lower[i:i + 2], least) for i in range(n - 1)) / (n - 1)
    covered = at = 0
    while at < n:
        found = next((k for k in range(8, 3, -1) if lower[at:at + k] in words and at + k <= n), 0)
        covered += found
        at += found or 1
    return [float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / (n - 1), kinds.count(2) / n, entropy, surprise,
            covered / n, float(bool(TEST_PATH.search(path))), float(bool(CREDENTIAL_WORD.search(before))),
            float(bool(ASSIGNMENT.search(before))), float(bool(PLACEHOLDER.search(value)))]


def letter_pairs(words: list[str]) -> dict[str, float]:
    counts = Counter(w[i:i + 2] for w in words for i in range(len(w) - 1))
    total = sum(counts.values()) + 1
    return {"": math.log(1 / (2 * total))} | {p: math.log(n / total) for p, n in counts.items()}


def named_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value that is assigned to a credential's name."""
    end = 0
    for sign in re.finditer("[:=]", text):
        at = sign.start()
        if at >= end and NAME.search(text[max(0, at - 20):at]) and (value := VALUE.match(text, at + 1)):
            end = value.end()
            yield value.span(1)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order and without overlaps; those that overlap count as one."""
    spans: list[tuple[int, int]] = []
    for start, end in heapq.merge(named_values(text), (m.span(1) for m in URL_PASSWORD.finditer(text)),
                                  (m.span() for m in CANDIDATE.finditer(text))):
        if spans and start < spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Every candidate string of ``docs``: text key, ``doc_id``, ``start``, ``length`` and features.

    ``path_column`` names the column with the path or source a text comes from. Null and
    empty texts have no candidates; repeated rows have theirs each time.
    """
    words = dictionary(docs)
    shared = docs.sparkSession.sparkContext.broadcast((frozenset(words), letter_pairs(words)))

    def found(k1: int, k2: int, doc_id: int, path: str | None, text: str | None) -> Iterator[tuple]:
        known, pairs = shared.value
        for start, end in candidate_spans(text or ""):
            before = text[max(0, start - CONTEXT_CHARS):start]
            yield k1, k2, doc_id, start, end - start, *describe(text[start:end], before, path or "", known, pairs)

    path = F.col(path_column).cast("string") if path_column else F.lit(None).cast("string")
    return map_rows(docs.select(*text_key("text"), "doc_id", path.alias("_path"), "text"), found,
                    "_k1 bigint, _k2 bigint, doc_id bigint, start bigint, length_ bigint, "
                    + ", ".join(f"{f} double" for f in FEATURES))


def certain_findings(found: DataFrame) -> DataFrame:
    """Candidates that need no review, with ``label``: 1 for secrets, 0 for look-alikes.

    A random-looking value assigned to a credential's name is a secret. Strings made of
    ordinary letter sequences, without digits or with a placeholder in them are not, nor are plain words
    that follow such a name, as in "the key: patience".
    """
    random = (F.col("digits") >= 0.15) & (F.col("entropy") >= 3) & (F.col("dictionary") < 0.3)
    secret = random & (F.col("credential_word") == 1) & (F.col("assigned") == 1) & (F.col("placeholder") == 0)
    word = F.col("switches") * (F.col("length") - 1) < 1.5  # at most a capital first letter, or a sign at the end
    harmless = (F.col("placeholder") == 1) | ((F.col("digits") == 0) & ((F.col("assigned") == 0) | word))
    return (found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).filter("label is not null"))


def scan(found: DataFrame, labelled: DataFrame, max_findings: int = MAX_FINDINGS, threshold: float = 0.5) -> DataFrame:
    """The candidates judged to be secrets, with their ``probability``.

    ``labelled`` has the feature columns and ``label``. Up to half of ``max_findings`` are
    taken of each label, by smallest hash. If only one label occurs it decides for all;
    without labelled findings nothing is reported.
    """
    order = F.xxhash64("_k1", "start")
    sample = stored(labelled.filter("label = 1").orderBy(order).limit(max_findings // 2).union(
        labelled.filter("label = 0").orderBy(order).limit(max_findings // 2)), "secrets")
    kinds = [r[0] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return found.withColumn("probability", F.lit(kinds[0] if kinds else 0.0)).filter(F.col("probability") >= threshold)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(vectors.transform(sample))
    return (forest.transform(vectors.transform(found))
            .withColumn("probability", vector_to_array("probability")[1]).filter(F.col("probability") >= threshold)
            .select(*found.columns, "probability"))


def find_secrets(docs: DataFrame, path_column: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """(text key, doc_id, start, length, probability) of every secret in ``docs``; offsets in characters."""
    found = stored(candidates(docs, path_column), "secrets")
    secrets = scan(found, certain_findings(found) if labelled is None else labelled)
    return secrets.select("_k1", "_k2", "doc_id", "start", F.col("length_").alias("length"), "probability")


def mask_secrets(docs: DataFrame, path_column: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """All rows of ``docs`` with every secret overwritten by asterisks of the same length."""
    spans = stored(find_secrets(docs, path_column, labelled).select("_k1", "_k2", "start", "length").distinct()
                   .groupBy("_k1", "_k2").agg(F.collect_list(F.struct("start", "length")).alias("_spans")), "secrets")
    k1, k2 = text_key("text")
    joined = docs.join(broadcast_if_small(spans), (k1 == spans._k1) & (k2 == spans._k2), "left")
    masked = F.aggregate("_spans", F.col("text"), lambda text, s: F.overlay(
        text, F.repeat(F.lit("*"), s.length.cast("int")), (s.start + 1).cast("int"), s.length.cast("int")))
    return joined.withColumn("text", F.coalesce(masked, "text")).select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in the documents, and how sure the forest is of each."""
    found = find_secrets(table(spark, folder, "documents"), "source")
    return found.select("doc_id", "start", "length", "probability")
