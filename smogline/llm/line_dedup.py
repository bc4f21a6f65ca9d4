"""Repeated lines: keep the first occurrence across the corpus and cut the others.

Lines are normalised and hashed; the digests are grouped over all documents, the earliest
occurrence by rank stays, and every other one is removed with its original offsets kept.
The sentences of longer lines are hashed too, so that a passage repeated inside a line goes.
Short lines such as headings, dates or braces repeat by chance: they go only as part of a
longer repeated run.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import map_rows, stored, table

#: Shorter sentences inside a line are not compared; in UTF-8 bytes, which suits scripts without spaces.
MIN_SENTENCE_BYTES = 40
#: Neighbouring repeated lines and sentences are cut when they have this many bytes together.
MIN_RUN_BYTES = 100
#: Combining marks belong to words: in many scripts they are the vowels. Rarer scripts, beyond U+FFFF, count as a
#: whole, because a pattern that lists their marks one by one is four times slower.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c).startswith("M"))
_LETTER = rf"\w{_MARKS}\U00010000-\U0001EFFF"
#: Punctuation that says nothing about a line where a word or the line ends; elsewhere it may be a decimal point or part of code.
_STOPS = ".,;:!?…。！？，、；："
_QUOTES = "\"'“”‘’«»„"
_WORD = re.compile(rf"[{_LETTER}]+|[^\s{_LETTER}{_STOPS}{_QUOTES}]|[{_STOPS}](?=[^\s{_STOPS}{_QUOTES}])")
_SENTENCE_END = re.compile(r"""[.!?…]["')\]»”’]*\s+|[。！？]["')\]」』”’]*\s*""")


def digest(text: str) -> tuple[int, int]:
    """128-bit digest of words, signs and operators; case, spacing, quotes and closing punctuation do not count.

    A line of these alone counts as it is.
    """
    number = xxhash.xxh3_128_intdigest((" ".join(_WORD.findall(text.lower())) or text.strip()).encode())
    return (number >> 64) - (1 << 63), (number & (1 << 64) - 1) - (1 << 63)


def line_digests(text: str | None) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, digest, digest) of each line that isn't blank, and of each longer sentence inside one."""
    start = 0
    for line in (text or "").split("\n"):
        end = start + len(line)
        if line and not line.isspace():
            whole = digest(line)
            yield start, end, *whole
            ends = [m.end() for m in _SENTENCE_END.finditer(line)]
            if ends and ends != [len(line)]:
                for a, b in zip([0, *ends], [*ends, len(line)]):
                    # a sentence with all words of its line is not a second occurrence
                    if len(line[a:b].encode()) >= MIN_SENTENCE_BYTES and (part := digest(line[a:b])) != whole:
                        yield start + a, start + b, *part
        start = end + 1


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end, first_id, first_start) of every line or sentence that occurred earlier.

    They rank by (doc_id, start). Rows without an id rank last; offsets are in characters.
    Rows equal in id and position count as one occurrence. Null and empty texts have no lines.
    """
    lines = stored(map_rows(docs.select("doc_id", F.xxhash64("text"), "text"),
                            lambda doc_id, text_hash, text: [(doc_id, text_hash, *x) for x in line_digests(text)],
                            "doc_id bigint, text_hash bigint, start bigint, end bigint, h1 bigint, h2 bigint"), "line-dedup")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
    first = (lines.groupBy("h1", "h2").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("h1", "h2", F.col("first.doc_id").alias("first_id"),
                                     F.col("first.start").alias("first_start")))
    return (lines.join(first, ["h1", "h2"])
            .filter(~(F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("start") == F.col("first_start"))))
            .select("doc_id", "text_hash", "start", "end", "first_id", "first_start"))


def long_runs(text: str, starts: list[int], ends: list[int]) -> list[list[int]]:
    """The repeated spans, merged where they touch, of runs with at least ``MIN_RUN_BYTES``.

    Gaps shorter than the shortest sentence that is compared do not end a run; their text stays.
    """
    spans: list[list[int]] = []
    for a, b in zip(starts, ends):
        if spans and a <= spans[-1][1]:  # sentences of one line, or of a line that goes as a whole
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    kept: list[list[int]] = []
    run: list[list[int]] = []
    for span in [*spans, None]:
        if run and (span is None or len(text[run[-1][1]:span[0]].encode()) >= MIN_SENTENCE_BYTES):
            if sum(len(text[a:b].encode()) for a, b in run) >= MIN_RUN_BYTES:
                kept += run
            run = []
        run.append(span)
    return kept


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` rows as (doc_id, text, removed): the text left and the [start, end) spans cut from the original.

    Rows that share an id are each cut by their own text; rows without an id stay whole.
    """
    spans = (repeated_lines(docs).filter("doc_id is not null").groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed")))

    def cut(doc_id: int, text: str | None, starts: list[int] | None, ends: list[int] | None) -> list[tuple]:
        spans = long_runs(text, starts, ends) if text and starts else []
        if not spans:
            return [(doc_id, text, [], [])]
        kept, at = [], 0
        for a, b in spans:
            kept.append(text[at:a])
            whole_line = (a == 0 or text[a - 1:a] == "\n") and text[b:b + 1] == "\n"
            at = b + whole_line  # with the line break
        return [(doc_id, "".join(kept) + text[at:], *map(list, zip(*spans)))]

    joined = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(spans, ["doc_id", "text_hash"], "left")
    out = map_rows(joined.select("doc_id", "text", "removed.start", "removed.end"), cut,
                   "doc_id bigint, text string, starts array<bigint>, ends array<bigint>")
    return out.select("doc_id", "text", F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")).alias("removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and longer sentences that an earlier document, or an earlier place in it, already has."""
    return without_repeated_lines(table(spark, folder, "documents"))
