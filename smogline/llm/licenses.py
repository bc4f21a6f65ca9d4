"""License scan: find licence notices by their rare words.

An index lists where each template has the words of its mandatory phrases. The rarest of them
that a text has vote for the places where a template would have to begin; places with enough agreement are
verified by the template's mandatory phrases, and scored by the share of its words found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import in_slices, limit_batches, map_rows, table


class Template(NamedTuple):
    label: str
    text: str
    #: Phrases that must stand at the place the template gives them.
    required: tuple[str, ...]


#: Phrases whose every occurrence is reported; all their words are mandatory.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Standard notices, as their authors ask for them to be written.
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", ("permission is hereby granted free of charge",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3",
             ("gnu general public license version 3",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license v 2 0",)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Template("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    Template("apache-2.0", "apache license 2 0", ("apache license 2 0",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", ("permission to use copy modify and or distribute this software for any purpose",)),
    Template("cc0-1.0", "cc0 1 0 universal", ("cc0 1 0",)),
    *(Template(f"{short}-{version}.0", f"under the terms of the {notice}", (notice,))
      for short, name, version in (("gpl", "general", 2), ("gpl", "general", 3), ("lgpl", "lesser general", 3), ("agpl", "affero general", 3))
      for notice in (f"gnu {name} public license as published by the free software foundation either version {version} of the license",)),
    *(Template(f"cc-{short}-4.0", f"creative commons {name} 4 0", (f"creative commons {name} 4 0",))
      for short, long in (("by", "attribution"), ("by-sa", "attribution sharealike"), ("by-nc", "attribution noncommercial"))
      for name in (long, f"{long} international", f"{long} license")),
    # one-line identifiers at the top of source files
    *(Template(label, f"spdx license identifier {name}", (f"spdx license identifier {name}",))
      for label, name in (("apache-2.0", "apache 2 0"), ("mit", "mit"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("isc", "isc"),
                          ("gpl-2.0", "gpl 2 0"), ("gpl-3.0", "gpl 3 0"), ("lgpl-3.0", "lgpl 3 0"), ("agpl-3.0", "agpl 3 0"),
                          ("mpl-2.0", "mpl 2 0"), ("cc0-1.0", "cc0 1 0"), ("cc-by-4.0", "cc by 4 0"))),
)
#: Rarest mandatory words of each notice that are looked up, and how many must agree on its place.
RARE_WORDS, AGREEING = 4, 2

_NO_WORD = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_TO_WORDS = bytes.maketrans(_NO_WORD + bytes(range(0x41, 0x5B)), b" " * len(_NO_WORD) + bytes(range(0x61, 0x7B)))


def words_of(data: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters and digits and of non-ASCII characters."""
    return (data or b"").translate(_TO_WORDS).split()


def word_weights(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency, over all texts, of every word that a template uses."""
    limit_batches(docs.sparkSession)
    vocabulary = {w for t in (*PHRASES, *(t.text for t in TEMPLATES)) for w in t.encode().split()}

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        n = 0
        for batch in in_slices(source):
            for data in batch.column(0).to_pylist():
                seen.update(vocabulary.intersection(words_of(data)))
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([b"", *seen], pa.binary()), pa.array([n, *seen.values()], pa.int64())],
                                         names=["word", "n"])

    counts = {bytes(w): n for w, n in docs.select(F.col("text").cast("binary")).mapInArrow(
        counted, "word binary, n bigint").groupBy("word").agg(F.sum("n")).collect()}
    total = counts.get(b"", 0) or 1
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


class Index:
    """Postings from rare words to (template, position), and the checks that follow a vote."""

    def __init__(self, weights: dict[bytes, float]):
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.templates: list[tuple[str, list[bytes], int, list[tuple[int, list[bytes]]], bool]] = []
        for phrase, label in PHRASES.items():
            self._add(label, phrase, (phrase,), weights, 1, True)
        for t in TEMPLATES:
            self._add(t.label, t.text, t.required, weights, RARE_WORDS, False)

    def _add(self, label: str, text: str, required: tuple[str, ...], weights: dict[bytes, float],
             rare: int, base: bool) -> None:
        words = text.encode().split()
        phrases = []
        for phrase in required:
            wanted = phrase.encode().split()
            at = next(i for i in range(len(words)) if words[i:i + len(wanted)] == wanted)
            phrases.append((at, wanted))
        # a text without all mandatory words cannot match, so the rarest of them are the rarest in every text that can
        mandatory = {at + k for at, wanted in phrases for k in range(len(wanted))}
        chosen = sorted(mandatory, key=lambda i: (-weights[words[i]], i))[:rare]
        for i in chosen:
            self.postings[words[i]].append((len(self.templates), i))
        self.templates.append((label, words, min(AGREEING, len(chosen)), phrases, base))

    def matches(self, words: list[bytes]) -> Iterator[tuple[str, int, int, float, bool]]:
        """(label, first word, last word, score, whether a phrase) of every verified place in a text."""
        votes: Counter[tuple[int, int]] = Counter()
        for word in self.postings.keys() & set(words):
            at = -1
            for _ in range(words.count(word)):
                at = words.index(word, at + 1)
                votes.update((t, at - i) for t, i in self.postings[word])
        for (t, start), n in votes.items():
            label, wanted, least, phrases, base = self.templates[t]
            if n >= least and all(start + at >= 0 and words[start + at:start + at + len(p)] == p for at, p in phrases):
                there = range(max(0, start), min(len(words), start + len(wanted)))
                score = sum(words[i] == wanted[i - start] for i in there) / len(wanted)
                yield label, there[0], there[-1], score, base


def scan(data: bytes | None, index: Index) -> tuple:
    words = words_of(data)
    found = list(index.matches(words))
    phrases = [m for m in found if m[4]]
    starts = [m[1] for m in phrases]
    return (len(words), len(phrases), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({m[0] for m in phrases})), ",".join(sorted({m[0] for m in found})),
            max((m[3] for m in found), default=0.0))


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how many licence phrases it has, where, and which licences it names.

    ``first_word`` and ``last_word`` are where the first and last phrase start; both are
    null without one. ``score`` is the share of the best notice that is there. Null and
    empty texts have no words and no labels.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(word_weights(docs)))
    return map_rows(docs.select("doc_id", F.col("text").cast("binary")),
                    lambda doc_id, data: [(doc_id, *scan(data, index.value))],
                    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                    "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    return license_notices(table(spark, folder, "documents"))
