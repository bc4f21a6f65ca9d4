"""Texts cut where every tokeniser starts a new token, so that equal parts are tokenised once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: A single space between two other characters. Byte-level vocabularies start a token with it, and
#: piece vocabularies have no piece with a space after another character.
_GAP = re.compile(r" (?=\S)(?<=\S )")


def parts(text: str) -> list[str]:
    """The parts of ``text``, which single spaces join again. A text without such a space is one part."""
    return _GAP.split(text)


def byte_batches(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """``texts`` in lists of about ``size`` characters; a longer text is alone in its list or ends one."""
    batch, held = [], 0
    for text in texts:
        batch.append(text)
        held += len(text)
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def slices_by_bytes(source: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``size`` bytes of text, or a single longer text."""
    for batch in source:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        begin = held = 0
        for at, length in enumerate(lengths):
            if held and held + length > size:
                yield batch.slice(begin, at - begin)
                begin, held = at, 0
            held += length
        if begin < batch.num_rows:
            yield batch.slice(begin)
