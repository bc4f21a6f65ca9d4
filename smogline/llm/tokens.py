"""Tokenising whole texts with a given vocabulary file, fast enough for whole corpora."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
#: Distinct units remembered by each worker, about 200 bytes each. Workers live on after a job, so this memory is
#: missing to all later jobs of the executor too.
REMEMBERED = 1 << 18
#: Printable ASCII without the apostrophe and "<" (contractions, special tokens) and Latin-1
#: letters. Words of these alone split into letter runs, single digits and runs of other characters.
_PLAIN = "!-&(-;=-~À-ÖØ-öø-ÿ"
_UNIT = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ ]+")
#: The rest of a word from its first other character on.
_OTHER = re.compile(f"[^{_PLAIN} ][^ ]*")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The contents of a vocabulary file in ``folder`` (by default the one TOKENIZER_DIR names).

    It is read where the job starts and travels with the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def encoder(vocabulary_json: str) -> Encoder:
    """This worker's encoder, kept from task to task."""
    return Encoder(vocabulary_json)


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def units(text: str) -> list[str]:
    """The parts of a text that are tokenised independently: lower-case parts of plain words, other words whole."""
    text = text.replace("\n", " ")
    found, at = [], 0
    for m in _OTHER.finditer(text):
        begin = max(at, text.rfind(" ", at, m.start()) + 1)
        found += _UNIT.findall(text[at:begin].lower())
        found.append(text[begin:m.end()])
        at = m.end()
    return found + _UNIT.findall(text[at:].lower())


class Encoder:
    """Token ids of texts for vocabularies that drop white space and mark word ends (``</w>``).

    Such vocabularies never merge across white space, so a text's ids are those of its units
    in order, and the ids of each distinct unit are remembered.
    """

    def __init__(self, vocabulary_json: str):
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.ids = np.empty(0, np.uint32)
        self.starts, self.lengths = np.empty((2, 0), np.int64)  # of each unit's ids

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of ``new``, the units numbered last."""
        whole = np.array([bool(_OTHER.search(u)) for u in new])
        # one call encodes all parts of plain words, as each ends with its only word end
        parts = np.array(self._encode([" ".join(u for u, w in zip(new, whole) if not w)])[0], np.uint32)
        others = self._encode([u for u, w in zip(new, whole) if w])
        lengths = np.concatenate([np.diff(np.flatnonzero(self.last[parts]), prepend=-1), [len(o) for o in others]]).astype(np.int64)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        place = np.argsort(np.argsort(whole, kind="stable"))
        self.starts = np.append(self.starts, starts[place])
        self.lengths = np.append(self.lengths, lengths[place])
        self.ids = np.concatenate([self.ids, parts, *(np.array(o, np.uint32) for o in others)])

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        numbers = [np.fromiter(map(number, units(t or "")), np.int64) for t in texts]
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        return [self._gather(n) for n in numbers]

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        starts, lengths = self.starts[numbers], self.lengths[numbers]
        ends = np.cumsum(lengths)
        if not len(ends) or not ends[-1]:
            return np.empty(0, np.uint32)
        return self.ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]
