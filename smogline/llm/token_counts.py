"""How many tokens every text has, without keeping the tokens.

Texts reach Python in Arrow batches of about equal bytes, whatever their lengths, and are cut
where a new token always starts. Each distinct part is encoded once by the tokeniser library,
again in batches of equal bytes, and only its length is remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogline.llm.common import limit_batches, table
from smogline.llm.text_parts import byte_batches, parts, slices_by_bytes
from smogline.llm.tokens import vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Tokens that a training sample may have.
LIMIT = 512
#: Characters encoded in one call, and characters of parts whose lengths a worker remembers.
CALL_SIZE = 1 << 18
REMEMBERED_SIZE = 1 << 23


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` does, for byte-level vocabularies."""

    def __init__(self, vocabulary_json: str, remembered: int = REMEMBERED_SIZE):
        # the library's own threads would compete with the other tasks of this machine
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.lengths: dict[str, int] = {}
        self.held = 0

    def _learn(self, new: list[str]) -> None:
        for batch in byte_batches(new, CALL_SIZE):
            found = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.lengths.update(zip(batch, map(len, found)))
            self.held += sum(map(len, batch))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        if self.held > self.remembered:
            self.lengths, self.held = {}, 0
        cut = []
        for text in texts:
            first, *rest = parts(text or "")
            cut.append([first, *(" " + part for part in rest)])
        self._learn(list({part: None for found in cut for part in found if part not in self.lengths}))
        return [sum(map(self.lengths.__getitem__, found)) for found in cut]


@lru_cache(maxsize=1)
def counter(vocabulary_json: str) -> TokenCounter:
    """This worker's counter, kept from task to task."""
    return TokenCounter(vocabulary_json)


def token_counts(docs: DataFrame, vocabulary_json: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty: no bytes and no tokens. Repeated rows and rows without an id
    are counted like any other. Special tokens written inside a text count as the library takes
    them by default, as one token.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value).count
        for batch in slices_by_bytes(source):
            doc_ids, texts = batch.columns
            yield pa.RecordBatch.from_arrays(
                [doc_ids.cast(pa.int64()), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(count(texts.to_pylist()), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counts = docs.select("doc_id", "text").mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it is too long for one training sample."""
    return token_counts(table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY))
