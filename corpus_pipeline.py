"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder), works on everything the stage before it kept, and
returns a DataFrame that is written as Parquet and read back for the next one. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.llm.common import stored, table
from smogline.llm.decontamination import without_benchmark
from smogline.llm.packing import pack_documents
from smogline.llm.quality import keep_good, trusted_documents
from smogline.llm.secrets import mask_secrets
from smogline.llm.simhash import keep_one_per_group
from smogline.llm.tokens import WORD_VOCABULARY, vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs, trusted_documents(table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials; every document stays."""
    return mask_secrets(docs, "source")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, vocabulary(WORD_VOCABULARY))


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("secret_scan", secret_scan), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns where each kept document is packed."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
