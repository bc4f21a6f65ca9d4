"""Helpers shared by the corpus operators: checked broadcasts, text keys and per-batch text maps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.sources.sinks import stored
from smogline.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


#: Rows of a few numbers each up to which a table is sent whole to every executor (tens of MB).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` (stored) marked for broadcasting when it has few ``rows``, so that the texts it is
    joined to need no shuffle; a larger table is joined by shuffling."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def text_key(text: Column | str) -> list[Column]:
    """A 128-bit key of a text as two columns, for joining results back to every row that holds it.

    Rows without an id, or with a repeated one, are then still told apart by their text.
    """
    return [F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2")]


def limit_batches(spark: SparkSession, rows: int = 512) -> None:
    """Send texts to Python a few hundred at a time: Spark's default of 10,000 suits short rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def in_slices(source: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to a few hundred rows, so that a worker holds few texts as Python objects."""
    for batch in source:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_rows(df: DataFrame, rows: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``rows(*values)`` to every row of ``df`` in Arrow batches; it yields output tuples."""
    limit_batches(df.sparkSession)
    empty = df.sparkSession.createDataFrame([], schema)
    arrow = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in empty.schema])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(source):
            out = [r for values in zip(*(c.to_pylist() for c in batch.columns)) for r in rows(*values)]
            columns = list(zip(*out)) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)

    return df.mapInArrow(batches, empty.schema)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
            "string": pa.string(), "binary": pa.binary()}[name]
