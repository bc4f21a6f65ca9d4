"""Reading CSV landing files into rows of raw cell text, one per data line.

Each file has a header, and files may order their columns differently, so cells are
matched to the header of their own file by name. Spark's CSV reader maps columns by
position once a schema is given, takes the header of one file for all, and reads a file
with line breaks inside quotes in one task. Here large files are cut into blocks that
many tasks read. A block alone cannot tell whether it begins inside quotes, so a first pass
counts its records for both cases. The counts of the blocks before it then settle the case
and the number of its first record, and a second pass numbers and joins the lines.

Quoted cells may hold commas, doubled quotes and line breaks. Cells keep their exact text,
padding included; an empty cell stays an empty string. A byte-order mark is not part of the
header. Lines end with LF or CR LF, and blank lines are skipped. A quote that is never closed
takes the rest of its file into one record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline import schema
from smogline.sources.sinks import stored

# A comma and the cell after it.
_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _cells(record: Column) -> Column:
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL), F.lit(1))
    return F.transform(found, lambda c: F.when(
        c.startswith('"') & c.endswith('"') & (F.length(c) > 1),
        F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def _count_records(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line of a block, in file order: its place, whether it begins inside quotes, and the
    records begun so far. ``closed`` holds if the block begins outside quotes, ``opened`` if inside."""
    block, at, quoted, closed, opened = None, 0, False, 0, 0
    for batch in source:
        n = batch.num_rows
        if not n:
            continue
        file, start = batch.column("file_name"), batch.column("block")
        new = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1]))
        cuts = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1), n]
        odd, blank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("odd", "blank"))
        parts = []
        for a, b in zip(cuts, cuts[1:]):
            if (here := (file[a].as_py(), start[a].as_py())) != block:
                block, at, quoted, closed, opened = here, 0, False, 0, 0
            after = (np.cumsum(odd[a:b]) + quoted) % 2 == 1
            before = after ^ odd[a:b]
            parts.append((at + np.arange(b - a), before, closed + np.cumsum(~before & ~blank[a:b]),
                          opened + np.cumsum(before & ~blank[a:b])))
            at, quoted, closed, opened = at + b - a, after[-1], parts[-1][2][-1], parts[-1][3][-1]
        added = [pa.array(np.concatenate(c)) for c in zip(*parts)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added],
                                         names=[*batch.schema.names, "at", "quoted", "closed", "opened"])


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, record, text) of every record, headers included; records count from 0 in each file."""
    text = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        (F.regexp_count(text, F.lit('"')) % 2 == 1).alias("odd"), text.isin("", "\r").alias("blank"), text.alias("text"))
    columns = "file_name string, block bigint, odd boolean, blank boolean, {}at bigint, quoted boolean, closed bigint, opened bigint"

    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.drop("text").mapInArrow(_count_records, columns.format("")).groupBy("file_name", "block")
              .agg(F.max("closed").alias("closed"), F.max("opened").alias("opened"), F.count_if("odd").alias("odd"))
              .withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1)
              .select("file_name", "block", "inside", F.coalesce(
                  F.sum(F.when(F.col("inside"), F.col("opened")).otherwise(F.col("closed"))).over(earlier), F.lit(0)).alias("first")))
    # a row for each block of a file, stored so that Spark knows its size when it plans the join
    numbered = (lines.mapInArrow(_count_records, columns.format("text string, "))
                .join(stored(blocks, "csv_blocks"), ["file_name", "block"])
                .withColumn("begins_inside", F.col("quoted") != F.col("inside"))
                .withColumn("ends_inside", F.col("begins_inside") != F.col("odd"))
                .withColumn("record", F.col("first") - 1 + F.when(F.col("inside"), F.col("opened")).otherwise(F.col("closed"))))
    whole = numbered.filter("not begins_inside and not ends_inside and not blank").select("file_name", "record", "text")
    # only records of several lines are grouped
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "text")))
    joined = (numbered.filter("begins_inside or ends_inside").groupBy("file_name", "record")
              .agg(F.array_join(F.transform(pieces, lambda p: p.text), "\n").alias("text")))
    return whole.unionByName(joined).withColumn("text", F.regexp_replace("text", r"\r\z", ""))


def read_landing_files(spark: SparkSession, path: str, fields: tuple[str, ...] = schema.FILE_FIELDS) -> DataFrame:
    """Rows of ``file_name``, zero-based ``row_no`` and each field's cell text, by header name.

    A field that the file's header lacks is null; one that a short line lacks is empty. The
    records are stored in the shared folder first, so reading the result again is cheap.
    """
    records = stored(_records(spark, path), "csv_records")
    headers = records.filter("record = 0").select("file_name", _cells(F.ltrim("text", F.lit("\ufeff"))).alias("header"))
    lines = (records.filter("record > 0").select("file_name", (F.col("record") - 1).alias("row_no"), _cells(F.col("text")).alias("cells"))
             .join(headers, "file_name"))

    def cell(field: str) -> Column:
        at = F.array_position("header", field).cast("int")
        return F.when(at > 0, F.coalesce(F.get("cells", at - 1), F.lit(""))).alias(field)

    return lines.select("file_name", "row_no", *[cell(f) for f in fields])
