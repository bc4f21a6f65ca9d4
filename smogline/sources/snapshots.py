"""Parquet tables that change together.

A snapshot is a short list of the folders that make up each table at one moment. It is
published by renaming one finished file into place, so readers see all of a change or
nothing of it, and two writers cannot publish the same number. Folders of earlier snapshots
stay where they are, so a reader that has opened one can finish.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.sources.tables import hadoop_path, path_exists


#: Tasks that write one day of a table, and files that it then has.
DAY_FILES = 4


class Part(NamedTuple):
    """A folder of ``table``, relative to the root; ``key`` says what it holds, such as a day."""
    table: str
    folder: str
    key: str = ""
    level: int = 0


class Snapshots:
    """The published snapshots of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _file(self, number: int) -> str:
        return os.path.join(self.root, "_snapshots", f"{number}.json")

    def latest(self) -> int | None:
        """The highest published number."""
        folder = os.path.dirname(self._file(0))
        if not path_exists(self.spark, folder):
            return None
        path, fs = hadoop_path(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return max((int(n[:-5]) for n in names if n.endswith(".json")), default=None)

    def parts(self, number: int | None = None) -> list[Part]:
        """The folders of snapshot ``number``, or of the latest; none before the first."""
        number = self.latest() if number is None else number
        if number is None:
            return []
        path, fs = hadoop_path(self.spark, self._file(number))
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [Part(*row) for row in json.loads(text)]

    def publish(self, number: int, parts: list[Part]) -> bool:
        """Make ``parts`` snapshot ``number``; false if that number is already taken."""
        path, fs = hadoop_path(self.spark, self._file(number))
        draft, _ = hadoop_path(self.spark, f"{self._file(number)}.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        return not fs.exists(path) and bool(fs.rename(draft, path))

    def read(self, table: str, parts: list[Part] | None = None) -> DataFrame:
        """The rows of ``table`` in the latest snapshot, or in the given ``parts``; its folders' names become columns."""
        folders = [os.path.join(self.root, p.folder) for p in (self.parts() if parts is None else parts) if p.table == table]
        base = os.path.join(self.root, table)
        reader = self.spark.read.option("basePath", base) if all(f.startswith(f"{base}/") for f in folders) else self.spark.read
        return reader.parquet(*folders)

    def write_days(self, rows: DataFrame, table: str, load: str, spread: str) -> list[Part]:
        """Write ``rows`` apart by their date column ``day`` and return one part for each day that has rows.

        Rows of one day are dealt to several tasks by the column ``spread``.
        """
        folder = f"{table}/load={load}"
        (rows.repartition("day", F.pmod(F.xxhash64(spread), F.lit(DAY_FILES))).write.mode("overwrite")
         .partitionBy("day").parquet(os.path.join(self.root, folder)))
        path, fs = hadoop_path(self.spark, os.path.join(self.root, folder))
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [Part(table, f"{folder}/{name}", name) for name in names if name.startswith("day=")]

    def read_days(self, table: str, parts: list[Part], days: set[str] | None, columns: str) -> DataFrame:
        """The rows of ``table`` on the given days (``day=...``), or on all, with their ``day``; maybe none."""
        wanted = [p for p in parts if p.table == table and (days is None or p.key in days)]
        if not wanted:
            return self.spark.createDataFrame([], f"{columns}, day date")
        return self.read(table, wanted).drop("load")


def replace_days(parts: list[Part], table: str, days: set[str], new: list[Part]) -> list[Part]:
    """``parts`` with those of ``table`` on the given days exchanged for ``new``."""
    return [p for p in parts if p.table != table or p.key not in days] + new
