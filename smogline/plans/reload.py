"""Starting the stored tables over: every landing file is loaded again from its first line.

The new tables are filled beside the old ones and published in one snapshot when all files are
loaded, so readers never see empty or half-filled tables. A reload that was stopped continues
with the chunks that were not stored yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.plans import files as Fp
from smogline.session import pin_utc, run_dir
from smogline.sources import catalog, sinks
from smogline.sources.snapshots import Part, Snapshots
from smogline.sources.tables import FILES, completed_parts, read_table

OFFSETS = "id bigint, file_name string, last_row bigint, updated_at timestamp"
IDS = "file_name string, row_no bigint"


def reset_and_reload(files: DataFrame, tables: Snapshots, round_chunks: int = Fp.ROUND_CHUNKS) -> int:
    """Load all lines of ``files`` into new raw, cleaned, quarantine and offset tables; returns their snapshot's number."""
    spark, latest = files.sparkSession, tables.latest()
    number = 0 if latest is None else latest + 1
    folder = f"reload-{number}"
    target = f"{tables.root}/{folder}"
    # every table has its stored types, also while or where nothing is loaded
    types = {"raw": f"{IDS}, {catalog.raw_columns()}", "cleaned": f"{IDS}, {catalog.cleaned_columns()}",
             "quarantine": f"{IDS}, target string, reason string, field string"}
    for name, columns in types.items():
        sinks.write_load(spark.createDataFrame([], columns), f"{target}/{name}", "created")
    start = spark.createDataFrame([], OFFSETS)
    Fp.deliver_in_rounds(files, start, f"{target}/load_offsets",
                         lambda n, lines: Fp.load_files(lines, target, f"{Fp.ROUND}-{n}", offsets=start), round_chunks)
    last = completed_parts(spark, f"{target}/load_offsets", Fp.ROUND)[-1]
    parts = [Part(name, f"{folder}/{name}") for name in types]
    if not tables.publish(number, [*parts, Part("load_offsets", f"{folder}/load_offsets/{Fp.ROUND}={last}")]):
        raise RuntimeError(f"another load has changed {tables.root}")
    return number


def load_account(files: DataFrame, tables: Snapshots) -> DataFrame:
    """Per landing file, what the stored tables hold of its lines."""
    def rows(name: str, condition: str, *columns: str) -> DataFrame:
        counts = [F.count(F.when(F.expr(condition.format(c)), 1)).alias(c) for c in columns]
        return tables.read(name).groupBy("file_name").agg(*counts)

    lines = files.groupBy("file_name").agg(F.count("*").alias("lines"))
    found = lines.join(rows("raw", "true", "raw_stored"), "file_name", "left")
    found = found.join(rows("cleaned", "true", "cleaned_stored"), "file_name", "left")
    found = found.join(rows("quarantine", "concat(target, '_rejected') = '{}'", "raw_rejected", "cleaned_rejected"), "file_name", "left")
    counts = found.na.fill(0).join(tables.read("load_offsets").select("file_name", "last_row"), "file_name", "left")
    return counts.select("file_name", "lines", (F.col("raw_stored") + F.col("raw_rejected")).alias("after_dedup"),
                         "raw_stored", "raw_rejected", "cleaned_stored", "cleaned_rejected", "last_row")


def reset_and_reload_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the stored tables, load all landing files again and account for each file."""
    pin_utc(spark)
    files, tables = read_table(spark, folder, FILES), Snapshots(spark, run_dir(spark, "reset_and_reload_tables"))
    reset_and_reload(files, tables)
    return load_account(files, tables)
