"""Writing tables so that a retried or restarted load never stores a row twice.

Each load writes its rows to a ``load_id`` folder of its own: writing the same load again
replaces that folder, also when the retry has no rows, instead of appending a second copy. A small log table records which loads are complete, so a retry after a
success can be skipped outright.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.session import run_dir
from smogline.sources.tables import read_parquet_or_empty

LOAD_COL = "load_id"
LOG_SCHEMA = T.StructType([T.StructField("target", T.StringType()),
                           T.StructField(LOAD_COL, T.StringType()),
                           T.StructField("rows", T.LongType()),
                           T.StructField("written_at", T.TimestampType())])


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder, with the given Parquet ``options``, and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and later
    steps share one result, whose size Spark knows when it plans a join.
    """
    path = run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write ``df`` as load ``load_id`` of the table at ``path``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{LOAD_COL}={load_id}")


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def completed_loads(spark: SparkSession, log_path: str) -> DataFrame:
    return read_parquet_or_empty(spark, log_path, LOG_SCHEMA)


def is_complete(spark: SparkSession, log_path: str, target: str, load_id: str) -> bool:
    done = completed_loads(spark, log_path).filter(
        (F.col("target") == target) & (F.col(LOAD_COL) == load_id))
    return not done.isEmpty()


def mark_complete(spark: SparkSession, log_path: str, target: str, load_id: str, rows: int) -> None:
    entry = spark.createDataFrame([(target, load_id, int(rows))], "target string, load_id string, rows bigint")
    append_rows(entry.withColumn("written_at", F.current_timestamp()), log_path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 1000, partitions: int | None = None) -> None:
    """Append to a database table over JDBC; the driver jar must be on the classpath."""
    out = df.repartition(partitions) if partitions else df
    (out.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**properties).mode("append").save())


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Read a database table, split into ranges of a numeric column when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()
