"""Session settings and the shared folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
#: Java never compiles a method with more bytes of code than this; it interprets it, many times slower.
COMPILED_METHOD_BYTES = 8000


def build_session(master: str | None = None, app: str = "smogline", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no web UI.

    The master and the number of shuffle partitions stay as the cluster sets them unless given.
    """
    builder = (SparkSession.builder.appName(app)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.python.sql.dataFrameDebugging.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Times in the data carry no zone and are UTC; days and hours are UTC days and hours."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark splits the code for wide rows into methods that Java compiles.

    By default Spark puts a step with dozens of column expressions into one method of up to 65,535 bytes.
    """
    before = spark.conf.get(METHOD_LIMIT_CONF, None)
    spark.conf.set(METHOD_LIMIT_CONF, str(min(int(before or COMPILED_METHOD_BYTES), COMPILED_METHOD_BYTES)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(METHOD_LIMIT_CONF)
        else:
            spark.conf.set(METHOD_LIMIT_CONF, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output (``spark.checkpoint.dir``).

    On a cluster this must be set to a folder every executor can reach. Only a local
    session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="smogline-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)
