"""Kafka topic source and sink options.

The Spark Kafka connector (``spark-sql-kafka-0-10`` for Scala 2.13, matching the Spark
version) must be on the classpath to start these; building the readers and writers does
not need it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC = "aq-readings"


def starting_offsets(committed: list[tuple[str, int, int]], topic: str,
                     partitions: list[int] | None = None) -> str:
    """``startingOffsets`` JSON from committed (topic, partition, next_offset) rows.

    ``partitions`` lists the topic's partitions; those without a committed offset start
    at the earliest record (``-2``), as partitions added after a stop must.
    """
    parts = {str(p): int(o) for t, p, o in committed if t == topic}
    for p in partitions or []:
        parts.setdefault(str(p), -2)
    return json.dumps({topic: parts}) if parts else "earliest"


def kafka_stream(spark: SparkSession, servers: str, topic: str = TOPIC,
                 offsets: str = "earliest", max_per_trigger: int | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """The stream of one topic's records; records keep Kafka's partition and offset."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", offsets)
              .option("failOnDataLoss", "true"))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def publish(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Send one keyless message per row (its ``value`` text) to the topic."""
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
