"""Streaming jobs over the message records, run until everything available is consumed.

In production the stream comes from Kafka (``sources.kafka.kafka_stream``); here the
records are read as a file stream from the table folder, which gives the same
Kafka-shaped rows. Output tables live under a new folder in the shared checkpoint area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.session import pin_utc, run_dir
from smogline.sources.tables import MESSAGES, STREAM_OFFSETS, read_table
from smogline.streaming import consumer as C
from smogline.streaming.alerts import AlertFollower, current_alerts

#: Files of the message table taken into one micro-batch.
FILES_PER_TRIGGER = 1000
CLEANED_OUTPUT = ["partition", "offset", "last_updated_datetime", "station_name", "latitude", "longitude",
                  "pm2", "pm10", "no2", "so2", "co", "temperature", "humidity", "air_pressure", "air_index"]


def _consume(spark: SparkSession, folder: str, job: str, aggregates: bool = False, **options) -> C.Tables:
    pin_utc(spark)
    tables = C.Tables(run_dir(spark, job))
    # as a pattern, the table may be one file or a folder of many
    stream = C.message_stream(spark, f"{folder}/{MESSAGES}.parque[t]", FILES_PER_TRIGGER)
    C.run_consumer(spark, stream, tables, aggregates=aggregates, **options)
    return tables


def stream_readings_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the message stream into raw, cleaned and quarantine tables; return the cleaned table."""
    tables = _consume(spark, folder, "stream_readings_to_tables")
    return C.read_output(spark, tables, "cleaned").select(*CLEANED_OUTPUT)


def hourly_station_means_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means per station kept up to date by the stream, late records included."""
    tables = _consume(spark, folder, "hourly_station_means_stream", aggregates=True)
    return C.hourly_means(C.read_output(spark, tables, "hourly_partials"))


def running_station_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station running totals of records received, stored and rejected."""
    tables = _consume(spark, folder, "running_station_counts_stream", aggregates=True)
    return C.station_totals(C.read_output(spark, tables, "station_partials"))


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per 100-record chunk, the consumer's counts of received, deduplicated, stored and refused readings.

    The metrics table also has the seconds from the start of the micro-batch until both tables were written.
    """
    return C.read_output(spark, _consume(spark, folder, "batch_metrics"), "metrics").drop("seconds")


def pollution_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """When each station's air index rose to the alert level, how high it went and when it cleared."""
    tables = _consume(spark, folder, "pollution_alerts_stream", follow=AlertFollower())
    return current_alerts(spark, tables)


def batch_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch processing seconds and rows per second of the stream consumer."""
    tables = _consume(spark, folder, "batch_throughput")
    return C.throughput(spark.read.parquet(tables.path("metrics")))


def unprocessed(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Records at or above each partition's committed offset; every record of other partitions."""
    marks = committed.select("topic", "partition", "next_offset").dropDuplicates(["topic", "partition"])
    joined = messages.join(marks, ["topic", "partition"], "left")
    return (joined.filter(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset"))


def resume_after_stop(spark: SparkSession, messages: DataFrame, committed: DataFrame,
                      tables: C.Tables) -> None:
    """Process the records not yet handled, write both tables, then commit new offsets."""
    todo = unprocessed(messages, committed)
    C.ReadingConsumer(spark, tables, aggregates=False).process(todo, 0, store_empty=True)
    done = (todo.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            .withColumn("committed_at", F.current_timestamp()))
    kept = committed.join(done.select("topic", "partition"), ["topic", "partition"], "left_anti")
    done.unionByName(kept.select("topic", "partition", "next_offset", "committed_at")).write.mode(
        "overwrite").parquet(tables.path("stream_offsets"))


def resume_stream_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restart at the committed offsets and clean exactly the records not yet processed."""
    pin_utc(spark)
    tables = C.Tables(run_dir(spark, "resume_stream_after_stop"))
    resume_after_stop(spark, read_table(spark, folder, MESSAGES), read_table(spark, folder, STREAM_OFFSETS), tables)
    return C.read_output(spark, tables, "cleaned").select(*CLEANED_OUTPUT)
