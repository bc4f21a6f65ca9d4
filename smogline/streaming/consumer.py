"""The streaming consumer: parse, dedup and clean each micro-batch into the stored tables.

Every micro-batch is handled by ``foreachBatch``, and every record is stored with the
micro-batch that brings it:

1. A chunk is cleaned as a whole. One that may still get records stays open: its records are
   kept, and the next micro-batch cleans them again together with what has come since. A chunk
   closes when it has 100 records or when its partition has passed it, so offsets that the
   topic does not have hold nothing up.
2. The raw table is written before the cleaned table; rows either table refuses go to a
   quarantine table with their reason.
3. When all tables are written, a snapshot names their folders (see ``sources.snapshots``).
   Readers take the rows of closed chunks from every folder and those of open chunks from the
   newest. A micro-batch that is repeated after its snapshot was published is skipped; one that
   failed before leaves nothing that readers see.
4. Folders of earlier micro-batches are merged in powers of ``merge_every``, so a snapshot names
   few, and the work for one micro-batch does not grow with the number before it.
5. Per-chunk counts and the time until both tables were written go to a metrics table; per
   (station, hour) and per-station partial sums feed the running aggregates, which also write
   the new totals of the groups that each micro-batch touched.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline import schema
from smogline.operators import checks, clean
from smogline.plans import messages as M
from smogline.session import compiled_methods
from smogline.sources import sinks
from smogline.sources.snapshots import Part, Snapshots

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
#: True for rows of chunks that a later micro-batch cleans again.
OPEN = "_open"
#: How far a partition may run ahead of records still to come. Kafka keeps a partition's order and
#: needs 0; files of messages may arrive in any order.
REORDERED = 10_000


@dataclass
class Tables:
    """Where the consumer keeps its tables, under one root folder."""
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def partition_tops(records: DataFrame) -> DataFrame:
    """The highest offset seen of each partition."""
    return records.groupBy("partition").agg(F.max("offset").alias("top"))


def tag_open_chunks(records: DataFrame, tops: DataFrame, reordered: int) -> DataFrame:
    """Mark the records of chunks with fewer than ``CHUNK_SIZE`` that their partition has not passed yet.

    Only the few open chunks are joined back, so the payloads need no shuffle.
    """
    chunk = F.expr(f"offset div {schema.CHUNK_SIZE}")
    passed = (F.col("_chunk") + 1) * schema.CHUNK_SIZE + reordered
    waiting = (records.groupBy("partition", chunk.alias("_chunk")).agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") < schema.CHUNK_SIZE).join(tops, "partition").filter(F.col("top") < passed)
               .select("partition", "_chunk", F.lit(True).alias("_waits")))
    return (records.withColumn("_chunk", chunk).join(waiting, ["partition", "_chunk"], "left")
            .withColumn(OPEN, F.col("_waits").isNotNull()).drop("_chunk", "_waits"))


def hourly_partials(stored: DataFrame) -> DataFrame:
    """Per station and hour: row count and exact sums and counts of the stored values."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in ("pm2", "pm10", "no2"):
        aggs += [F.sum(m).cast("decimal(38,2)").alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
    aggs += [F.sum("air_index").cast("decimal(38,0)").alias("air_index_sum"),
             F.count("air_index").alias("air_index_n")]
    return stored.groupBy(OPEN, "station_name", F.date_trunc("hour", "last_updated_datetime").alias("hour_start")).agg(*aggs)


def station_partials(cands: DataFrame) -> DataFrame:
    """Per station: records received, kept by dedup, stored and rejected; latest time seen.

    Every record of a dedup group shares its station and update time, so the survivors'
    ``dropped`` counts give the records received without decoding them again.
    """
    return (cands.filter(F.col("station_name").isNotNull()).groupBy(OPEN, "station_name")
            .agg((F.count(F.lit(1)) + F.sum("dropped")).cast("bigint").alias("received"),
                 F.count(F.lit(1)).alias("after_dedup"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("stored"),
                 F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
                 F.max("last_updated_datetime").alias("latest_update")))


def merge_rows(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial sums per key: counts and sums add up, latest times take the maximum."""
    kinds = dict(partials.dtypes)
    aggs = [F.max(c).alias(c) if c.startswith("latest_") else F.sum(c).cast(kinds[c]).alias(c)
            for c in partials.columns if c not in keys]
    return partials.groupBy(*keys).agg(*aggs)


#: Running aggregates: their partial sums' keys.
AGGREGATES = {"hourly": ["station_name", "hour_start"], "station": ["station_name"]}


class ReadingConsumer:
    """The ``foreachBatch`` handler writing raw, cleaned, quarantine and metrics tables."""

    def __init__(self, spark: SparkSession, tables: Tables, aggregates: bool = True,
                 on_invalid: str = "quarantine", merge_every: int = 50, reordered: int = REORDERED,
                 follow: Callable[[ReadingConsumer, int], list[Part]] | None = None):
        self.spark = spark
        self.tables = tables
        self.aggregates = aggregates
        self.on_invalid = on_invalid
        self.merge_every = merge_every
        self.reordered = reordered
        #: Called with the number of a written micro-batch; returns all folders of its snapshot, with those of further tables.
        self.follow = follow
        self.snapshots = Snapshots(spark, tables.root)
        self.last = self.snapshots.latest()
        self.parts = self.snapshots.parts(self.last)

    def rows(self, name: str, epoch: int | None, parts: list[Part]) -> DataFrame:
        """The rows of a table as of ``epoch``: those of closed chunks, and the open ones of the newest folder."""
        table = self.snapshots.read(name, parts)
        newest = F.col(sinks.LOAD_COL).cast("string") == str(epoch)
        return table.filter(~F.col(OPEN) | newest).drop(OPEN, sinks.LOAD_COL)

    def _write_part(self, df: DataFrame, name: str, load: str | int, level: int = 0) -> None:
        sinks.write_load(df, self.tables.path(name), str(load))
        self.parts.append(Part(name, f"{name}/{sinks.LOAD_COL}={load}", str(load), level))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.process(batch, epoch)

    def process(self, batch: DataFrame, epoch: int, store_empty: bool = False) -> None:
        """Store the records of ``batch`` as micro-batch ``epoch``, unless that was published already.

        Without records nothing is written, or with ``store_empty`` tables without rows.
        """
        started = time.time()
        if (self.last is not None and epoch <= self.last) or (not store_empty and batch.isEmpty()):
            return
        before, records = self.parts, batch.select(*MESSAGE_SCHEMA.fieldNames())
        tops = partition_tops(records)
        if self.last is not None:
            records = records.unionByName(self.snapshots.read("pending", before).drop(sinks.LOAD_COL))
            tops = (self.snapshots.read("tops", before).drop(sinks.LOAD_COL).unionByName(tops)
                    .groupBy("partition").agg(F.max("top").alias("top")))
        self.parts = [p for p in before if p.table not in ("pending", "tops")]
        try:
            self._write_part(tops, "tops", epoch)
            tops = self.snapshots.read("tops", self.parts).drop(sinks.LOAD_COL)
            tagged = tag_open_chunks(records, tops, self.reordered).persist()
            try:
                self._write_part(tagged.filter(OPEN).drop(OPEN), "pending", epoch)
                self._write(tagged, epoch, started)
            finally:
                tagged.unpersist()
            if self.follow:
                self.parts = self.follow(self, epoch)
            self._merge(epoch)
            if not self.snapshots.publish(epoch, self.parts):
                raise RuntimeError(f"another consumer has published micro-batch {epoch} of {self.tables.root}")
            self.last = epoch
        except BaseException:
            self.parts = before
            raise

    def _merge(self, epoch: int) -> None:
        """Merge each table's folders once there are ``merge_every`` of a level, into one of the next."""
        for name in sorted({p.table for p in self.parts if p.key.split("-")[0].isdigit() and p.table not in ("pending", "tops")}):
            level = 0
            while len(old := [p for p in self.parts if p.table == name and p.level == level and p.key != str(epoch)]) >= self.merge_every:
                rows = self.snapshots.read(name, old).filter(~F.col(OPEN)).drop(sinks.LOAD_COL)
                keys = AGGREGATES.get(name.removesuffix("_partials"))
                level += 1
                self.parts = [p for p in self.parts if p not in old]
                self._write_part(merge_rows(rows, [OPEN, *keys]) if keys else rows, name,
                                 f"{old[-1].key.split('-')[0]}-merged-{level}", level)

    def _emit(self, partials: DataFrame, name: str, finish: Callable[[DataFrame], DataFrame], epoch: int) -> None:
        """Store this micro-batch's partial sums, then the new totals of the groups it touched.

        Groups of chunks that were open before count as touched: their rows may have changed.
        """
        table, keys = f"{name}_partials", AGGREGATES[name]
        before = [p for p in self.parts if p.table == table]
        self._write_part(partials, table, epoch)
        now = self.snapshots.read(table, self.parts)
        latest = [str(epoch), str(self.last)] if before else [str(epoch)]
        touched = now.filter(F.col(sinks.LOAD_COL).cast("string").isin(latest)).select(*keys).distinct()
        totals = finish(self.rows(table, epoch, self.parts).join(touched, keys, "left_semi"))
        sinks.write_load(touched.join(totals, keys, "left"), self.tables.path(f"{name}_updates"), str(epoch))

    def _write(self, records: DataFrame, epoch: int, started: float) -> None:
        decoded = M.decode(records, carry=("timestamp", OPEN))
        deduped = M.deduplicate(decoded).persist()
        try:
            raw_checked = checks.enforce(checks.with_raw_checks(deduped), self.on_invalid)
            raw_ok = raw_checked.filter(F.col("reason").isNull())
            self._write_part(raw_ok.select(M.raw_id().alias("id"), *M.IDS, *checks.to_raw_types(raw_ok), OPEN), "raw", epoch)
            with_raw = raw_checked.withColumnRenamed("reason", "raw_reason").withColumnRenamed("field", "raw_field")
            cands = checks.enforce(checks.cleaned_candidates(
                clean.clean_batches(with_raw, M.SCOPE),
                [*M.IDS, "batch_id", "dropped", "raw_reason", "raw_field", OPEN]), self.on_invalid).persist()
            try:
                stored = checks.to_cleaned_types(cands.filter(F.col("reason").isNull()), [*M.IDS, OPEN])
                self._write_part(stored, "cleaned", epoch)
                seconds = time.time() - started
                refused = F.explode(F.array(
                    F.struct(F.lit("raw").alias("target"), F.col("raw_reason").alias("reason"), F.col("raw_field").alias("field")),
                    F.struct(F.lit("cleaned").alias("target"), "reason", F.lit(None).cast("string").alias("field"))))
                self._write_part(cands.select(*M.IDS, OPEN, refused.alias("r")).filter(F.col("r.reason").isNotNull())
                                 .select(*M.IDS, "r.*", OPEN), "quarantine", epoch)
                if self.aggregates:
                    self._emit(hourly_partials(stored), "hourly", hourly_means, epoch)
                    self._emit(station_partials(cands), "station", station_totals, epoch)
                self._write_part(chunk_metrics(records, cands).withColumn("seconds", F.lit(seconds)), "metrics", epoch)
            finally:
                cands.unpersist()
        finally:
            deduped.unpersist()


def chunk_metrics(records: DataFrame, cands: DataFrame) -> DataFrame:
    """Per chunk: records received, kept by dedup, and stored and refused by each table."""
    def rows(condition: Column, name: str) -> Column:
        return F.count(F.when(condition, 1)).alias(name)

    received = (records.groupBy("partition", F.expr(f"offset div {schema.CHUNK_SIZE}").alias("batch_id"), OPEN)
                .agg(F.count(F.lit(1)).alias("received")))
    raw, cleaned = F.col("raw_reason"), F.col("reason")
    counts = cands.groupBy(*M.SCOPE, OPEN).agg(
        F.count(F.lit(1)).alias("after_dedup"), rows(raw.isNull(), "raw_stored"), rows(raw.isNotNull(), "raw_rejected"),
        rows(cleaned.isNull(), "cleaned_stored"), rows(cleaned.isNotNull(), "cleaned_rejected"))
    return received.join(counts, [*M.SCOPE, OPEN])


def message_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Kafka-shaped records arriving as Parquet files under a path (a landing area)."""
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def run_consumer(spark: SparkSession, stream: DataFrame, tables: Tables, aggregates: bool = True,
                 every: str | None = None, **options) -> None:
    """Consume everything available now; ``options`` go to :class:`ReadingConsumer`.

    With ``every`` (such as ``"10 seconds"``) the consumer keeps running at that interval
    until it is stopped.
    """
    consumer = ReadingConsumer(spark, tables, aggregates, **options)
    writer = stream.writeStream.foreachBatch(consumer).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    with compiled_methods(spark):  # the stream keeps the settings that it starts with
        writer.start().awaitTermination()
    if consumer.last is None:  # so that there are tables to read
        consumer.process(spark.createDataFrame([], MESSAGE_SCHEMA), -1, store_empty=True)


def read_output(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """The rows of a table that the last finished micro-batch left."""
    consumer = ReadingConsumer(spark, tables)
    return consumer.rows(name, consumer.last, consumer.parts)


def hourly_means(partials: DataFrame) -> DataFrame:
    """Final hourly means per station from the per-epoch partial sums."""
    sums = [F.sum("readings").alias("readings")]
    for m in ("pm2", "pm10", "no2", "air_index"):
        sums.append((F.sum(f"{m}_sum").cast("double") / F.sum(f"{m}_n")).alias(m))
    return partials.groupBy("station_name", "hour_start").agg(*sums)


def station_totals(partials: DataFrame) -> DataFrame:
    """Running per-station totals from the per-epoch partial counts."""
    return (partials.groupBy("station_name")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("received", "after_dedup", "stored", "rejected")],
                 F.max("latest_update").alias("latest_update"))
            .filter(F.col("after_dedup") > 0))


def throughput(metrics: DataFrame) -> DataFrame:
    """Per micro-batch: chunks, records handled, kept, stored and rejected, seconds, rows per second."""
    epoch = F.col(sinks.LOAD_COL).cast("string").try_cast("bigint")  # null for merged folders
    per_epoch = (metrics.filter(epoch.isNotNull()).groupBy(epoch.alias("epoch"))
                 .agg(F.count(F.lit(1)).alias("chunks"), F.sum("received").alias("received"),
                      F.sum("after_dedup").alias("after_dedup"), F.sum("cleaned_stored").alias("stored"),
                      F.sum("cleaned_rejected").alias("rejected"), F.max("seconds").alias("seconds")))
    rate = F.when(F.col("seconds") > 0, F.col("received") / F.col("seconds")).otherwise(F.lit(0.0))
    return per_epoch.withColumn("rows_per_second", rate)
