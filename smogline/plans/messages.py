"""Jobs over the message stream's records (Kafka-shaped rows).

A batch is the records of one topic partition with equal ``offset // 100``: the
producer's 100-record chunks. Dedup, batch means and every per-batch count use this
scope, so a batch job gives the same answer as the stream consuming one chunk per
micro-batch, reproducibly.

Plan shape: decode on the map side, one hash shuffle on (partition, batch_id), then
every per-batch window and aggregate reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline import schema
from smogline.functions import codec
from smogline.operators import checks, clean, dedup
from smogline.session import pin_utc
from smogline.sources.tables import MESSAGES, read_table

SCOPE = ["partition", "batch_id"]
ORDER = "offset"
IDS = ["partition", "offset"]


def decode(messages: DataFrame, chunk_size: int = schema.CHUNK_SIZE,
           carry: tuple[str, ...] = (), filtered: bool = False, time_text: bool = False) -> DataFrame:
    """Parse every payload into the 28 typed fields, with its batch and a corrupt flag.

    ``carry`` names message columns (such as ``timestamp`` or ``value``) to keep. With
    ``filtered`` the parsed payload is a generated row: filters on the result then use it as it
    is, where Spark would else parse again for each of them. ``time_text`` keeps the update time
    as it was sent in a column of that name.
    """
    text = messages.select("partition", "offset", *carry,
                           codec.payload_text(F.col("value")).alias("_text"))
    payload = codec.parse_payload(F.col("_text"))
    parsed = text.select("*", (F.explode(F.array(payload)) if filtered else payload).alias("_parsed"))
    text_col, parsed_col = F.col("_text"), F.col("_parsed")
    quoted = codec.quoted_special_fields(text_col, parsed_col)
    fields = codec.decoded_fields(text_col, parsed_col, quoted)
    typed = parsed.select(
        "partition", "offset", F.expr(f"offset div {int(chunk_size)}").alias("batch_id"), *carry,
        *[fields[f].alias(f) for f in schema.READING_FIELDS], *[fields[schema.TIME].alias("time_text")] * time_text,
        codec.is_corrupt(text_col, parsed_col, quoted).alias("corrupt"))
    return typed.withColumn(schema.TIME, codec.parse_time(F.col(schema.TIME)))


def deduplicate(decoded: DataFrame) -> DataFrame:
    """Per-batch dedup on (update time, station) keeping the lowest offset; NaN to null."""
    return dedup.dedup_readings(decoded, SCOPE, ORDER)


def cleaned_candidates(deduped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned and scored rows before storage, with ``reason`` for those the table refuses."""
    return checks.cleaned_candidates(clean.clean_batches(deduped, SCOPE), [*IDS, "batch_id", *extra])


def stored_cleaned(cands: DataFrame) -> DataFrame:
    """Accepted candidates, typed as stored, keyed by partition and offset."""
    return checks.to_cleaned_types(cands.filter(F.col("reason").isNull()), IDS)


def _deduped(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    pin_utc(spark)
    return deduplicate(decode(read_table(spark, folder, MESSAGES), carry=carry))


# Jobs keyed by record --------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's payload as 28 typed fields, with its position, batch and corrupt flag."""
    pin_utc(spark)
    return decode(read_table(spark, folder, MESSAGES))


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per update time and station within each batch, NaN turned into null."""
    d = _deduped(spark, folder)
    return d.select("partition", "offset", "batch_id", "dropped", *schema.READING_FIELDS)


def pair_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each min/max pair reduced to its rounded midpoint, before gap filling."""
    m = clean.with_measures(_deduped(spark, folder))
    return m.select(*IDS, *schema.MIDPOINT_SOURCES)


def batch_nonzero_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the mean of each cleaned measure over present, non-zero, finite values."""
    m = clean.with_measures(_deduped(spark, folder))
    return clean.batch_means(m, SCOPE)


def impute_batch_means(spark: SparkSession, folder: str) -> DataFrame:
    """Missing measures filled with their batch mean; ``imputed`` counts the filled ones."""
    c = clean.clean_batches(_deduped(spark, folder), SCOPE)
    return c.select(*IDS, *schema.MEASURES, F.col("imputed").cast("int"))


def air_index_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The index of every deduplicated reading from its gap-filled, unrounded measures."""
    c = clean.clean_batches(_deduped(spark, folder), SCOPE)
    return c.select(*IDS, "air_index")


def cleaned_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table's rows: deduplicated, gap-filled, scored and typed as stored."""
    return stored_cleaned(cleaned_candidates(_deduped(spark, folder)))


def cleaned_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the cleaned table cannot store, with the first failing check."""
    cands = cleaned_candidates(_deduped(spark, folder))
    return (cands.filter(F.col("reason").isNotNull())
            .select(*IDS, "station_name", "last_updated_datetime", "reason"))


def raw_id() -> F.Column:
    """A unique raw-table id that increases with the offset within a partition."""
    return F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's rows: deduplicated readings with all 28 fields typed as stored."""
    d = checks.with_raw_checks(_deduped(spark, folder))
    return (d.filter(F.col("reason").isNull())
            .select(raw_id().alias("id"), *IDS, *checks.to_raw_types(d)))


def raw_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the raw table refuses, with the reason and the offending field."""
    d = checks.with_raw_checks(_deduped(spark, folder))
    return d.filter(F.col("reason").isNotNull()).select(*IDS, "reason", "field")


# Per-batch reports -------------------------------------------------------------------

def valid_measure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and measure: non-zero values, zeros and missing values to be filled."""
    m = clean.with_measures(_deduped(spark, folder))
    aggs = []
    for name in schema.MEASURES:
        v, z, n = clean.valid_zero_missing(F.col(name))
        aggs += [v.alias(f"{name}__v"), z.alias(f"{name}__z"), n.alias(f"{name}__n")]
    per_batch = m.groupBy(*SCOPE).agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__v`, `{n}__z`, `{n}__n`" for n in schema.MEASURES)
    return per_batch.selectExpr(
        *SCOPE, f"stack({len(schema.MEASURES)}, {stacked}) as (measure, valid, zeros, missing)")


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's first five stored cleaned rows by offset, as the console preview shows."""
    cands = cleaned_candidates(_deduped(spark, folder))
    stored = cands.filter(F.col("reason").isNull())
    ranked = stored.withColumn("rank", F.row_number().over(Window.partitionBy(*SCOPE).orderBy(ORDER)))
    typed = checks.to_cleaned_types(ranked.filter(F.col("rank") <= 5), [*SCOPE, "rank", "offset"])
    return typed.select(*SCOPE, "rank", "offset", "last_updated_datetime", "station_name",
                        "pm2", "pm10", "air_index")


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch counts of received, deduplicated, stored and rejected readings."""
    pin_utc(spark)
    decoded = dedup.cluster_by_batch(decode(read_table(spark, folder, MESSAGES)), SCOPE)
    received = decoded.withColumn("received", F.count(F.lit(1)).over(Window.partitionBy(*SCOPE)))
    deduped = dedup.nan_fields_to_null(dedup.dedup_in_batches(received, SCOPE, ORDER))
    raw = checks.with_raw_checks(deduped).withColumnRenamed("reason", "raw_reason")
    cands = cleaned_candidates(raw, extra=("received", "raw_reason"))
    return cands.groupBy(*SCOPE).agg(
        F.first("received").alias("received"),
        F.count(F.lit(1)).alias("after_dedup"),
        F.count(F.when(F.col("raw_reason").isNull(), 1)).alias("raw_stored"),
        F.count(F.when(F.col("raw_reason").isNotNull(), 1)).alias("raw_rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("cleaned_stored"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("cleaned_rejected"))


# Reports across batches --------------------------------------------------------------

def cross_batch_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored more than once because dedup only works inside one batch."""
    stored = cleaned_readings(spark, folder).withColumn(
        "batch_id", F.expr(f"offset div {schema.CHUNK_SIZE}"))
    values = F.struct(*schema.MEASURES, "air_index")
    return (stored.groupBy("last_updated_datetime", "station_name")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("partition", "batch_id").alias("batches"),
                 (F.min(values) != F.max(values)).alias("differing"))
            .filter(F.col("copies") > 1))


def global_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per station and update minute over the whole stream."""
    pin_utc(spark)
    messages = read_table(spark, folder, MESSAGES).withColumn("digest", F.sha2("value", 256))
    d = decode(messages, carry=("timestamp", "digest"), filtered=True)
    keyed = d.filter(F.col(schema.NAME).isNotNull() & F.col(schema.TIME).isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (keyed.groupBy(schema.NAME, schema.TIME)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("digest").alias("distinct_payloads"))
            .select(schema.NAME, schema.TIME, "_first.partition", "_first.offset",
                    "copies", "distinct_payloads"))


def imputation_rate_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and measure, how many readings had the measure filled with a batch mean."""
    m = clean.with_measures(_deduped(spark, folder)).filter(F.col(schema.NAME).isNotNull())
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [F.count(F.when(F.col(x).isNull(), 1)).alias(f"{x}__i") for x in schema.MEASURES]
    per_station = m.groupBy(F.col(schema.NAME).alias("station_name")).agg(*aggs)
    stacked = ", ".join(f"'{x}', `{x}__i`" for x in schema.MEASURES)
    return per_station.selectExpr(
        "station_name", f"stack({len(schema.MEASURES)}, {stacked}) as (measure, imputed)", "readings"
    ).select("station_name", "measure", "readings", "imputed")


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of readings refused by the raw and cleaned tables, by reason."""
    d = checks.with_raw_checks(_deduped(spark, folder, carry=("timestamp",)))
    d = d.withColumnRenamed("reason", "raw_reason")
    cands = cleaned_candidates(d, extra=("timestamp", "raw_reason", schema.NAME))
    both = cands.select(
        F.to_date("timestamp").alias("day"), F.col(schema.NAME).alias("name"),
        F.explode(F.array(
            F.struct(F.lit("raw").alias("target"), F.col("raw_reason").alias("reason")),
            F.struct(F.lit("cleaned").alias("target"), F.col("reason").alias("reason")))).alias("r"))
    return (both.filter(F.col("r.reason").isNotNull())
            .groupBy("r.target", "r.reason", "day")
            .agg(F.count(F.lit(1)).alias("rejects"), F.count_distinct("name").alias("stations")))
