"""A second pass over refused readings whose update time is only written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline import schema
from smogline.operators import checks, clean, dedup
from smogline.operators.stations import stripped_name
from smogline.plans import messages as M
from smogline.session import pin_utc, run_dir
from smogline.sources.snapshots import Part, Snapshots
from smogline.sources.tables import MESSAGES, read_table

#: Unpadded day-first times, with or without seconds, and ISO times.
_DAY_FIRST = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"
KEY = ["last_updated_datetime", "station_name"]


def parse_other_time(text: Column) -> Column:
    """The minute that a time in another accepted spelling names, read as UTC; null if there is none."""
    text = stripped_name(text)

    def minute(pattern: str, *order: int) -> Column:
        part = [F.regexp_extract(text, pattern, i).try_cast("int") for i in (*order, 4, 5)]
        seconds = F.coalesce(F.regexp_extract(text, pattern, 6).try_cast("int"), F.lit(0))
        return F.when(text.rlike(pattern) & (seconds < 60), F.try_make_timestamp(*part, F.lit(0), F.lit("UTC")))

    return F.coalesce(minute(_DAY_FIRST, 3, 2, 1), minute(_ISO, 1, 2, 3))


def judged(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Every record with an unreadable update time, cleaned as its batch was, and an ``outcome``.

    The outcome is ``recovered``, or why the record stays refused: ``unreadable_time``, a storage
    check's reason, ``already_stored``, or ``repeated`` for all but the first of equal keys.
    """
    means = clean.batch_means(clean.with_measures(M.deduplicate(decoded.drop("time_text"))), M.SCOPE)
    means = means.select(*M.SCOPE, *[F.col(m).alias(clean.mean_col(m)) for m in schema.MEASURES])
    late = decoded.filter(F.col("time_text").isNotNull() & F.col(schema.TIME).isNull())
    late = late.withColumn(schema.TIME, parse_other_time(F.col("time_text")))
    filled = clean.with_air_index(clean.impute(clean.with_measures(dedup.nan_fields_to_null(late)).join(means, M.SCOPE)))
    cands = checks.cleaned_candidates(filled, [*M.IDS, "time_text"])
    known = stored.select(*KEY, F.lit(True).alias("_known")).distinct()
    reason = F.when(F.col("last_updated_datetime").isNull(), "unreadable_time").otherwise(F.col("reason"))
    checked = cands.join(known, KEY, "left").withColumn(
        "outcome", F.coalesce(reason, F.when(F.col("_known"), "already_stored"), F.lit("recovered")))
    first = F.row_number().over(Window.partitionBy(*KEY, "outcome").orderBy(*M.IDS)) > 1
    return checked.withColumn("outcome", F.when((F.col("outcome") == "recovered") & first, "repeated").otherwise(F.col("outcome")))


def recover(decoded: DataFrame, tables: Snapshots) -> int:
    """Add recoverable readings to the cleaned table and record every outcome; returns the snapshot's number.

    Both tables change in one snapshot. Running it again finds the same readings stored and adds nothing.
    """
    number, parts = (tables.latest() or 0) + 1, tables.parts()
    found = judged(decoded, tables.read("cleaned", parts)).persist()
    try:
        new = {"cleaned": checks.to_cleaned_types(found.filter("outcome = 'recovered'"), M.IDS),
               "quarantine": found.filter("outcome <> 'recovered'").select(*M.IDS, "station_name", "time_text", "outcome")}
        for name, rows in new.items():
            folder = f"{name}/load=recovery-{number}"
            rows.write.mode("overwrite").parquet(f"{tables.root}/{folder}")
            parts = [p for p in parts if p.table != "quarantine" or name != "quarantine"] + [Part(name, folder, f"recovery-{number}")]
    finally:
        found.unpersist()
    if not tables.publish(number, parts):
        raise RuntimeError(f"another load has changed {tables.root}")
    return number


def recover_rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stream's readings, then add those refused only for how their update time is written; returns these."""
    pin_utc(spark)
    tables = Snapshots(spark, run_dir(spark, "recover_rejected_readings"))
    decoded = M.decode(read_table(spark, folder, MESSAGES), filtered=True, time_text=True).persist()
    try:
        M.stored_cleaned(M.cleaned_candidates(M.deduplicate(decoded.drop("time_text")))).write.parquet(
            f"{tables.root}/cleaned/load=stream")
        tables.publish(0, [Part("cleaned", "cleaned/load=stream", "stream")])
        number = recover(decoded, tables)
    finally:
        decoded.unpersist()
    return tables.read("cleaned", [p for p in tables.parts(number) if p.key == f"recovery-{number}"]).drop("load")
