"""The stored tables in Spark's catalog, with the types the loads write.

``reset=True`` starts with empty tables in a new folder, and leaves the old files where
they are; otherwise existing tables are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from smogline import schema
from smogline.sources.sinks import LOAD_COL


def _decimal(t: tuple[int, int]) -> str:
    return f"DECIMAL({t[0]},{t[1]})"


def raw_columns() -> str:
    cols = ["id BIGINT"]
    for name, t in schema.RAW_TABLE:
        if name == schema.NAME:
            cols.append(f"`{name}` STRING")
        elif name == schema.TIME:
            cols.append(f"`{name}` TIMESTAMP")
        else:
            cols.append(f"`{name}` {_decimal(t)}")
    return ", ".join(cols)


def cleaned_columns() -> str:
    cols = ["last_updated_datetime TIMESTAMP", "station_name STRING"]
    cols += [f"{c} {_decimal(schema.CLEANED_DECIMALS[c])}" for c in schema.CLEANED_COLUMNS[2:-1]]
    cols.append("air_index INT")
    return ", ".join(cols)


#: Each table and the folder of a load's target that it shows.
FOLDERS = {"raw_readings": "raw", "cleaned_readings": "cleaned", "load_offsets": "load_offsets"}
#: Tables with a partition for each load.
LOADED = ("raw_readings", "cleaned_readings")


def create_tables(spark: SparkSession, database: str, location: str, reset: bool = False) -> str:
    """Create the raw, cleaned and load-offset tables over the folders that loads write; returns the loads' target.

    The target is ``location``, or after a reset a new folder below it.
    """
    location = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/{database}.db'")
    target = f"{location}/{uuid.uuid4().hex}" if reset else location
    columns = {"raw_readings": raw_columns(), "cleaned_readings": cleaned_columns(),
               "load_offsets": "id BIGINT, file_name STRING, last_row BIGINT, updated_at TIMESTAMP"}
    for name, folder in FOLDERS.items():
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        elif spark.catalog.tableExists(f"{database}.{name}"):
            described = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").filter("col_name = 'Location'")
            target = described.first()["data_type"].rsplit("/", 1)[0]
            continue
        by_load = (f", {LOAD_COL} STRING", f"PARTITIONED BY ({LOAD_COL})") if name in LOADED else ("", "")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns[name]}{by_load[0]}) USING parquet {by_load[1]} "
                  f"LOCATION '{target}/{folder}'")
    return target


def show_load(spark: SparkSession, database: str, load_id: str) -> None:
    """Make the rows of a finished load visible in the tables; repeating it changes nothing."""
    for name in LOADED:
        spark.sql(f"ALTER TABLE `{database}`.`{name}` ADD IF NOT EXISTS PARTITION ({LOAD_COL} = '{load_id}')")
        spark.catalog.refreshTable(f"{database}.{name}")
