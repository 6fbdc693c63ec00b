"""Parquet tables and the adapters that turn them into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import epoch_seconds_of_ntz

# Arrival order of readings adapted from the shared events table.
EVENT_ORDER = ("seq", "event_ts", "temperature")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored in ``data_dir``, as a file or a folder of files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def event_readings(events: DataFrame) -> DataFrame:
    """Readings from an events table: one sensor per user.

    ``seq`` is ``event_id``, ``id`` is ``sensor_<user_id>``, ``timestamp`` the
    epoch seconds of ``ts`` read as UTC (rounded down) and ``temperature`` the
    value.  Rows missing any of these are skipped.  ``event_ts`` is kept:
    event ids may repeat, and arrival order is ``event_id, ts, value``.
    """
    return events.filter(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
    ).select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        epoch_seconds_of_ntz(F.col("ts")).alias("timestamp"),
        F.col("value").cast("double").alias("temperature"),
        F.col("ts").alias("event_ts"),
    )
