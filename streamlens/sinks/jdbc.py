"""Upserting the latest temperature per sensor into a relational table.

Rows are not written one by one.  Spark first reduces the updates to one
row per sensor, writes them in bulk to a staging table, and then two
set-based statements update matching rows and insert the missing sensors.
The table needs no unique key: every row of a matching sensor is updated,
as an ``UPDATE ... WHERE sensor = ?`` would.  Applying a batch twice leaves
the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_temperatures(
    readings: DataFrame, key: str = "sensor_id", order: str = "reading_id", value: str = "temperature"
) -> DataFrame:
    """``sensor, temp``: each sensor's latest non-NaN temperature."""
    usable = readings.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    return usable.groupBy(F.col(key).alias("sensor")).agg(F.max_by(F.col(value), F.col(order)).alias("temp"))


def apply_upsert(current: DataFrame, readings: DataFrame, **latest_args: Any) -> DataFrame:
    """The table ``current`` (``sensor, temp``) after the upsert of ``readings``.

    Rows of matching sensors take the latest temperature (duplicates all
    change); sensors absent from the table are added once; other rows,
    null temperatures included, are kept as they are.
    """
    latest = latest_temperatures(readings, **latest_args).select(F.col("sensor").alias("_s"), F.col("temp").alias("_t"))
    updated = current.join(latest, current["sensor"] == latest["_s"], "left").select(
        "sensor", F.when(F.col("_s").isNotNull(), F.col("_t")).otherwise(F.col("temp")).alias("temp")
    )
    present = current.select(F.col("sensor").alias("_p")).distinct()
    inserted = latest.join(present, latest["_s"] == present["_p"], "left_anti").select(
        F.col("_s").alias("sensor"), F.col("_t").alias("temp")
    )
    return updated.unionByName(inserted)


def upsert_statements(table: str, staging: str, key: str = "sensor", value: str = "temp") -> list[str]:
    """Portable SQL that applies ``staging`` (one row per key) to ``table``."""
    return [
        f"UPDATE {table} SET {value} = (SELECT s.{value} FROM {staging} s WHERE s.{key} = {table}.{key}) "
        f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = {table}.{key})",
        f"INSERT INTO {table} ({key}, {value}) SELECT s.{key}, s.{value} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})",
    ]


def stage(rows: DataFrame, url: str, staging: str, properties: dict[str, str] | None) -> None:
    """Write rows in bulk to a staging table with Spark's JDBC writer."""
    rows.write.jdbc(url, staging, mode="overwrite", properties=properties or {})


def write_upsert(
    latest: DataFrame,
    url: str,
    table: str,
    connect: Callable[[], Any],
    properties: dict[str, str] | None = None,
    staging: str | None = None,
    key: str = "sensor",
    value: str = "temp",
    stage: Callable = stage,
) -> None:
    """Stage ``latest`` (with Spark's JDBC writer by default), then upsert in one transaction.

    ``connect`` returns a DB-API connection to the same database; it runs the
    two statements on the Spark driver.  Connection settings and credentials
    come from the caller.
    """
    staging = staging or f"{table}_staging"
    stage(latest.select(key, value), url, staging, properties)
    conn = connect()
    try:
        cur = conn.cursor()
        for statement in upsert_statements(table, staging, key, value):
            cur.execute(statement)
        conn.commit()
    finally:
        conn.close()


def jdbc_upsert_sink(url: str, table: str, connect: Callable[[], Any], **kwargs: Any) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: reduce the batch to the latest row per
    sensor, then :func:`write_upsert` it.  Replaying a batch is harmless."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        write_upsert(latest_temperatures(batch), url, table, connect, **kwargs)

    return run


def versioned_upsert_statements(
    table: str, staging: str, key: str, version: str, values: tuple[str, ...]
) -> list[str]:
    """SQL applying ``staging`` (one row per key) to ``table`` only where the
    staged ``version`` is newer, so late or replayed batches never move a
    row back to an older version."""
    assignments = ", ".join(
        f"{c} = (SELECT s.{c} FROM {staging} s WHERE s.{key} = {table}.{key})" for c in (version, *values)
    )
    columns = ", ".join((key, version, *values))
    staged = ", ".join(f"s.{c}" for c in (key, version, *values))
    return [
        f"UPDATE {table} SET {assignments} WHERE EXISTS (SELECT 1 FROM {staging} s "
        f"WHERE s.{key} = {table}.{key} AND s.{version} > {table}.{version})",
        f"INSERT INTO {table} ({columns}) SELECT {staged} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})",
    ]


def window_upsert_each_batch(
    url: str,
    table: str,
    connect: Callable[[], Any],
    properties: dict[str, str] | None = None,
    key: str = "id",
    version: str = "window_start",
    values: tuple[str, ...] = ("timestamp", "temperature"),
    stage: Callable = stage,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for closed windows: keep each key's newest
    window in the batch, stage it, and apply it with
    :func:`versioned_upsert_statements` in one transaction."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        newest = batch.groupBy(key).agg(
            F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in values]
        )
        staging = f"{table}_staging"
        stage(newest, url, staging, properties)
        conn = connect()
        try:
            cur = conn.cursor()
            for statement in versioned_upsert_statements(table, staging, key, version, values):
                cur.execute(statement)
            conn.commit()
        finally:
            conn.close()

    return run
