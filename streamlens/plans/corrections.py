"""Jobs that judge the feed afterwards: corrected windows and alerts, and one history of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import window_start
from streamlens.operators.alerts import jumped
from streamlens.operators.scan import DEFAULT_ROWS_PER_BLOCK, Previous, keyed_scan, row_blocks, seq_block
from streamlens.plans import streams
from streamlens.plans.sensor_lines import (
    READINGS_SQL,
    TEMP_JUMP_ALERT_SQL,
    TUMBLING_WINDOW_MIN_SQL,
    UNION_STREAMS_SQL,
    WINDOW_MIN_WITH_WATERMARK_SQL,
    readings_of,
    tumbling_window_min,
    union_file_and_topic,
)
from streamlens.session import fresh_dir
from streamlens.sinks.table import replace_rows, write_parts

DAY = 86_400

# Arrival numbers in one part of a stored alert table.
ALERTS_PART = 1 << 24


def store_windows(windows: DataFrame, table: str) -> None:
    """Write window minima as a table partitioned by day."""
    write_parts(windows.withColumn("day", window_start(F.col("window_start"), DAY)), table, ["id", "window_start"], "day")


def correct_windows(full: DataFrame, table: str) -> DataFrame:
    """Bring the stored windows in ``table`` in line with ``full`` and return what was missing or wrong.

    Rows: ``id, window_start``, the right ``timestamp`` and ``temperature``,
    and the stored ones as ``old_timestamp`` and ``old_temperature``.  NaN
    equals NaN and 0.0 equals -0.0.
    """
    spark = full.sparkSession
    old = spark.read.parquet(table).select(
        "id", "window_start", F.col("timestamp").alias("old_timestamp"), F.col("temperature").alias("old_temperature"), F.lit(True).alias("stored")
    )
    same = F.col("stored") & F.col("timestamp").eqNullSafe(F.col("old_timestamp")) & F.col("temperature").eqNullSafe(F.col("old_temperature"))
    wrong = full.join(old, ["id", "window_start"], "left").filter(~F.coalesce(same, F.lit(False))).drop("stored")
    path = f"{fresh_dir(spark, 'window-corrections')}/rows"
    wrong.select("id", "window_start", "timestamp", "temperature", "old_timestamp", "old_temperature").write.parquet(path)
    found = spark.read.parquet(path)
    right = found.select("id", "window_start", "timestamp", "temperature", window_start(F.col("window_start"), DAY).alias("day"))
    replace_rows(table, right, ["id", "window_start"], "day")
    return found


def window_min_correction_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Correct streamed 15-second minima, which leave late readings out, by minima over all readings.

    ``table`` is the stored window table; without it the stream runs first and its windows are stored.
    """
    if table is None:
        table = f"{fresh_dir(spark, 'stored-windows')}/windows"
        store_windows(streams.window_min_stream(spark, data_dir), table)
    return correct_windows(tumbling_window_min(spark, data_dir), table)


def store_alerts(alerts: DataFrame, table: str) -> None:
    """Write jump alerts as a table partitioned by ranges of arrival numbers."""
    write_parts(alerts.withColumn("part", seq_block("seq", ALERTS_PART)), table, ["seq"], "part")


def correct_alerts(readings: DataFrame, table: str, threshold: float = 10.0, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Judge jumps again in measuring order, bring the stored alerts in ``table`` in line and return what was wrong.

    Each sensor's readings are taken by timestamp, ties by arrival.  Rows:
    ``seq, id, timestamp, temperature``, the right ``prev_temperature`` (null:
    a false alert) and the stored ``old_prev_temperature`` (null: a missed
    one).  The table keeps false alerts, withdrawn by a null ``prev_temperature``.
    """
    spark = readings.sparkSession
    old = spark.read.parquet(table).select("seq", F.col("prev_temperature").alias("old_prev_temperature"))
    scanned = keyed_scan(readings, ["id"], ["timestamp", "seq"], row_blocks(readings, "timestamp", rows_per_block), [Previous("_before", "temperature")])
    right = F.when(jumped(F.col("temperature"), F.col("_before"), threshold), F.col("_before"))
    judged = scanned.withColumn("prev_temperature", right).join(old, "seq", "left")
    wrong = judged.filter(~F.col("prev_temperature").eqNullSafe(F.col("old_prev_temperature")))
    path = f"{fresh_dir(spark, 'alert-corrections')}/rows"
    wrong.select("seq", "id", "timestamp", "temperature", "prev_temperature", "old_prev_temperature").write.parquet(path)
    found = spark.read.parquet(path)
    rows = found.select("seq", "id", "prev_temperature", "temperature", seq_block("seq", ALERTS_PART).alias("part"))
    replace_rows(table, rows, ["seq"], "part")
    return found


def jump_alert_correction_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Correct streamed jump alerts: late and resent lines raise false alerts and hide true ones.

    ``table`` is the stored alert table; without it the stream runs first and its alerts are stored.
    """
    if table is None:
        table = f"{fresh_dir(spark, 'stored-alerts')}/alerts"
        store_alerts(streams.temp_jump_stream(spark, data_dir), table)
    return correct_alerts(readings_of(spark, data_dir), table)


def reading_history_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every measurement of the landing files and the topic once, with its number of copies in each feed.

    Copies have one id, timestamp and temperature (as numbers: 0.0 equals
    -0.0 and NaN equals NaN).  They are counted before the shuffle, so resent
    readings cost little.
    """
    readings = union_file_and_topic(spark, data_dir)
    copies = {name: F.count_if(F.col("source") == source) for name, source in (("file_copies", "file"), ("topic_copies", "topic"))}
    history = readings.groupBy("id", "timestamp", "temperature").agg(*[c.alias(name) for name, c in copies.items()])
    output = output or f"{fresh_dir(spark, 'reading-history')}/rows"
    history.write.mode("overwrite").parquet(output)
    return spark.read.schema(history.schema).parquet(output)


WINDOW_MIN_CORRECTION_SQL = f"""
SELECT f.id, f.window_start, f."timestamp", f.temperature, s."timestamp" AS old_timestamp, s.temperature AS old_temperature
FROM ({TUMBLING_WINDOW_MIN_SQL}) f LEFT JOIN ({WINDOW_MIN_WITH_WATERMARK_SQL}) s USING (id, window_start)
WHERE s.id IS NULL OR s."timestamp" <> f."timestamp" OR s.temperature <> f.temperature"""

JUMP_ALERT_CORRECTION_SQL = READINGS_SQL + f""", ordered AS (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY "timestamp", seq) AS before FROM readings),
judged AS (
  SELECT *, CASE WHEN abs(temperature - before) > 10 AND NOT isnan(temperature - before) THEN before END AS right_prev FROM ordered)
SELECT seq, j.id, j."timestamp", j.temperature, right_prev AS prev_temperature, o.prev_temperature AS old_prev_temperature
FROM judged j LEFT JOIN ({TEMP_JUMP_ALERT_SQL}) o USING (seq) WHERE right_prev IS DISTINCT FROM o.prev_temperature"""

READING_HISTORY_SQL = f"""
SELECT id, "timestamp", temperature + 0.0 AS temperature,
  count(*) FILTER (source = 'file') AS file_copies, count(*) FILTER (source = 'topic') AS topic_copies
FROM ({UNION_STREAMS_SQL}) GROUP BY ALL"""
