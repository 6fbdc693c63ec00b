"""Jobs over typed device readings (millisecond timestamps)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import alerts, windows
from streamlens.operators.scan import plan_blocks
from streamlens.sinks.jdbc import apply_upsert
from streamlens.sources.tables import read_table

KEYS = ("sensor_id",)
ORDER = ("reading_id",)


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_readings").select("reading_id", "sensor_id", "ts_ms", "temperature")


def _blocks(spark: SparkSession, data_dir: str, keyed: bool = True):
    stored = read_table(spark, data_dir, "device_readings")
    return plan_blocks(stored, "reading_id", min_blocks=1 if keyed else None)


def window_min(spark: SparkSession, data_dir: str, length_ms: int = 15000, delay_ms: int = 1000) -> DataFrame:
    """Per sensor and 15-second window (in ms): minimum of the readings a
    1-second watermark keeps, with the last-arrived kept reading's ts_ms."""
    devices = _devices(spark, data_dir)
    blocks = _blocks(spark, data_dir, keyed=False)
    return windows.window_min_with_watermark(
        devices, blocks, length_ms, delay_ms, keys=KEYS, order=ORDER, ts="ts_ms", value="temperature"
    )


def jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jumps of more than ``threshold`` between a device's consecutive readings."""
    devices = _devices(spark, data_dir)
    blocks = _blocks(spark, data_dir)
    return alerts.temp_jump_alert(devices, blocks.of("reading_id"), threshold, keys=KEYS, order=ORDER, carry=ORDER)


def rising_alert(spark: SparkSession, data_dir: str, horizon_ms: int = 10000) -> DataFrame:
    """Rising-temperature timer with the clock in milliseconds."""
    devices = _devices(spark, data_dir)
    blocks = _blocks(spark, data_dir)
    fired = alerts.rising_temp_alert(devices, blocks.of("reading_id"), horizon_ms, keys=KEYS, order=ORDER, clock="ts_ms")
    return fired.select("sensor_id", F.col("fired_at").alias("fired_at_ms"))


def temperature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures table after upserting each sensor's latest reading."""
    current = read_table(spark, data_dir, "sensor_temps").select("sensor", "temp")
    return apply_upsert(current, _devices(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB SQL of the same results, over the tables as views of their names.
# ---------------------------------------------------------------------------

WINDOW_MIN_SQL = """WITH marked AS (
  SELECT *, (max(ts_ms) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 1000 AS watermark
  FROM device_readings),
kept AS (SELECT * FROM marked
         WHERE NOT coalesce((ts_ms - (((ts_ms % 15000) + 15000) % 15000) + 15000) <= watermark, false))
SELECT sensor_id, (ts_ms - (((ts_ms % 15000) + 15000) % 15000)) AS window_start, arg_max(ts_ms, reading_id) AS ts_ms,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS temperature
FROM kept GROUP BY sensor_id, window_start"""

JUMP_ALERT_SQL = """WITH pairs AS (
  SELECT reading_id, sensor_id, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id) AS prev_temperature,
         temperature FROM device_readings)
SELECT * FROM pairs WHERE prev_temperature IS NOT NULL
  AND NOT isnan(abs(temperature - prev_temperature)) AND abs(temperature - prev_temperature) > 10"""


def _rising_sql() -> str:
    from streamlens.plans.sensor_lines import rising_alert_sql

    base = "WITH readings_for_alert AS (SELECT * FROM device_readings)"
    sql = rising_alert_sql(base, 10000, key="sensor_id", order="reading_id", clock="ts_ms", out="fired_at_ms")
    return sql.replace("WITH ", "WITH RECURSIVE ", 1)


RISING_ALERT_SQL = _rising_sql()

TEMPERATURE_UPSERT_SQL = """WITH latest AS (
  SELECT sensor_id, arg_max(temperature, reading_id) AS temp FROM device_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY sensor_id)
SELECT t.sensor, CASE WHEN l.sensor_id IS NOT NULL THEN l.temp ELSE t.temp END AS temp
FROM sensor_temps t LEFT JOIN latest l ON t.sensor = l.sensor_id
UNION ALL
SELECT sensor_id AS sensor, temp FROM latest WHERE sensor_id NOT IN (SELECT sensor FROM sensor_temps)"""
