"""Sensor monitoring over the shared events table (one sensor per user)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import aggregates, alerts, routing, windows
from streamlens.operators.scan import Blocks, plan_blocks
from streamlens.sources.tables import EVENT_ORDER, event_readings, read_table


def _readings(spark: SparkSession, data_dir: str, keyed: bool = True) -> tuple[DataFrame, Blocks]:
    events = read_table(spark, data_dir, "events")
    return event_readings(events), plan_blocks(events, "event_id", min_blocks=1 if keyed else None)


def window_min(spark: SparkSession, data_dir: str, length: int = 15) -> DataFrame:
    """Per sensor and ``length``-second window: last-arrived timestamp and minimum."""
    readings, _ = _readings(spark, data_dir)
    return windows.tumbling_window_min(readings, length, order=EVENT_ORDER)


def window_min_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's lowest temperature in every 15-second window."""
    return window_min(spark, data_dir, 15)


def window_min_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's lowest temperature in every one-day window."""
    return window_min(spark, data_dir, 86400)


def late_drop_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a 1-second watermark drops from one-day windows."""
    readings, blocks = _readings(spark, data_dir, keyed=False)
    dropped = windows.drop_late_readings(readings, blocks, 86400, 1, order=EVENT_ORDER)
    return dropped.select("seq", "id", "timestamp", "temperature", "watermark")


def temp_jump_alert(spark: SparkSession, data_dir: str, initial: float | None = None) -> DataFrame:
    """Jumps of more than 10 degrees between a sensor's consecutive readings."""
    readings, blocks = _readings(spark, data_dir)
    return alerts.temp_jump_alert(readings, blocks.of("seq"), 10.0, initial, order=EVENT_ORDER)


def temp_jump_zero_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts with every sensor's first reading compared with 0.0."""
    return temp_jump_alert(spark, data_dir, 0.0)


def rising_alert_6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-temperature timer with a six-hour horizon."""
    readings, blocks = _readings(spark, data_dir)
    return alerts.rising_temp_alert(readings, blocks.of("seq"), 21600, order=EVENT_ORDER)


def split_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings are high (above 30) and low."""
    readings, _ = _readings(spark, data_dir)
    tagged = routing.split_by_temperature(readings)
    return tagged.groupBy(F.col("tags")[0].alias("tag")).agg(F.count(F.lit(1)).alias("readings"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-arrived reading of every sensor."""
    readings, _ = _readings(spark, data_dir)
    return aggregates.latest_per_key(readings, order=EVENT_ORDER).select("id", "seq", "timestamp", "temperature")


# ---------------------------------------------------------------------------
# DuckDB SQL of the same results, over the tables as views of their names.
# ---------------------------------------------------------------------------

EVENT_READINGS_SQL = """WITH readings AS (
  SELECT event_id AS seq, 'sensor_' || CAST(user_id AS VARCHAR) AS id,
         epoch_us(ts) // 1000000 AS "timestamp", value AS temperature, ts AS event_ts
  FROM events WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
)"""

_ORDER = "seq, event_ts, temperature"


def _window_min_sql(length: int) -> str:
    start = f'("timestamp" - ((("timestamp" % {length}) + {length}) % {length}))'
    return (
        EVENT_READINGS_SQL
        + f""" SELECT id, {start} AS window_start, arg_max("timestamp", ({_ORDER})) AS "timestamp",
        CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS temperature
        FROM readings GROUP BY id, window_start"""
    )


WINDOW_MIN_15S_SQL = _window_min_sql(15)
WINDOW_MIN_DAILY_SQL = _window_min_sql(86400)

LATE_DROP_DAILY_SQL = (
    EVENT_READINGS_SQL
    + f""", marked AS (
  SELECT *, (max("timestamp") OVER (ORDER BY {_ORDER} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)) - 1
            AS watermark
  FROM readings)
SELECT seq, id, "timestamp", temperature, watermark FROM marked
WHERE ("timestamp" - ((("timestamp" % 86400) + 86400) % 86400) + 86400) <= watermark"""
)

_JUMPS = (
    EVENT_READINGS_SQL
    + """, pairs AS (SELECT seq, id, lag(temperature{default}) OVER (PARTITION BY id ORDER BY """
    + _ORDER
    + """) AS prev_temperature, temperature FROM readings)
SELECT seq, id, prev_temperature, temperature FROM pairs WHERE prev_temperature IS NOT NULL
  AND NOT isnan(abs(temperature - prev_temperature)) AND abs(temperature - prev_temperature) > 10"""
)

TEMP_JUMP_ALERT_SQL = _JUMPS.format(default="")
TEMP_JUMP_ZERO_INIT_SQL = _JUMPS.format(default=", 1, 0.0")

SPLIT_BY_TEMPERATURE_SQL = (
    EVENT_READINGS_SQL
    + " SELECT CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN 'high' ELSE 'low' END AS tag,"
    " count(*) AS readings FROM readings GROUP BY tag"
)

LATEST_PER_KEY_SQL = (
    EVENT_READINGS_SQL
    + f""" SELECT id, arg_max(seq, ({_ORDER})) AS seq, arg_max("timestamp", ({_ORDER})) AS "timestamp",
       arg_max(temperature, ({_ORDER})) AS temperature FROM readings GROUP BY id"""
)


def _rising_sql() -> str:
    from streamlens.plans.sensor_lines import rising_alert_sql

    base = EVENT_READINGS_SQL + ", readings_for_alert AS (SELECT *, (seq, event_ts, temperature) AS o FROM readings)"
    return rising_alert_sql(base, 21600, order="o").replace("WITH ", "WITH RECURSIVE ", 1)


RISING_ALERT_6H_SQL = _rising_sql()
