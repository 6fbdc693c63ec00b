"""Jobs over the sensor topic, read from a stored copy of its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import aggregates
from streamlens.sources.kafka import MESSAGE_ORDER, decoded_values, parse_messages
from streamlens.sources.tables import read_table


def messages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def parse_kafka_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the good messages with their partition and offset."""
    return parse_messages(messages_of(spark, data_dir))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's value as text, keyed by partition and offset."""
    return decoded_values(messages_of(spark, data_dir))


def kafka_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-arrived topic reading of every sensor: a compacted view."""
    readings = parse_messages(messages_of(spark, data_dir))
    return aggregates.latest_per_key(
        readings, order=MESSAGE_ORDER, values=("kafka_partition", "kafka_offset", "timestamp", "temperature")
    )


# ---------------------------------------------------------------------------
# DuckDB SQL of the same results, over the tables as views of their names.
# ---------------------------------------------------------------------------


def _topic_sql() -> str:
    from streamlens.plans.sensor_lines import TYPED_FIELDS_SQL, tagged_sql

    source = "(SELECT *, try(decode(msg_value)) AS value FROM sensor_messages)"
    tagged = tagged_sql(source, "kafka_partition, kafka_offset, msg_time, value, msg_value")
    return f"""WITH {tagged},
readings AS (SELECT kafka_partition, kafka_offset, msg_time, {TYPED_FIELDS_SQL} FROM tagged WHERE good)"""


TOPIC_READINGS_SQL = _topic_sql()

PARSE_KAFKA_MESSAGES_SQL = (
    TOPIC_READINGS_SQL + ' SELECT kafka_partition, kafka_offset, msg_time, id, "timestamp", temperature FROM readings'
)

KAFKA_LATEST_PER_KEY_SQL = (
    TOPIC_READINGS_SQL
    + """, ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_time DESC, kafka_partition DESC,
                                                     kafka_offset DESC) AS r FROM readings)
SELECT id, kafka_partition, kafka_offset, "timestamp", temperature FROM ranked WHERE r = 1"""
)

_TOPIC_ORDER = "msg_time, kafka_partition, kafka_offset"

KAFKA_JUMP_ALERT_SQL = (
    TOPIC_READINGS_SQL
    + f""", pairs AS (SELECT kafka_partition, kafka_offset, id,
                  lag(temperature) OVER (PARTITION BY id ORDER BY {_TOPIC_ORDER}) AS prev_temperature, temperature
           FROM readings)
SELECT * FROM pairs WHERE prev_temperature IS NOT NULL
  AND NOT isnan(abs(temperature - prev_temperature)) AND abs(temperature - prev_temperature) > 10"""
)

KAFKA_WINDOW_MIN_SQL = (
    TOPIC_READINGS_SQL
    + f""", marked AS (
  SELECT *, (max("timestamp") OVER (ORDER BY {_TOPIC_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 1
            AS watermark FROM readings),
kept AS (SELECT * FROM marked WHERE NOT coalesce(("timestamp" - ((("timestamp" % 15) + 15) % 15) + 15) <= watermark, false))
SELECT id, ("timestamp" - ((("timestamp" % 15) + 15) % 15)) AS window_start,
       arg_max("timestamp", ({_TOPIC_ORDER})) AS "timestamp",
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS temperature
FROM kept GROUP BY id, window_start"""
)
