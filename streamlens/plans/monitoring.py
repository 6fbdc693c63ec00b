"""Operational reports over the sensor feed: silences, daily summaries and
the health of the topic's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import window_start
from streamlens.operators import episodes, windows
from streamlens.operators.scan import DEFAULT_ROWS_PER_BLOCK, Previous, Running, keyed_scan, plan_blocks, row_blocks, seq_block
from streamlens.plans.sensor_lines import READINGS_SQL, blocks_of, readings_of
from streamlens.plans.topic import TOPIC_READINGS_SQL
from streamlens.sources.kafka import tag_messages
from streamlens.sources.tables import read_table


def sensor_silence_report(
    spark: SparkSession, data_dir: str, threshold: int = 600, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Per sensor, every silence longer than ``threshold`` seconds.

    Readings of a sensor are put in event-time order (ties by arrival); a
    silence runs from one reading's timestamp to the next one's.  Rows:
    ``id, silence_start, silence_end, seconds``.
    """
    readings = readings_of(spark, data_dir).select("seq", "id", "timestamp")
    block = row_blocks(readings, "timestamp", rows_per_block)
    scanned = keyed_scan(readings, ["id"], ["timestamp", "seq"], block, [Previous("silence_start", "timestamp")])
    gaps = scanned.select(
        "id", "silence_start", F.col("timestamp").alias("silence_end"),
        (F.col("timestamp") - F.col("silence_start")).alias("seconds"),
    )
    return gaps.filter(F.col("seconds") > F.lit(threshold))


def high_temp_episodes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Each stretch of a sensor above ``threshold``, with its length and peak."""
    return episodes.high_temp_episodes(readings_of(spark, data_dir), blocks_of(spark, data_dir).of("seq"), threshold)


def daily_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, NaN readings, lowest and highest
    (NaN left out, infinities kept) and the mean of the finite readings."""
    readings = readings_of(spark, data_dir)
    t = F.col("temperature")
    finite = ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))
    usable = F.when(~F.isnan(t), t)
    return readings.groupBy("id", window_start(F.col("timestamp"), 86400).alias("day_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.isnan(t).cast("bigint")).alias("nan_readings"),
        F.min(usable).alias("lowest"),
        F.max(usable).alias("highest"),
        F.avg(F.when(finite, t)).alias("mean"),
    )


def high_sensor_timeline(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """For every minute with a reading: how many sensors are known at its end, and how many of them are high.

    A sensor is high if its latest reading by timestamp (ties by arrival) is
    above ``threshold``; it keeps that state while silent.  Each sensor and
    minute becomes one row before the shuffle, and only changes are added up.
    """
    t = F.col("temperature")
    high = (~F.isnan(t) & (t > F.lit(threshold))).cast("bigint")
    minute = window_start(F.col("timestamp"), 60).alias("minute_start")
    states = readings_of(spark, data_dir).groupBy("id", minute).agg(F.max_by(high, F.struct("timestamp", "seq")).alias("_high"))
    block = seq_block("minute_start", 60 * DEFAULT_ROWS_PER_BLOCK)
    changes = keyed_scan(states, ["id"], ["minute_start"], block, [Previous("_before", "_high")])
    minutes = changes.groupBy("minute_start").agg(
        F.count_if(F.col("_before").isNull()).alias("_new"),
        F.sum(F.col("_high") - F.coalesce("_before", F.lit(0))).alias("_turned"),
    )
    totals = keyed_scan(minutes, [], ["minute_start"], block, [Running("sensors", "sum", "_new"), Running("high", "sum", "_turned")])
    return totals.select("minute_start", "sensors", "high")


def watermark_delay_report(spark: SparkSession, data_dir: str, length: int = 15) -> DataFrame:
    """How many readings each watermark delay drops from windows of ``length`` seconds.

    One row for no delay and one for every whole second of delay that drops
    fewer readings than one second less; no rows without readings.  All delays
    come from one scan: a reading is dropped by every delay up to the time by
    which its window had ended before the latest timestamp seen.
    """
    marked = windows.mark_late(readings_of(spark, data_dir), blocks_of(spark, data_dir, keyed=False), length, delay=0)
    behind = F.col("watermark") - window_start(F.col("timestamp"), length) - F.lit(length)
    # The first delay that keeps the reading.
    kept_from = F.greatest(F.coalesce(behind + 1, F.lit(0)), F.lit(0)).cast("bigint")
    counts = marked.groupBy(kept_from.alias("delay")).agg(F.count(F.lit(1)).alias("_readings"))
    scanned = keyed_scan(counts, [], ["delay"], seq_block("delay", DEFAULT_ROWS_PER_BLOCK), [
        Running("_kept", "sum", "_readings"), Running("_dropped", "sum", "_readings", inclusive=False, reverse=True),
    ])
    dropped = F.coalesce("_dropped", F.lit(0)).cast("bigint")
    return scanned.select("delay", dropped.alias("dropped"), (dropped / (F.col("_kept") + dropped)).alias("share"))


def kafka_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offsets seen, first and last offset, offsets
    missing in between, producer retries (a value equal to the one at the
    previous offset) and messages that are not readings."""
    messages = read_table(spark, data_dir, "sensor_messages").select("kafka_partition", "kafka_offset", "msg_value")
    distinct = messages.dropDuplicates(["kafka_partition", "kafka_offset"])
    blocks = plan_blocks(read_table(spark, data_dir, "sensor_messages"), "kafka_offset")
    scanned = keyed_scan(
        distinct, ["kafka_partition"], ["kafka_offset"], seq_block("kafka_offset", blocks.width),
        [Previous("_prev_offset", "kafka_offset"), Previous("_prev_value", "msg_value")],
    )
    retry = (
        (F.col("_prev_offset") == F.col("kafka_offset") - 1)
        & F.col("msg_value").isNotNull()
        & (F.col("_prev_value") == F.col("msg_value"))
    )
    tagged = tag_messages(scanned.withColumn("_retry", retry))
    return tagged.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("offsets"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.sum(F.coalesce(F.col("_retry"), F.lit(False)).cast("bigint")).alias("retries"),
        F.sum((~F.col("_good")).cast("bigint")).alias("bad"),
    )


SENSOR_SILENCE_REPORT_SQL = (
    READINGS_SQL
    + """, ordered AS (SELECT id, lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS silence_start,
                          "timestamp" AS silence_end FROM readings)
SELECT id, silence_start, silence_end, silence_end - silence_start AS seconds FROM ordered
WHERE silence_end - silence_start > 600"""
)

HIGH_TEMP_EPISODES_SQL = READINGS_SQL + """, marked AS (
  SELECT *, temperature > 30 AND NOT isnan(temperature) AS high,
    count(*) FILTER (NOT (temperature > 30 AND NOT isnan(temperature))) OVER (PARTITION BY id ORDER BY seq) AS run,
    max(seq) OVER (PARTITION BY id) AS newest
  FROM readings)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min("timestamp", seq) AS first_timestamp,
  arg_max("timestamp", seq) AS last_timestamp, count(*) AS readings, max(temperature) AS peak, max(seq) = max(newest) AS ongoing
FROM marked WHERE high GROUP BY id, run"""

HIGH_SENSOR_TIMELINE_SQL = READINGS_SQL + """, minutes AS (
  SELECT DISTINCT "timestamp" - ((("timestamp" % 60) + 60) % 60) AS minute_start FROM readings),
spans AS (
  SELECT id, "timestamp" AS since, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS until,
    temperature > 30 AND NOT isnan(temperature) AS high
  FROM readings)
SELECT minute_start, count(*) AS sensors, count(*) FILTER (high) AS high
FROM minutes JOIN spans ON since < minute_start + 60 AND (until IS NULL OR until >= minute_start + 60) GROUP BY minute_start"""

WATERMARK_DELAY_REPORT_SQL = READINGS_SQL + """, behind AS (
  SELECT max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - ("timestamp" - ((("timestamp" % 15) + 15) % 15) + 15) AS lag FROM readings),
delays AS (SELECT 0 AS delay UNION SELECT lag + 1 FROM behind WHERE lag >= 0)
SELECT delay, count(*) FILTER (lag >= delay) AS dropped, dropped / count(*) AS share FROM delays, behind GROUP BY delay"""

DAILY_SENSOR_SUMMARY_SQL = (
    READINGS_SQL
    + """ SELECT id, ("timestamp" - ((("timestamp" % 86400) + 86400) % 86400)) AS day_start, count(*) AS readings,
       sum(isnan(temperature)::BIGINT) AS nan_readings,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS lowest,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS highest,
       avg(temperature) FILTER (WHERE isfinite(temperature)) AS mean
FROM readings GROUP BY id, day_start"""
)


def _partition_sql() -> str:
    from streamlens.plans.sensor_lines import tagged_sql

    tagged = tagged_sql(
        "(SELECT *, try(decode(msg_value)) AS value FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM sensor_messages))",
        "kafka_partition, kafka_offset, value, msg_value",
    )
    return f"""WITH {tagged},
flagged AS (
  SELECT *, coalesce(lag(kafka_offset) OVER w = kafka_offset - 1 AND msg_value IS NOT NULL
                     AND lag(msg_value) OVER w = msg_value, false) AS retry
  FROM tagged WINDOW w AS (PARTITION BY kafka_partition ORDER BY kafka_offset))
SELECT kafka_partition, count(*) AS offsets, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing, sum(retry::BIGINT) AS retries,
       sum((NOT good)::BIGINT) AS bad
FROM flagged GROUP BY kafka_partition"""


KAFKA_PARTITION_REPORT_SQL = _partition_sql()
