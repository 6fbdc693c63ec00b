"""Streaming jobs run as bounded replays of the landing tables.

Each function streams a table of its data folder as a landing source
(``availableNow``: process everything that has landed, then stop), waits for
the run to end, and returns what the job wrote.  A live deployment calls the
same jobs in :mod:`streamlens.streaming.jobs` with a processing-time trigger
and a landing folder or a topic as the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.readings import parse_readings
from streamlens.plans.sensor_lines import SENSOR_READINGS_SQL, TEMP_JUMP_ALERT_SQL
from streamlens.session import fresh_dir
from streamlens.sources.kafka import MESSAGE_ORDER, bad_messages, decoded_values, parse_messages
from streamlens.sources.tables import read_table
from streamlens.sources.landing import (
    MESSAGES_SCHEMA,
    READING_LINES_SCHEMA,
    READINGS_SCHEMA,
    WORD_LINES_SCHEMA,
    landing_stream,
)
from streamlens.streaming import jobs, offline
from streamlens.streaming.carry import InOrder


def _lines(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    # As a pattern the path finds a table stored as one file and one stored as a folder of files.
    return landing_stream(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]", schema)


def reading_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir, "reading_lines", READING_LINES_SCHEMA)


def word_count_stream(spark: SparkSession, data_dir: str, label: str | None = None) -> DataFrame:
    """Streaming running word count; rows of every occurrence."""
    work = fresh_dir(spark, "word-count-stream")
    jobs.await_done(jobs.word_count_stream_job(_lines(spark, data_dir, "word_lines", WORD_LINES_SCHEMA), work, label))
    return jobs.word_count_stream_rows(spark, work)


def word_count_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming totals per word as a result table."""
    work = fresh_dir(spark, "word-totals-stream")
    jobs.await_done(jobs.word_totals_stream_job(_lines(spark, data_dir, "word_lines", WORD_LINES_SCHEMA), work))
    return jobs.word_totals_table(spark, work)


def temp_jump_stream(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Checkpointed jump alerts over the streamed landing lines."""
    work = fresh_dir(spark, "temp-jump-stream")
    readings = jobs.parsed(reading_lines_stream(spark, data_dir))
    jobs.await_done(jobs.jump_alert_stream_job(readings, work, threshold))
    return jobs.read_rows(spark, f"{work}/out", jobs.ALERT_ROWS).drop("batch_id")


def alert_publish(
    spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None, search_client_factory=None
) -> DataFrame:
    """Jump alerts as messages: sent to a topic and indexed where brokers and a search client are given."""
    work = fresh_dir(spark, "alert-publish")
    readings = jobs.parsed(reading_lines_stream(spark, data_dir))
    jobs.await_done(jobs.alert_publish_job(
        readings, work, bootstrap_servers=bootstrap_servers, search_client_factory=search_client_factory
    ))
    return jobs.read_rows(spark, f"{work}/out", "seq bigint, message string").drop("batch_id")


def rolling_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum per sensor computed on a stream."""
    work = fresh_dir(spark, "rolling-sum-stream")
    readings = jobs.parsed(reading_lines_stream(spark, data_dir))
    jobs.await_done(jobs.rolling_sum_stream_job(readings, work))
    return jobs.read_rows(spark, f"{work}/out", READINGS_SCHEMA).drop("batch_id")


def rising_temp_stream(spark: SparkSession, data_dir: str, horizon_seconds: int = 10) -> DataFrame:
    """Rising-temperature timer on processing time (the lines' receive time).

    Deadlines pending when the replay ends fire at the end.
    """
    work = fresh_dir(spark, "rising-stream")
    lines = reading_lines_stream(spark, data_dir)
    readings = jobs.parsed(lines, keep=("received_at",)).select(
        "seq", "id", "temperature", F.unix_micros("received_at").alias("clock_us")
    )
    query = jobs.rising_alert_stream_job(readings, work, horizon_seconds * 1_000_000, clock="clock_us")
    jobs.await_done(query)
    jobs.fire_pending(spark, work)
    fired = jobs.read_rows(spark, f"{work}/out", "id string, fired_at bigint")
    return fired.select("id", F.timestamp_micros("fired_at").alias("fired_at"), jobs.rising_message().alias("message"))


def sensor_offline_alert(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Sensors without a line for ``minutes`` of receive time: when each went offline and when it came back.

    The replay ends the input, so every sensor ends with an alert that nothing clears.
    """
    work, silence = fresh_dir(spark, "offline-stream"), minutes * 60_000_000
    readings = jobs.parsed(reading_lines_stream(spark, data_dir), keep=("received_at",))
    jobs.await_done(offline.offline_alert_stream_job(readings.withColumn("clock", F.unix_micros("received_at")), work, silence))
    alerts = offline.offline_alerts(spark, work, silence, ended=True)
    return alerts.select("id", F.timestamp_micros("offline_at").alias("offline_at"), F.timestamp_micros("cleared_at").alias("cleared_at"))


SENSOR_OFFLINE_ALERT_SQL = f"""
WITH clocks AS (
  SELECT r.id, r.seq, max(l.received_at) OVER (PARTITION BY r.id ORDER BY r.seq) AS clock
  FROM ({SENSOR_READINGS_SQL}) r JOIN reading_lines l ON l.line_id = r.seq
), pairs AS (
  SELECT id, clock, lead(clock) OVER (PARTITION BY id ORDER BY seq) AS following FROM clocks
)
SELECT id, clock + INTERVAL 10 MINUTE AS offline_at, following AS cleared_at
FROM pairs WHERE following IS NULL OR following >= clock + INTERVAL 10 MINUTE"""


def latest_per_key_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-arrived reading per sensor, kept current batch by batch."""
    work = fresh_dir(spark, "latest-stream")
    readings = jobs.parsed(reading_lines_stream(spark, data_dir))
    jobs.await_done(jobs.latest_per_key_stream_job(readings, work))
    return jobs.latest_store_view(spark, work, "id string, seq bigint, timestamp bigint, temperature double")


def _exact_windows(spark: SparkSession, readings: DataFrame, work: str, reorder: InOrder | None = None, **options) -> DataFrame:
    jobs.await_done(jobs.window_min_stream_job(readings, work, reorder=reorder, **options))
    if reorder:
        reorder.finish(spark)
    jobs.flush_windows(spark, work)
    return jobs.window_rows(spark, work)


def window_min_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-second window minimum per sensor with a 1-second per-reading watermark."""
    readings = jobs.parsed(reading_lines_stream(spark, data_dir))
    return _exact_windows(spark, readings, fresh_dir(spark, "window-min-stream"))


def window_min_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-second window minimum with Spark's micro-batch watermark."""
    work = fresh_dir(spark, "window-min-native")
    control_dir = f"{work}/control"
    spark.createDataFrame([], READINGS_SCHEMA).write.mode("overwrite").parquet(f"{control_dir}/start")
    readings = jobs.parsed(reading_lines_stream(spark, data_dir))
    control = spark.readStream.schema(READINGS_SCHEMA).parquet(control_dir)
    jobs.await_done(jobs.native_window_min_job(readings, control, work))
    # The end marker must lie after every reading that has landed.
    landed = parse_readings(read_table(spark, data_dir, "reading_lines"))
    newest = landed.agg(F.max("timestamp")).first()[0]
    if newest is not None:
        end = spark.createDataFrame([(None, None, int(newest) + 60, 0.0)], READINGS_SCHEMA)
        end.write.mode("overwrite").parquet(f"{control_dir}/end")
        jobs.await_done(jobs.native_window_min_job(readings, control, work))
    return jobs.window_rows(spark, work)


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir, "sensor_messages", MESSAGES_SCHEMA)


def _in_order(spark: SparkSession, data_dir: str, work: str) -> InOrder:
    """Topic messages released in order, whatever micro-batches they come in."""
    parts = read_table(spark, data_dir, "sensor_messages").select("kafka_partition").distinct().collect()
    return InOrder(f"{work}/reorder", [p[0] for p in parts])


def kafka_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every topic message's value as text, keyed by partition and offset."""
    work = fresh_dir(spark, "topic-ingest")
    jobs.await_done(jobs.topic_ingest_job(decoded_values(_topic(spark, data_dir)), work))
    return jobs.read_rows(spark, f"{work}/out", "kafka_partition int, kafka_offset bigint, value string").drop("batch_id")


def kafka_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 15-second window minimum over topic readings; other messages are quarantined."""
    work, messages = fresh_dir(spark, "topic-window-min"), _topic(spark, data_dir)
    jobs.await_done(jobs.quarantine_job(bad_messages(messages), work))
    reorder = _in_order(spark, data_dir, work)
    return _exact_windows(spark, parse_messages(messages), work, reorder, order=MESSAGE_ORDER, position=F.unix_micros("msg_time"))


def kafka_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts over topic readings in message order."""
    work = fresh_dir(spark, "topic-jump")
    readings = parse_messages(_topic(spark, data_dir))
    reorder = _in_order(spark, data_dir, work)
    query = jobs.jump_alert_stream_job(
        readings, work, threshold, reorder=reorder, order=MESSAGE_ORDER, carry=("kafka_partition", "kafka_offset"),
        position=F.unix_micros("msg_time"),
    )
    jobs.await_done(query)
    reorder.finish(spark)
    schema = "kafka_partition int, kafka_offset bigint, id string, prev_temperature double, temperature double"
    return jobs.read_rows(spark, f"{work}/out", schema).drop("batch_id")


def rising_temp_wall_clock(
    spark: SparkSession, data_dir: str, horizon_seconds: int = 10, linger: int = 15
) -> DataFrame:
    """The rising alert on the running job's wall clock.

    Processes all landed lines, then keeps running for the horizon plus
    ``linger`` seconds so pending timers can fire, and stops; what fired
    depends on when rows arrived.
    """
    work = fresh_dir(spark, "rising-wall-clock")
    readings = jobs.parsed(reading_lines_stream(spark, data_dir)).select("seq", "id", "temperature")
    query = jobs.wall_clock_rising_job(readings, work, horizon_seconds * 1000, {"processingTime": "2 seconds"})
    try:
        jobs.await_input_read(query)
        query.awaitTermination(horizon_seconds + linger)
    finally:
        query.stop()
    fired = jobs.read_rows(spark, f"{work}/out", "id string, fired_at bigint").drop("batch_id")
    return fired.select(
        "id",
        F.timestamp_millis("fired_at").alias("fired_at"),
        jobs.rising_message().alias("message"),
    )


def text_folder_load(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Load all text files below ``folder`` that the job with this work folder has not loaded yet; returns the whole table."""
    work = work or fresh_dir(spark, "text-folder")
    jobs.await_done(jobs.text_folder_job(spark, folder, work))
    return jobs.text_folder_table(spark, work)


def temp_jump_resume(spark: SparkSession, data_dir: str, stop: int | None = None) -> DataFrame:
    """Jump alerts of a run that goes on from the checkpoint of a stopped one.

    Lines up to ``stop`` land first; the rest after the first run has ended.
    Without ``stop`` the runs meet halfway between the first and last line id.
    """
    lines = read_table(spark, data_dir, "reading_lines")
    if stop is None:
        low, high = lines.agg(F.min("line_id"), F.max("line_id")).first()
        stop = 0 if low is None else (low + high) // 2
    work = fresh_dir(spark, "temp-jump-resume")
    landing = f"{work}/landing"
    lines.filter(F.col("line_id") <= stop).write.parquet(f"{landing}/part-1")
    source = landing_stream(spark, f"{landing}/*", READING_LINES_SCHEMA)
    jobs.await_done(jobs.jump_alert_stream_job(jobs.parsed(source), work))
    first = jobs.read_rows(spark, f"{work}/out", jobs.ALERT_ROWS).agg(F.max("batch_id")).first()[0]
    lines.filter(F.col("line_id") > stop).write.parquet(f"{landing}/part-2")
    jobs.await_done(jobs.jump_alert_stream_job(jobs.parsed(source), work))
    rows = jobs.read_rows(spark, f"{work}/out", jobs.ALERT_ROWS)
    return rows.filter(F.col("batch_id") > F.lit(-1 if first is None else first)).drop("batch_id")


TEMP_JUMP_RESUME_SQL = (
    f"SELECT * FROM ({TEMP_JUMP_ALERT_SQL}) WHERE seq > (SELECT (min(line_id) + max(line_id)) // 2 FROM reading_lines)"
)
