"""Batch jobs that write their results: files in, files out.

Each job computes its rows with the operators, stores them once in the
session's checkpoint folder (so the written outputs and the returned frame
come from one computation), writes its outputs and returns the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import jvm_double_text
from streamlens.operators.readings import GOOD, tag_lines
from streamlens.plans import devices, sensor_lines, words
from streamlens.session import checkpoint_root, fresh_dir
from streamlens.sinks.jdbc import latest_temperatures, window_upsert_each_batch, write_upsert
from streamlens.sinks.kafka import kafka_sink
from streamlens.sinks.redis import redis_hash_sink
from streamlens.sinks.search import search_index_sink, write_bulk_files
from streamlens.sinks.text import labelled, pair_text
from streamlens.sources.landing import READINGS_SCHEMA, text_file_source
from streamlens.sources.tables import read_table


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def word_count_file_job(
    spark: SparkSession, data_dir: str, output: str | None = None, label: str | None = None, text_folder: str | None = None
) -> DataFrame:
    """Running word count over text lines, written as ``label> (word,n)`` lines.

    The lines are those of the table ``word_lines``, or of the text files below ``text_folder``.

    Returns ``line_id, pos, word, n``.  Each output file lists its rows in
    occurrence order; no global sort is paid for.
    """
    if text_folder:
        rows = _stored(words.running_word_count_of_lines(_stored(text_file_source(spark, text_folder))))
    else:
        rows = _stored(words.running_word_count(spark, data_dir))
    output = output or fresh_dir(spark, "word-count") + "/lines"
    ordered = rows.sortWithinPartitions("line_id", "pos")
    ordered.select(labelled(pair_text(F.col("word"), F.col("n")), label).alias("value")).write.mode("overwrite").text(output)
    return rows


def sensor_file_ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None, fail_on_bad_line: bool = False
) -> DataFrame:
    """Parse the landing lines once; write readings and the quarantine.

    Both outputs come from one pass: the parsed lines are written as one
    dataset partitioned by ``kind`` (``reading`` or ``bad``).  Returns the
    readings ``seq, id, timestamp, temperature``.  With ``fail_on_bad_line``
    the job stops at the first bad line instead.
    """
    output = output or fresh_dir(spark, "sensor-ingest")
    tagged = tag_lines(read_table(spark, data_dir, sensor_lines.LINES))
    bad = F.lit("bad")
    if fail_on_bad_line:
        bad = F.raise_error(F.concat(F.lit("not a reading: line "), F.col("line_id").cast("string"))).cast("string")
    out = tagged.select(
        F.when(F.col(GOOD), F.lit("reading")).otherwise(bad).alias("kind"),
        F.col("line_id").alias("seq"),
        "id",
        "timestamp",
        "temperature",
        "file_name",
        "line_no",
        F.when(~F.col(GOOD), F.col("value")).alias("value"),
    )
    out.write.mode("overwrite").partitionBy("kind").parquet(output)
    readings = spark.read.schema(f"{READINGS_SCHEMA}, kind string").parquet(output)
    return readings.filter("kind = 'reading'").select("seq", "id", "timestamp", "temperature")


def low_temp_side_output_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Route readings to ``main`` and ``low-temp`` in one pass.

    Written as text lines labelled with their channel, partitioned by
    channel so each output is its own folder.  Returns the routed readings.
    """
    routed = _stored(sensor_lines.low_temp_side_output(spark, data_dir))
    output = output or fresh_dir(spark, "side-output")
    text = F.concat(
        F.col("channel"), F.lit("> "),
        F.concat(F.lit("SensorReading("), F.col("id"), F.lit(","), F.col("timestamp").cast("string"), F.lit(","),
                 jvm_double_text(F.col("temperature")), F.lit(")")),
    )
    routed.select("channel", text.alias("value")).write.mode("overwrite").partitionBy("channel").text(output)
    return routed


def prefix_format_publish_job(
    spark: SparkSession, data_dir: str, keyword: str = "sensor_1",
    bootstrap_servers: str | None = None, topic: str = "test",
) -> DataFrame:
    """Readings whose id starts with ``keyword`` as SensorReading text,
    published without a key to ``topic`` when brokers are given."""
    messages = sensor_lines.prefix_format_publish(spark, data_dir, keyword)
    if bootstrap_servers:
        kafka_sink(messages, bootstrap_servers, topic, value="value")
    return messages


def redis_temp_hash_job(spark: SparkSession, data_dir: str, client_factory=None, by_id: bool = False) -> DataFrame:
    """The final ``sensor_temp`` hash: temperature text to sensor id as the
    feed writes it, or sensor id to temperature text with ``by_id``.
    Written with HSET from the executors when a client factory is given."""
    entries = sensor_lines.temp_hash_by_id(spark, data_dir) if by_id else sensor_lines.temp_hash_as_written(spark, data_dir)
    if client_factory is not None:
        redis_hash_sink(entries, client_factory)
    return entries


def search_index_job(
    spark: SparkSession, data_dir: str, with_ids: bool = False, client_factory=None, bulk_folder: str | None = None
) -> DataFrame:
    """Every reading as an all-string document for index ``sensor``.

    With ``with_ids`` each document carries its arrival sequence as id, so a
    rerun overwrites instead of adding copies.  Documents are posted with a
    client factory or written as bulk bodies to ``bulk_folder``.
    """
    docs = sensor_lines.search_documents_with_ids(spark, data_dir) if with_ids else sensor_lines.search_documents(spark, data_dir)
    id_col = "doc_id" if with_ids else None
    if client_factory is not None:
        search_index_sink(docs, client_factory, id_col=id_col)
    if bulk_folder:
        write_bulk_files(docs, bulk_folder, id_col=id_col)
    return docs


def redis_hash_by_id_job(spark: SparkSession, data_dir: str, client_factory=None) -> DataFrame:
    """The ``sensor_temp`` hash keyed by sensor id, written when a client factory is given."""
    return redis_temp_hash_job(spark, data_dir, client_factory, by_id=True)


def search_index_with_ids_job(spark: SparkSession, data_dir: str, client_factory=None, bulk_folder: str | None = None) -> DataFrame:
    """Documents with an id each, so that indexing them again overwrites them."""
    return search_index_job(spark, data_dir, True, client_factory, bulk_folder or f"{fresh_dir(spark, 'search-index')}/bulk")


def temperature_upsert_job(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "temperatures", **connection) -> DataFrame:
    """Upsert every device's latest temperature into the relational table at ``url``.

    ``connection`` is passed to ``sinks.jdbc.write_upsert``.  Returns the
    table's content after the upsert; without ``url`` nothing is written.
    """
    if url:
        write_upsert(latest_temperatures(read_table(spark, data_dir, "device_readings")), url, table, **connection)
    return devices.temperature_upsert(spark, data_dir)


def window_min_upsert_job(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "window_minima", **connection) -> DataFrame:
    """Keep each sensor's newest closed window in the relational table at ``url``; returns those windows."""
    rows = _stored(sensor_lines.window_min_upsert(spark, data_dir))
    if url:
        window_upsert_each_batch(url, table, **connection)(rows, 0)
    return rows
