"""The sensor topic: reading it, decoding values and parsing readings.

A live job reads the topic with Spark's Kafka source; a stored copy of the
topic with the same columns (``kafka_partition, kafka_offset, msg_time,
msg_key, msg_value, topic``) goes through the same functions, so replays and
tests share the decoding and parsing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import decode_utf8, is_utf8
from streamlens.operators.readings import reading_fields

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "msg_time", "msg_key", "msg_value", "topic"]
# Arrival order of topic readings across partitions.
MESSAGE_ORDER = ("msg_time", "kafka_partition", "kafka_offset")


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "sensor",
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic``; records renamed to the message columns.

    Without a checkpoint the query starts at ``starting_offsets`` (latest by
    default, like a new consumer group); after a restart Spark resumes from
    the offsets stored in the query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return to_messages(reader.load())


def to_messages(records: DataFrame) -> DataFrame:
    """Spark Kafka records (``partition, offset, timestamp, key, value, topic``)
    as message columns."""
    return records.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("topic"),
    )


def decoded_values(messages: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, value``: values as text, malformed
    bytes replaced by U+FFFD, null values kept null."""
    return messages.select("kafka_partition", "kafka_offset", decode_utf8(F.col("msg_value")).alias("value"))


def tag_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``_good`` and the parsed ``id, timestamp, temperature``."""
    text = F.when(is_utf8(F.col("msg_value")), F.col("msg_value").cast("string"))
    good, identity, timestamp, temperature = reading_fields(text)
    return messages.select(
        "*",
        (F.col("msg_value").isNotNull() & is_utf8(F.col("msg_value")) & good).alias("_good"),
        identity.alias("id"),
        timestamp.alias("timestamp"),
        temperature.alias("temperature"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Readings from good messages: ``kafka_partition, kafka_offset,
    msg_time, id, timestamp, temperature``.  Retries are readings too."""
    return tag_messages(messages).filter("_good").select(
        "kafka_partition", "kafka_offset", "msg_time", "id", "timestamp", "temperature"
    )


def bad_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: messages that are null, not UTF-8 or not a reading,
    with partition, offset and raw bytes."""
    return tag_messages(messages).filter(~F.col("_good")).select("kafka_partition", "kafka_offset", "msg_value")
