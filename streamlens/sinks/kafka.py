"""Publishing rows to a message topic with Spark's Kafka sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def topic_records(df: DataFrame, value: str | Column = "value", key: str | Column | None = None) -> DataFrame:
    """The ``key, value`` records the Kafka sink writes; no key by default."""
    value_col = F.col(value) if isinstance(value, str) else value
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(key_col.cast("string").alias("key"), value_col.cast("string").alias("value"))


def kafka_sink(df: DataFrame, bootstrap_servers: str, topic: str, value: str | Column = "value", key: str | Column | None = None) -> None:
    """Publish a batch DataFrame to ``topic``."""
    (
        topic_records(df, value, key)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def kafka_stream_sink(
    df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, value: str | Column = "value"
) -> DataStreamWriter:
    """A stream writer publishing ``value`` to ``topic`` (call ``start()``)."""
    return (
        topic_records(df, value)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
