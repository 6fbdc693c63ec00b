import os
import time

from streamlens.sources.landing import line_stream_source, text_file_source
from streamlens.sources.kafka import bad_messages, decoded_values, parse_messages
from streamlens.streaming import jobs


def write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)
    time.sleep(0.05)


def test_text_file_source_numbers_lines(spark, scratch):
    write_text(f"{scratch}/in", "a.txt", "hello world\nhello flink\n")
    write_text(f"{scratch}/in", "b.txt", "how are you\n\nand you")
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in text_file_source(spark, f"{scratch}/in").collect())
    assert rows == [
        ("a.txt", 1, "hello world"), ("a.txt", 2, "hello flink"),
        ("b.txt", 1, "how are you"), ("b.txt", 2, ""), ("b.txt", 3, "and you"),
    ]


def test_line_stream_source_feeds_a_stream(spark, scratch):
    write_text(f"{scratch}/in", "a.txt", "x y\n")
    write_text(f"{scratch}/in", "b.txt", "y\n")
    lines = line_stream_source(spark, f"{scratch}/in", max_files_per_trigger=1)
    numbered = lines.selectExpr("cast(line_no as bigint) * 1000 + length(file_name) as line_id", "value")
    query = numbered.writeStream.format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    jobs.await_done(query)
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["x y", "y"]


def test_topic_messages(spark):
    # Made-up topic records: a good reading, a retry of it, a tombstone,
    # bytes that are not UTF-8, and a header line.
    rows = [
        (0, 10, b"sensor_1, 5, 25.0"),
        (0, 11, b"sensor_1, 5, 25.0"),
        (1, 3, None),
        (1, 4, b"sensor_2, 6, \xff1.0"),
        (2, 7, b"id,timestamp,temperature"),
    ]
    msgs = spark.createDataFrame(
        [(p, o, None, None, bytearray(v) if v is not None else None, "sensor") for p, o, v in rows],
        "kafka_partition int, kafka_offset bigint, msg_time timestamp, msg_key binary, msg_value binary, topic string",
    )
    good = sorted((r.kafka_partition, r.kafka_offset, r.id) for r in parse_messages(msgs).collect())
    assert good == [(0, 10, "sensor_1"), (0, 11, "sensor_1")]
    assert sorted((r.kafka_partition, r.kafka_offset) for r in bad_messages(msgs).collect()) == [(1, 3), (1, 4), (2, 7)]
    text = {(r.kafka_partition, r.kafka_offset): r.value for r in decoded_values(msgs).collect()}
    assert text[(1, 3)] is None and text[(1, 4)] == "sensor_2, 6, �1.0"
