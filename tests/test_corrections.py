"""Episodes, corrected windows, one history of all feeds, text in splits and number text."""

import os
import subprocess
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.functions.text import jvm_double_text
from streamlens.operators.episodes import high_temp_episodes
from streamlens.operators.scan import seq_block
from streamlens.plans import corrections, jobs, streams
from streamlens.sinks.jdbc import write_upsert
from streamlens.sources.landing import text_file_source
from tests.conftest import readings_frame

NAN = float("nan")


def test_an_episode_may_span_many_blocks(spark):
    temps = [31.0, 30.0, 31.0, 40.0, 35.0, 36.0, 33.0, NAN, 32.0, 30.5]
    rows = [(i + 1, "a", 100 - i, t) for i, t in enumerate(temps)] + [(20, "b", 5, 31.0), (21, "b", 6, 10.0)]
    for width in (2, 100):
        found = high_temp_episodes(readings_frame(spark, rows), seq_block("seq", width)).orderBy("first_seq").collect()
        assert [tuple(r) for r in found] == [
            ("a", 1, 1, 100, 100, 1, 31.0, False),
            ("a", 3, 7, 98, 94, 5, 40.0, False),
            ("a", 9, 10, 92, 91, 2, 32.0, True),
            ("b", 20, 20, 5, 5, 1, 31.0, False),
        ]


WINDOWS = "id string, window_start bigint, timestamp bigint, temperature double"


def test_windows_are_corrected_once(spark, scratch):
    stored = [("a", 0, 5, 1.0), ("a", 15, 20, 2.0), ("b", 86_400, 86_401, NAN), ("b", 86_415, 86_416, 0.0)]
    full = [("a", 0, 5, 1.0), ("a", 15, 21, 2.0), ("a", 30, 31, NAN), ("b", 86_400, 86_401, NAN), ("b", 86_415, 86_416, -0.0)]
    corrections.store_windows(spark.createDataFrame(stored, WINDOWS), f"{scratch}/table")
    untouched = {f: os.path.getmtime(f"{scratch}/table/day=86400/{f}") for f in os.listdir(f"{scratch}/table/day=86400")}
    found = corrections.correct_windows(spark.createDataFrame(full, WINDOWS), f"{scratch}/table").orderBy("window_start").collect()
    assert [tuple(r)[:3] + tuple(r)[4:] for r in found] == [("a", 15, 21, 20, 2.0), ("a", 30, 31, None, None)]
    table = spark.read.parquet(f"{scratch}/table").drop("day")
    assert sorted(map(repr, table.collect())) == sorted(map(repr, spark.createDataFrame(full[:4] + stored[3:], WINDOWS).collect()))
    assert untouched == {f: os.path.getmtime(f"{scratch}/table/day=86400/{f}") for f in os.listdir(f"{scratch}/table/day=86400")}
    assert corrections.correct_windows(spark.createDataFrame(full, WINDOWS), f"{scratch}/table").count() == 0


def test_a_large_day_is_written_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("streamlens.sinks.table.ROWS_PER_FILE", 100, raising=False)
    stored = spark.range(1000).selectExpr("'a' AS id", "id * 15 AS window_start", "id * 15 AS timestamp", "1D AS temperature")
    corrections.store_windows(stored, f"{scratch}/table")
    full = stored.withColumn("temperature", F.when(F.col("window_start") == 300, 0.5).otherwise(F.col("temperature")))
    assert corrections.correct_windows(full, f"{scratch}/table").count() == 1
    table = spark.read.parquet(f"{scratch}/table")
    assert sorted(map(tuple, table.drop("day").collect())) == sorted(map(tuple, full.collect()))
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 200


def test_one_history_of_both_feeds(spark, scratch):
    lines = ["a, 1, 30", "a, 1, 3e1", "a, 2, -0.0", "b, 1, NaN", "A, 1, 30", "bad"]
    rows = [(i + 1, "f", i + 1, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string").write.parquet(f"{scratch}/reading_lines.parquet")
    topic = [(0, i, bytearray(v.encode())) for i, v in enumerate(["a, 1, 30.0", "a, 2, 0.0", "b, 1, NaN", "a, 1, 31"])]
    messages = spark.createDataFrame(topic, "kafka_partition int, kafka_offset bigint, msg_value binary")
    messages.withColumn("msg_time", F.current_timestamp()).write.parquet(f"{scratch}/sensor_messages.parquet")
    found = corrections.reading_history_job(spark, scratch).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        ("a", 1, 30.0, 2, 1), ("a", 1, 31.0, 0, 1), ("a", 2, 0.0, 1, 1), ("b", 1, NAN, 1, 1), ("A", 1, 30.0, 1, 0),
    ]))


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_lines_are_numbered_across_splits(spark, scratch):
    long = [f"line {i} ü\t" + "x" * (i % 40) for i in range(400)]
    write(f"{scratch}/in/b/long one+two.txt", "\n".join(long).encode() + b"\n")
    write(f"{scratch}/in/a.txt", b"first\r\n\r\n\r\r\nlast\r")
    write(f"{scratch}/in/none.txt", b"")
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(key, "1000")
    try:
        lines = text_file_source(spark, f"{scratch}/in")
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
        rows = lines.orderBy("line_id").collect()
        expected = [("a.txt", i + 1, v) for i, v in enumerate(["first", "", "\r", "last\r"])]
        expected += [("b/long one+two.txt", i + 1, v) for i, v in enumerate(long)]
        assert [(r.file_name, r.line_no, r.value) for r in rows] == expected
        assert [r.line_id for r in rows] == list(range(1, len(rows) + 1))
        work = f"{scratch}/work"
        assert streams.text_folder_load(spark, f"{scratch}/in", work).count() == 404
        write(f"{scratch}/in/c.txt", b"new")
        again = streams.text_folder_load(spark, f"{scratch}/in", work)
        assert again.count() == 405 and again.filter("file_name = 'c.txt'").first().value == "new"
    finally:
        spark.conf.set(key, before)


def test_word_count_of_a_text_folder(spark, scratch):
    write(f"{scratch}/in/a.txt", b"hello world\nhello you\n")
    write(f"{scratch}/in/b.txt", b"you\n")
    rows = jobs.word_count_file_job(spark, "", f"{scratch}/out", "wc", f"{scratch}/in").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, "hello", 1), (1, 1, "world", 1), (2, 0, "hello", 2), (2, 1, "you", 1), (3, 0, "you", 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False) | st.floats(0.001, 1e7), min_size=20, max_size=60))
def test_numbers_have_no_digit_too_many(spark, values):
    rows = spark.createDataFrame([(v,) for v in [*values, 1e23, 2.0**-44]], "x double").select("x", jvm_double_text(F.col("x")).alias("text"))
    for r in rows.collect():
        digits = [t.lower().split("e")[0].replace(".", "").strip("-0") for t in (r.text, repr(r.x))]
        assert float(r.text) == r.x and (len(digits[0]) <= len(digits[1]) or r.text.endswith("4.9E-324"))


class RecordingConnection:
    """Stands in for a database connection."""

    def __init__(self):
        self.done = []

    def cursor(self):
        return self

    def execute(self, statement):
        self.done.append(statement.split(" ")[0])

    def commit(self):
        self.done.append("commit")

    def close(self):
        self.done.append("close")


def test_upsert_stages_rows_and_commits_once(spark):
    connection, staged = RecordingConnection(), []

    def stage(rows, url, table, properties):
        staged.append((url, table, sorted(map(tuple, rows.collect()))))

    latest = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "sensor string, temp double")
    write_upsert(latest, "jdbc:none", "temperatures", lambda: connection, stage=stage)
    assert staged == [("jdbc:none", "temperatures_staging", [("a", 1.0), ("b", 2.0)])]
    assert connection.done == ["UPDATE", "INSERT", "commit", "close"]


def test_work_folder_without_any_setting(scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        "from streamlens.session import local_session, fresh_dir\n"
        "spark = local_session(cores=1)\n"
        "a = fresh_dir(spark, 'x'); spark.range(3).write.parquet(a + '/rows'); b = fresh_dir(spark, 'x')\n"
        "print('RESULT', a.startswith('file:///'), spark.read.parquet(a + '/rows').count(), a.rsplit('/', 1)[0] == b.rsplit('/', 1)[0])"
    )
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_CONF", "PYSPARK_SUBMIT"))} | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", code], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert "RESULT True 3 True" in done.stdout, done.stderr[-2000:]
    assert os.listdir(scratch) == []
