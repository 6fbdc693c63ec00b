import json
import math
from collections import Counter

from pyspark.sql import functions as F

from streamlens.sinks import jdbc, kafka, redis, search
from streamlens.sinks.text import labelled, pair_text, tagged_text_sink
from tests.conftest import readings_frame


class RecordingPipeline:
    """Stands in for a key-value client; records HSET calls in a file."""

    def __init__(self, path):
        self.path = path
        self.pending = []

    def hset(self, name, field, value):
        self.pending.append((name, field, value))

    def execute(self):
        with open(self.path, "a") as f:
            for item in self.pending:
                f.write(json.dumps(item) + "\n")
        self.pending = []


class RecordingClient:
    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return RecordingPipeline(self.path)


def replay_hash(path):
    content = {}
    with open(path) as f:
        for line in f:
            name, field, value = json.loads(line)
            content[(name, field)] = value
    return content


def test_hash_entries_last_write_wins(spark, scratch):
    df = readings_frame(spark, [(1, "a", 0, 25.0), (2, "b", 0, 25.0), (3, "a", 0, 1.0e7), (4, "c", 0, float("nan"))])
    as_written = redis.hash_entries(df, F.col("temperature").cast("string"), F.col("id"))
    assert {(r.field, r.value) for r in as_written.collect()} == {("25.0", "b"), ("1.0E7", "a"), ("NaN", "c")}
    by_id = redis.hash_entries(df, F.col("id"), F.col("temperature").cast("string"))
    log = f"{scratch}/hash.log"
    redis.redis_hash_sink(by_id, lambda: RecordingClient(log))
    first = replay_hash(log)
    redis.redis_hash_sink(by_id, lambda: RecordingClient(log))
    assert replay_hash(log) == first == {("sensor_temp", "a"): "1.0E7", ("sensor_temp", "b"): "25.0", ("sensor_temp", "c"): "NaN"}


def test_bulk_lines(spark):
    docs = spark.createDataFrame([("7", "sensor_1", "25.0", "1547718200")], "seq string, sensor_id string, temperature string, ts string")
    plain = search.bulk_lines(docs).first().value.split("\n")
    assert json.loads(plain[0]) == {"index": {"_index": "sensor", "_type": "readingdata"}}
    assert json.loads(plain[1]) == {"sensor_id": "sensor_1", "temperature": "25.0", "ts": "1547718200"}
    keyed = search.bulk_lines(docs, id_col="seq").first().value.split("\n")
    assert json.loads(keyed[0])["index"]["_id"] == "7"


def test_upsert_table(spark):
    current = spark.createDataFrame(
        [("sensor_1", 1.0), ("sensor_1", 2.0), ("sensor_2 ", 3.0), ("sensor_3", None)], "sensor string, temp double"
    )
    readings = spark.createDataFrame(
        [(1, "sensor_1", 0, 10.0), (2, "sensor_1", 0, 11.0), (3, "sensor_2", 0, 5.0), (4, "sensor_2", 0, float("nan")), (5, "sensor_4", 0, float("nan"))],
        "reading_id bigint, sensor_id string, ts_ms bigint, temperature double",
    )
    once = jdbc.apply_upsert(current, readings)
    got = Counter((r.sensor, r.temp) for r in once.collect())
    assert got == Counter([("sensor_1", 11.0), ("sensor_1", 11.0), ("sensor_2 ", 3.0), ("sensor_3", None), ("sensor_2", 5.0)])
    twice = Counter((r.sensor, r.temp) for r in jdbc.apply_upsert(once, readings).collect())
    assert twice == got


def test_upsert_statements():
    update, insert = jdbc.upsert_statements("temperatures", "staging")
    assert update.startswith("UPDATE temperatures SET temp") and "WHERE EXISTS" in update
    assert insert.startswith("INSERT INTO temperatures (sensor, temp)") and "NOT EXISTS" in insert


def test_topic_records_and_lines(spark, scratch):
    df = spark.createDataFrame([("hello", 3)], "word string, n bigint")
    rec = kafka.topic_records(df.select(pair_text(F.col("word"), F.col("n")).alias("value"))).first()
    assert rec.key is None and rec.value == "(hello,3)"
    tagged_text_sink(df, pair_text(F.col("word"), F.col("n")), f"{scratch}/out", label="wc")
    assert spark.read.text(f"{scratch}/out").first().value == "wc> (hello,3)"
    assert df.select(labelled(F.lit("x"))).first()[0] == "x"
    assert not math.isnan(1.0)


def test_jobs_write_through_clients(spark, scratch, data_root):
    from streamlens.plans import jobs

    folder = f"{data_root}/sf0.001"
    log = f"{scratch}/hash.log"
    entries = jobs.redis_temp_hash_job(spark, folder, client_factory=lambda: RecordingClient(log), by_id=True)
    assert {("sensor_temp", r.field): r.value for r in entries.collect()} == replay_hash(log)
    docs = jobs.search_index_job(spark, folder, with_ids=True, bulk_folder=f"{scratch}/bulk")
    bodies = [r.value for r in spark.read.text(f"{scratch}/bulk").collect()]
    assert len(bodies) == 2 * docs.count()


def test_versioned_upsert_statements():
    update, insert = jdbc.versioned_upsert_statements("windows", "stage", "id", "window_start", ("timestamp", "temperature"))
    assert "s.window_start > windows.window_start" in update
    assert insert.startswith("INSERT INTO windows (id, window_start, timestamp, temperature)")
