import math
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamlens.operators.alerts import rising_temp_alert, temp_jump_alert
from streamlens.operators.aggregates import rolling_sum
from streamlens.operators.readings import parse_readings
from streamlens.operators.scan import Blocks, seq_block
from streamlens.operators.windows import window_min_with_watermark
from streamlens.operators.words import running_word_count, tokenize
from streamlens.sources.landing import READING_LINES_SCHEMA, READINGS_SCHEMA, WORD_LINES_SCHEMA, landing_stream
from streamlens.streaming import jobs
from tests.conftest import SENSOR_SAMPLE, lines_frame


def land(folder, name, columns):
    """Drop one parquet file into a landing folder."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    time.sleep(0.05)


def land_lines(folder, name, rows, received=False):
    cols = {
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "file_name": pa.array(["landing/x.txt"] * len(rows)),
        "line_no": pa.array([r[0] for r in rows], pa.int32()),
        "value": pa.array([r[1] for r in rows]),
    }
    if received:
        cols["received_at"] = pa.array([r[2] * 1_000_000 for r in rows], pa.timestamp("us", tz="UTC"))
        cols["file_time"] = cols["received_at"]
    land(folder, name, cols)


def stream(spark, folder, schema):
    return landing_stream(spark, folder, schema, max_files_per_trigger=1)


WORDS = ["a b a", "", "b  c", "a", "c c a b", " ", "b"]


def test_word_count_stream_matches_batch_across_restart(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rows = [(i * 10, v) for i, v in enumerate(WORDS)]
    land_lines(landing, "f0", rows[:3])
    land_lines(landing, "f1", rows[3:5])
    jobs.await_done(jobs.word_count_stream_job(stream(spark, landing, WORD_LINES_SCHEMA), work, label="wc"))
    land_lines(landing, "f2", rows[5:])
    jobs.await_done(jobs.word_count_stream_job(stream(spark, landing, WORD_LINES_SCHEMA), work, label="wc"))
    got = sorted((r.line_id, r.pos, r.word, r.n) for r in jobs.word_count_stream_rows(spark, work).collect())
    batch = spark.createDataFrame(rows, "line_id bigint, value string")
    expected = sorted(tuple(r) for r in running_word_count(tokenize(batch), block_width=20).select("line_id", "pos", "word", "n").collect())
    assert got == expected
    lines = [r.value for r in spark.read.text(f"{work}/out/lines").collect()]
    assert "wc> (a,1)" in lines and len(lines) == len(expected)
    totals_work = f"{scratch}/totals"
    jobs.await_done(jobs.word_totals_stream_job(stream(spark, landing, WORD_LINES_SCHEMA), totals_work))
    totals = {r.word: r.n for r in jobs.word_totals_table(spark, totals_work).collect()}
    assert totals == {"a": 4, "b": 4, "c": 3, "": 2}


SERIES = ["s, 1, 20", "s, 2, 30", "t, 2, 5", "s, 3, NaN", "s, 4, 40.5", "s, 5, 25", "t, 9, 50", "s, 6, Infinity", "t, 10, 40"]


def test_jump_and_rolling_streams_carry_state(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [(i + 1, v) for i, v in enumerate(SERIES)]
    for i in range(0, len(rows), 2):
        land_lines(landing, f"f{i:02d}", rows[i:i + 2])
    readings = jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA))
    jobs.await_done(jobs.jump_alert_stream_job(readings, f"{scratch}/jump"))
    got = sorted(tuple(r) for r in jobs.read_rows(spark, f"{scratch}/jump/out", jobs.ALERT_ROWS).drop("batch_id").collect())
    batch = parse_readings(lines_frame(spark, SERIES))
    expected = sorted(tuple(r) for r in temp_jump_alert(batch, seq_block("seq", 3)).collect())
    assert got == expected and len(got) == 3
    jobs.await_done(jobs.rolling_sum_stream_job(jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA)), f"{scratch}/sum"))
    sums = {r.seq: (r.timestamp, r.temperature) for r in jobs.read_rows(spark, f"{scratch}/sum/out", READINGS_SCHEMA).collect()}
    want = {r.seq: (r.timestamp, r.temperature) for r in rolling_sum(batch, seq_block("seq", 2)).collect()}
    assert sums.keys() == want.keys()
    for k, (ts, v) in want.items():
        assert sums[k][0] == ts
        assert (math.isnan(v) and math.isnan(sums[k][1])) or sums[k][1] == v


def jumps_in_a_loop(values, threshold):
    """(seq, previous) of every jump, the first value silent."""
    pairs = enumerate(zip(values, values[1:]), start=2)
    return [(i, a) for i, (a, b) in pairs if not math.isnan(abs(b - a)) and abs(b - a) > threshold]


def test_carried_values_match_a_loop_over_odd_numbers(spark, scratch):
    values = [0.0, 12.0, math.nan, 5.0, math.inf, math.inf, -math.inf, 30.5, -20.0, -20.0, 5.0, 15.0, 15.1, 0.0]
    rows = [(i + 1, f"s, {9 - i}, {'Infinity' if v == math.inf else '-Infinity' if v == -math.inf else 'NaN' if v != v else v}")
            for i, v in enumerate(values)]
    for i, (a, b) in enumerate([(0, 1), (1, 3), (3, 9), (9, 14)]):
        land_lines(f"{scratch}/landing", f"f{i}", rows[a:b])
    jobs.await_done(jobs.jump_alert_stream_job(jobs.parsed(stream(spark, f"{scratch}/landing", READING_LINES_SCHEMA)), f"{scratch}/jump"))
    got = jobs.read_rows(spark, f"{scratch}/jump/out", jobs.ALERT_ROWS).orderBy("seq").collect()
    assert [(r.seq, r.prev_temperature) for r in got] == jumps_in_a_loop(values, 10.0)
    jobs.await_done(jobs.rolling_sum_stream_job(jobs.parsed(stream(spark, f"{scratch}/landing", READING_LINES_SCHEMA)), f"{scratch}/sum"))
    sums = jobs.read_rows(spark, f"{scratch}/sum/out", READINGS_SCHEMA).orderBy("seq").collect()
    assert [r.temperature for r in sums[:2]] == [0.0, 12.0] and all(math.isnan(r.temperature) for r in sums[2:])
    assert {r.timestamp for r in sums} == {9}


def test_window_stream_takes_any_64_bit_time(spark, scratch):
    values = ["k, -9000000000000000, 4", "k, 10, 9", "k, 1700000000000000, 1", "k, 12, 3"]
    for i, v in enumerate(values):
        land_lines(f"{scratch}/landing", f"f{i}", [(i + 1, v)])
    jobs.await_done(jobs.window_min_stream_job(jobs.parsed(stream(spark, f"{scratch}/landing", READING_LINES_SCHEMA)), f"{scratch}/work"))
    emitted = {r.timestamp for r in jobs.window_rows(spark, f"{scratch}/work").collect()}
    jobs.flush_windows(spark, f"{scratch}/work")
    got = sorted((r.timestamp, r.temperature) for r in jobs.window_rows(spark, f"{scratch}/work").collect())
    assert emitted == {-9000000000000000, 10}
    assert got == [(-9000000000000000, 4.0), (10, 9.0), (1700000000000000, 1.0)]


def test_rising_stream_with_pending_deadlines(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    values = ["s, 0, 1", "s, 5, 2", "t, 1, 5", "s, 12, 3", "t, 20, 4", "s, 30, 0.5", "u, 31, 7"]
    rows = [(i + 1, v) for i, v in enumerate(values)]
    for i in range(0, len(rows), 3):
        land_lines(landing, f"f{i:02d}", rows[i:i + 3])
    readings = jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA))
    jobs.await_done(jobs.rising_alert_stream_job(readings, work, 10))
    fired = jobs.read_rows(spark, f"{work}/out", "id string, fired_at bigint").drop("batch_id")
    got = sorted(tuple(r) for r in fired.unionByName(jobs.pending_deadlines(spark, work)).collect())
    jobs.fire_pending(spark, work)
    assert sorted(tuple(r) for r in jobs.read_rows(spark, f"{work}/out", "id string, fired_at bigint").drop("batch_id").collect()) == got
    assert spark.read.text(f"{work}/out/lines").filter(F.col("value").startswith("sensor")).count() == 4
    batch = parse_readings(lines_frame(spark, values))
    expected = sorted(tuple(r) for r in rising_temp_alert(batch, seq_block("seq", 2), 10).collect())
    assert got == expected == [("s", 10), ("s", 22), ("t", 11), ("u", 41)]


LATE = ["k, 10, 9", "k, 16, 8", "k, 5, 2", "k, 6, 1", "k, 31, 7", "j, 4, 3"]


def test_exact_window_stream_equals_batch(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    for i, v in enumerate(LATE):
        land_lines(landing, f"f{i:02d}", [(i + 1, v)])
    readings = jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA))
    jobs.await_done(jobs.window_min_stream_job(readings, work))
    jobs.flush_windows(spark, work)
    got = sorted(tuple(r) for r in jobs.window_rows(spark, work).collect())
    batch = parse_readings(lines_frame(spark, LATE))
    expected = sorted(tuple(r) for r in window_min_with_watermark(batch, Blocks(2, 4)).select("id", "window_start", "timestamp", "temperature").collect())
    assert got == expected
    assert ("k", 0, 10, 9.0) in got
    late = sorted(r.seq for r in jobs.late_rows(spark, work, READINGS_SCHEMA).collect())
    assert late == [3, 4, 6]


def test_native_watermark_is_per_micro_batch(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    for i, v in enumerate(LATE[:5]):
        land_lines(landing, f"f{i:02d}", [(i + 1, v)])
    readings = jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA))
    control_dir = f"{work}/control"
    spark.createDataFrame([], READINGS_SCHEMA).write.parquet(f"{control_dir}/start")
    control = spark.readStream.schema(READINGS_SCHEMA).parquet(control_dir)
    jobs.await_done(jobs.native_window_min_job(readings, control, work))
    spark.createDataFrame([(None, None, 100, 0.0)], READINGS_SCHEMA).write.parquet(f"{control_dir}/end")
    jobs.await_done(jobs.native_window_min_job(readings, control, work))
    got = {r.window_start: (r.timestamp, r.temperature) for r in jobs.window_rows(spark, work).collect()}
    assert got[0] == (5, 2.0) and got[15] == (16, 8.0)


def test_latest_per_key_stream(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rows = [(i + 1, v) for i, v in enumerate(SENSOR_SAMPLE)]
    for i in range(0, len(rows), 4):
        land_lines(landing, f"f{i:02d}", rows[i:i + 4])
    jobs.await_done(jobs.latest_per_key_stream_job(jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA)), work))
    view = jobs.latest_store_view(spark, work, "id string, seq bigint, timestamp bigint, temperature double")
    assert {r.id: r.temperature for r in view.collect()} == {"sensor_1": 20.0, "sensor_6": 15.4, "sensor_7": 6.72, "sensor_10": 38.1}
    assert view.filter(F.col("id") == "sensor_1").first().seq == 11


class RecordingIndex:
    """Stands in for a search client; keeps bulk bodies in a file."""

    def __init__(self, path):
        self.path = path

    def bulk(self, body):
        with open(self.path, "a") as f:
            f.write(body)


def test_alert_publish_indexes_each_alert_once(spark, scratch):
    import json

    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rows = [(i + 1, v) for i, v in enumerate(SERIES)]
    land_lines(landing, "f0", rows[:5])
    log = f"{scratch}/bulk.log"
    jobs.await_done(jobs.alert_publish_job(jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA)), work,
                                           search_client_factory=lambda: RecordingIndex(log)))
    land_lines(landing, "f1", rows[5:])
    jobs.await_done(jobs.alert_publish_job(jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA)), work,
                                           search_client_factory=lambda: RecordingIndex(log)))
    lines = open(log).read().splitlines()
    ids = [json.loads(a)["index"]["_id"] for a in lines[0::2]]
    docs = [json.loads(b)["message"] for b in lines[1::2]]
    assert sorted(ids) == ["6", "7", "8"]
    assert sorted(docs) == ["(s,25.0,Infinity)", "(s,40.5,25.0)", "(t,5.0,50.0)"]


def test_wall_clock_timers_fire_and_cancel(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rows = [(1, "k, 1, 1"), (2, "k, 2, 2"), (3, "j, 1, 5"), (4, "j, 2, 3"), (5, "m, 1, -4")]
    land_lines(landing, "f0", rows)
    readings = jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA)).select("seq", "id", "temperature")
    query = jobs.wall_clock_rising_job(readings, work, horizon_ms=1000, trigger={"processingTime": "500 milliseconds"})
    fired = []
    try:
        deadline = time.time() + 90
        while time.time() < deadline and not fired:
            query.awaitTermination(2)
            fired = jobs.read_rows(spark, f"{work}/out", "id string, fired_at bigint").collect()
        query.awaitTermination(3)
    finally:
        query.stop()
    fired = jobs.read_rows(spark, f"{work}/out", "id string, fired_at bigint").collect()
    assert sorted(r.id for r in fired) == ["k"]


def test_exact_window_stream_resumes_after_stop(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    for i, v in enumerate(LATE[:3]):
        land_lines(landing, f"f{i:02d}", [(i + 1, v)])
    jobs.await_done(jobs.window_min_stream_job(jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA)), work))
    for i, v in enumerate(LATE[3:], start=3):
        land_lines(landing, f"f{i:02d}", [(i + 1, v)])
    jobs.await_done(jobs.window_min_stream_job(jobs.parsed(stream(spark, landing, READING_LINES_SCHEMA)), work))
    jobs.flush_windows(spark, work)
    got = sorted(tuple(r) for r in jobs.window_rows(spark, work).collect())
    batch = parse_readings(lines_frame(spark, LATE))
    expected = sorted(tuple(r) for r in window_min_with_watermark(batch, Blocks(2, 4)).select("id", "window_start", "timestamp", "temperature").collect())
    assert got == expected
