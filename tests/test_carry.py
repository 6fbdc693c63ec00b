"""What streams keep between micro-batches: any batch boundaries give the same rows."""

import os
import random

import pyarrow.parquet as pq
import pyarrow as pa
from pyspark.sql import functions as F

from streamlens.plans import streams
from streamlens.sources.landing import READING_LINES_SCHEMA, landing_stream
from streamlens.streaming import jobs, offline
from streamlens.streaming.carry import InOrder, LatestStore
from streamlens.streaming.handlers import rising_timer
from tests.conftest import readings_frame
from tests.test_streaming import land_lines


def cut(rows, rng, parts):
    """``rows`` in ``parts`` consecutive pieces of random size, some of them empty."""
    bounds = sorted(rng.randrange(len(rows) + 1) for _ in range(parts - 1))
    return [rows[a:b] for a, b in zip([0, *bounds], [*bounds, len(rows)])]


def folders(path):
    return [n for n in os.listdir(path) if n.startswith("batch_id=")] if os.path.isdir(path) else []


def test_latest_store_stays_small_and_takes_repeated_batches(spark, scratch):
    store, rng, latest = LatestStore(scratch, "id", "seq", every=4), random.Random(4), {}
    for batch in range(18):
        rows = [(rng.randrange(100), rng.choice("abc")) for _ in range(5)]
        frame = spark.createDataFrame(rows, "seq bigint, id string")
        for _ in range(1 + (batch in (3, 4, 7))):
            store.write(frame, batch)
        for seq, key in rows:
            latest[key] = max(seq, latest.get(key, -1))
        assert len(folders(f"{scratch}/added")) <= 5 and len(folders(f"{scratch}/whole")) <= 2
    assert {r.id: r.seq for r in store.table(spark).collect()} == latest
    # A new run goes on from what the last one left.
    LatestStore(scratch, "id", "seq", every=4).write(spark.createDataFrame([(500, "a")], "seq bigint, id string"), 18)
    assert {r.id: r.seq for r in LatestStore(scratch, "id", "seq").table(spark).collect()} == latest | {"a": 500}


def test_rising_alerts_of_random_batches_equal_the_state_machine(spark, scratch):
    rng = random.Random(11)
    rows = [(i + 1, rng.choice("ab"), i * 3 + rng.randrange(-4, 5), rng.choice([1.0, 2.0, 3.0, float("nan"), 2.0])) for i in range(80)]
    scan = jobs._rising_scan(f"{scratch}/work", 7, "timestamp")
    for n, part in enumerate(cut(rows, rng, 5)):
        for _ in range(1 + (n == 2)):
            scan(readings_frame(spark, part), n)
    jobs.fire_pending(spark, f"{scratch}/work")
    got = sorted((r.id, r.fired_at) for r in jobs.read_rows(spark, f"{scratch}/work/out", "id string, fired_at bigint").collect())
    expected = []
    for key in "ab":
        mine = [r for r in rows if r[1] == key]
        fired, _, due, _ = rising_timer(0.0, None, None, [r[2] for r in mine], [r[3] for r in mine], 7)
        expected += [(key, d) for d in fired + ([due] if due is not None else [])]
    assert got == sorted(expected) and len(got) > 5
    assert len(folders(f"{scratch}/work/carry")) <= 2


def offline_in_a_loop(rows, silence):
    """(id, offline_at, cleared_at) by the definition; rows are (id, received)."""
    clocks, out = {}, []
    for key, received in rows:
        before, now = clocks.get(key), max(received, clocks.get(key, received))
        if before is not None and now >= before + silence:
            out.append((key, before + silence, now))
        clocks[key] = now
    return sorted(out + [(key, clock + silence, None) for key, clock in clocks.items()], key=repr)


def test_offline_alerts_survive_batches_and_restarts(spark, scratch):
    rng, now = random.Random(9), 1000
    lines = []
    for i in range(60):
        now += rng.choice([0, 1, 5, 30])
        # Some lines were long under way.
        lines.append((i + 1, f"{rng.choice('abc')}, 1, 20" if i % 9 else "no reading", now - rng.choice([0, 0, 0, 25])))
    silence = 40
    for n, part in enumerate(cut(lines, rng, 5)):
        land_lines(f"{scratch}/landing", f"f{n}", part, received=True)
        if n in (2, 4):
            source = landing_stream(spark, f"{scratch}/landing", READING_LINES_SCHEMA, max_files_per_trigger=1)
            readings = jobs.parsed(source, keep=("received_at",)).withColumn("clock", F.unix_seconds("received_at"))
            jobs.await_done(offline.offline_alert_stream_job(readings, f"{scratch}/work", silence))
    got = offline.offline_alerts(spark, f"{scratch}/work", silence, ended=True).collect()
    expected = offline_in_a_loop([(v[0], t) for _, v, t in lines if v != "no reading"], silence)
    assert sorted(map(tuple, got), key=repr) == expected
    # While the feed runs, a silent sensor is reported before it comes back.
    live = {tuple(r) for r in offline.offline_alerts(spark, f"{scratch}/work", silence).collect()}
    assert live == {a for a in expected if a[2] is not None or a[1] <= max(t for _, v, t in lines if v != "no reading")}


def test_topic_messages_reach_the_scan_in_order(spark, scratch):
    rng = random.Random(2)
    messages = sorted((rng.randrange(50), rng.randrange(3), i) for i in range(90))
    by_partition = [[m for m in messages if m[1] == p] for p in range(3)]
    def frame(rows):
        return spark.createDataFrame(rows, "t bigint, p int, o bigint").select(F.timestamp_seconds("t").alias("msg_time"), F.col("p").alias("kafka_partition"), F.col("o").alias("kafka_offset"))

    released = []
    order = InOrder(f"{scratch}/reorder", [0, 1, 2])
    run = order(lambda rows, batch_id: released.append(sorted((r.msg_time.timestamp(), r.kafka_partition, r.kafka_offset) for r in rows.collect())))
    pieces = [cut(p, rng, 6) for p in by_partition]
    for n in range(6):
        run(frame([m for p in pieces for m in p[n]]), n)
    order.finish(spark)
    assert [m for batch in released for m in batch] == [(float(t), p, o) for t, p, o in messages]


def test_wall_clock_job_ends_and_fires(spark, scratch):
    rows = {"line_id": [1, 2, 3, 4], "value": ["k, 1, 1", "k, 2, 2", "j, 1, 5", "j, 2, 3"]}
    pq.write_table(pa.table(rows), f"{scratch}/reading_lines.parquet")
    fired = streams.rising_temp_wall_clock(spark, scratch, horizon_seconds=1, linger=12).collect()
    assert [r.id for r in fired] == ["k"]
