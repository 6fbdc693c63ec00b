import random

from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.operators import alerts
from streamlens.operators.alerts import rising_temp_alert, temp_jump_alert
from streamlens.operators.readings import parse_readings
from streamlens.operators.scan import keyed_scan, seq_block
from streamlens.streaming.handlers import rising_timer
from tests.conftest import SENSOR_SAMPLE, lines_frame, readings_frame


def jumps(spark, temps, **kw):
    df = readings_frame(spark, [(i + 1, "k", i, t) for i, t in enumerate(temps)])
    return sorted((r.prev_temperature, r.temperature) for r in temp_jump_alert(df, seq_block("seq", 2), **kw).collect())


def test_jump_examples(spark):
    assert jumps(spark, [20, 30, 40.5, 25]) == [(30.0, 40.5), (40.5, 25.0)]
    assert jumps(spark, [20, 30, 40.5, 25], initial=0.0) == [(0.0, 20.0), (30.0, 40.5), (40.5, 25.0)]
    assert jumps(spark, [1, float("nan"), 50, 70]) == [(50.0, 70.0)]
    assert jumps(spark, [1, float("inf"), float("inf")]) == [(1.0, float("inf"))]


def test_sample_jumps(spark):
    readings = parse_readings(lines_frame(spark, SENSOR_SAMPLE))
    assert temp_jump_alert(readings, seq_block("seq", 4)).count() == 0
    zero = {(r.id, r.prev_temperature, r.temperature) for r in temp_jump_alert(readings, seq_block("seq", 4), initial=0.0).collect()}
    assert zero == {("sensor_1", 0.0, 35.8), ("sensor_6", 0.0, 15.4), ("sensor_10", 0.0, 38.1)}


def fired(spark, pairs, horizon=10, width=2):
    df = readings_frame(spark, [(i + 1, "k", c, t) for i, (c, t) in enumerate(pairs)])
    return sorted(r.fired_at for r in rising_temp_alert(df, seq_block("seq", width), horizon).collect())


def test_rising_examples(spark):
    assert fired(spark, [(0, 5)]) == [10]
    assert fired(spark, [(0, -5)]) == []
    assert fired(spark, [(0, 5), (4, 5), (8, 5)]) == [10]
    assert fired(spark, [(0, 5), (9, 4)]) == []
    assert fired(spark, [(0, 5), (10, 4)]) == [10]
    assert fired(spark, [(0, 1), (5, 2), (12, 3), (30, 0.5)]) == [10, 22]


def test_rising_sample(spark):
    readings = parse_readings(lines_frame(spark, SENSOR_SAMPLE))
    got = {(r.id, r.fired_at) for r in rising_temp_alert(readings, seq_block("seq", 3), 10).collect()}
    assert got == {("sensor_6", 1547718211), ("sensor_7", 1547718212), ("sensor_10", 1547718215)}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6), st.sampled_from([1.0, 2.0, 3.0, float("nan")])), min_size=1, max_size=40),
    st.integers(1, 9),
    st.integers(1, 12),
    st.sampled_from([1, 2, 100_000]),
)
def test_rising_matches_state_machine(spark, steps, width, horizon, max_folded):
    rows, clocks = [], {"a": 0, "b": 0}
    for i, (k, dt, t) in enumerate(steps):
        clocks[k] += dt if random.random() < 0.8 else -dt
        rows.append((i + 1, k, clocks[k], t))
    df = readings_frame(spark, rows)
    alerts = rising_temp_alert(df, seq_block("seq", width), horizon, max_folded=max_folded)
    got = sorted((r.id, r.fired_at) for r in alerts.collect())
    expected = []
    for k in ("a", "b"):
        mine = [r for r in rows if r[1] == k]
        if not mine:
            continue
        out, _, due, _ = rising_timer(0.0, None, None, [r[2] for r in mine], [r[3] for r in mine], horizon)
        expected += [(k, d) for d in out + ([due] if due is not None else [])]
    assert got == sorted(expected)


def test_long_runs_by_pointer_jumping(spark):
    # One sensor that only rises: a single long run, chained without a fold.
    pairs = [(i * 3, float(i)) for i in range(1, 60)]
    assert fired_long(spark, pairs, 10, 1) == fired_long(spark, pairs, 10, 100_000)
    steady = [(0, 1.0)] + [(c, 2.0 + c) for c in range(1, 40)]
    assert fired_long(spark, steady, 7, 3) == fired_long(spark, steady, 7, 100_000)


def fired_long(spark, pairs, horizon, max_folded):
    df = readings_frame(spark, [(i + 1, "k", c, t) for i, (c, t) in enumerate(pairs)])
    return sorted(r.fired_at for r in rising_temp_alert(df, seq_block("seq", 5), horizon, max_folded=max_folded).collect())


def test_long_runs_with_composite_order(spark):
    # Readings ordered by (seq, stamp, temperature), with a repeated seq.
    rows = [(1, "k", 0, 1.0), (2, "k", 4, 2.0), (2, "k", 9, 3.0), (3, "k", 15, 4.0), (4, "k", 16, 1.0), (5, "k", 30, 6.0)]
    df = spark.createDataFrame(
        [(s, k, c, t, c) for s, k, c, t in rows], "seq bigint, id string, timestamp bigint, temperature double, stamp bigint"
    )
    order = ("seq", "stamp", "temperature")

    def run(max_folded):
        out = rising_temp_alert(df, seq_block("seq", 2), 5, order=order, max_folded=max_folded)
        return sorted(r.fired_at for r in out.collect())

    assert run(1) == run(100_000) == [5, 14, 35]


def test_a_long_dense_run_is_chained_in_small_blocks(spark, monkeypatch):
    rises = spark.range(1000).selectExpr("'a' id", "0L _run", "cast(null as bigint) _run_end", "id _clock", "id _o")
    largest = []

    def scan(df, keys, order, block, steps):
        largest.append(df.groupBy(*keys, block.alias("b")).count().agg({"count": "max"}).first()[0])
        return keyed_scan(df, keys, order, block, steps)

    monkeypatch.setattr(alerts, "keyed_scan", scan)
    fired = alerts._long_run_chains(rises, ["id"], 250, rows_per_block=100).collect()
    assert sorted(r.fired_at for r in fired) == [250, 500, 750, 1000]
    assert largest[0] <= 110
