import statistics

from streamlens.sources.generator import random_walk_readings


def test_random_walk_shape_and_determinism(spark):
    a = random_walk_readings(spark, sensors=10, ticks=300, seed=5, ticks_per_block=64)
    rows = a.collect()
    assert len(rows) == 3000
    assert {r.sensor_id for r in rows} == {f"sensor_{i}" for i in range(1, 11)}
    by_tick = {}
    for r in rows:
        by_tick.setdefault(r.tick, set()).add(r.ts_ms)
    assert all(len(v) == 1 for v in by_tick.values())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {(r.sensor_id, r.tick): r.temperature for r in random_walk_readings(spark, 10, 300, 5, ticks_per_block=128).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert all(abs(b[(r.sensor_id, r.tick)] - r.temperature) < 1e-9 for r in rows)


def test_random_walk_steps_are_standard_normal(spark):
    rows = random_walk_readings(spark, sensors=20, ticks=500, seed=1).collect()
    series = {}
    for r in sorted(rows, key=lambda r: r.tick):
        series.setdefault(r.sensor_id, []).append(r.temperature)
    steps = [b - a for s in series.values() for a, b in zip(s, s[1:])]
    assert abs(statistics.mean(steps)) < 0.05
    assert abs(statistics.pstdev(steps) - 1.0) < 0.05
    starts = [s[0] for s in series.values()]
    assert 40 < statistics.mean(starts) < 90
