import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.operators.scan import First, Previous, Running, keyed_scan, plan_blocks, row_blocks, seq_block
from streamlens.plans import monitoring, sensor_lines
from tests.conftest import lines_frame


def brute(rows):
    """Per key in seq order: prev, running sum, running max (exclusive),
    suffix min (exclusive), first value."""
    out = {}
    by_key = {}
    for seq, key, v in sorted(rows):
        by_key.setdefault(key, []).append((seq, v))
    for key, items in by_key.items():
        for i, (seq, v) in enumerate(items):
            before = [x for _, x in items[:i]]
            after = [x for _, x in items[i + 1:]]
            out[seq] = (
                before[-1] if before else None,
                sum(x for _, x in items[: i + 1]),
                max(before) if before else None,
                min(after) if after else None,
                items[0][1],
            )
    return out


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-50, 50)), min_size=1, max_size=60),
    st.integers(1, 25),
)
def test_keyed_scan_matches_brute_force(spark, items, width):
    rows = [(i * 3 + 1, k, float(v)) for i, (k, v) in enumerate(items)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v double")
    out = keyed_scan(
        df,
        ["k"],
        ["seq"],
        seq_block("seq", width),
        [
            Previous("prev", "v"),
            Running("total", "sum", "v"),
            Running("earlier_max", "max", "v", inclusive=False),
            Running("later_min", "min", "v", inclusive=False, reverse=True),
            First("first", "v"),
        ],
    )
    got = {r.seq: (r.prev, r.total, r.earlier_max, r.later_min, r.first) for r in out.collect()}
    assert got == brute(rows)


def test_global_scan_and_blocks(spark):
    random.seed(3)
    rows = [(i * 7, "x", float(random.randint(0, 100))) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v double")
    blocks = plan_blocks(df, "seq", rows_per_block=16, min_blocks=1)
    assert blocks.count >= 200 // 16
    out = keyed_scan(df, [], ["seq"], blocks.of("seq"), [Running("m", "max", "v", inclusive=False)], broadcast_blocks=True)
    got = {r.seq: r.m for r in out.collect()}
    best = None
    for seq, _, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_nan_and_infinity_sums(spark):
    rows = [(1, "a", 1.0), (2, "a", math.nan), (3, "a", 2.0), (4, "b", math.inf), (5, "b", -math.inf)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v double")
    out = {r.seq: r.s for r in keyed_scan(df, ["k"], ["seq"], seq_block("seq", 2), [Running("s", "sum", "v")]).collect()}
    assert out[1] == 1.0 and math.isnan(out[2]) and math.isnan(out[3])
    assert out[4] == math.inf and math.isnan(out[5])


def test_silences_of_a_busy_sensor_are_scanned_in_small_blocks(spark, scratch, monkeypatch):
    # Made-up readings: one a second, a silence, and one far off.
    times = [*range(1000), *range(2000, 3000), 10**12]
    lines_frame(spark, [f"sensor_1, {t}, 20.5" for t in times]).write.parquet(f"{scratch}/reading_lines.parquet")
    largest = []

    def scan(df, keys, order, block, steps):
        largest.append(df.groupBy(*keys, block.alias("b")).count().agg({"count": "max"}).first()[0])
        return keyed_scan(df, keys, order, block, steps)

    monkeypatch.setattr(monitoring, "keyed_scan", scan)
    found = monitoring.sensor_silence_report(spark, scratch, rows_per_block=100).collect()
    assert sorted(r.seconds for r in found) == [1001, 10**12 - 2999]
    assert largest[0] <= 110


def test_blocks_stay_small_with_few_bounds_and_far_off_values(spark):
    values = [*range(5000), *range(10**6, 10**6 + 50_000, 10), 10**15]
    df = spark.createDataFrame([(v,) for v in values], "seq bigint")
    for block in (row_blocks(df, "seq", 50, max_bounds=10), row_blocks(df, "seq", 50), plan_blocks(df, "seq", 50, min_blocks=1).of("seq")):
        found = [r.b for r in df.select("seq", block.alias("b")).orderBy("seq").collect()]
        assert found == sorted(found)
    few, many = (df.groupBy(row_blocks(df, "seq", 50, max_bounds=n).alias("b")).count().agg({"count": "max"}).first()[0] for n in (10, 1000))
    assert many <= 60 and few <= 1000
    dense = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id bigint"))
    largest = dense.groupBy(plan_blocks(dense, "id", 100, min_blocks=1).of("id").alias("b")).count().agg({"count": "max"}).first()[0]
    assert largest <= 110


def test_block_totals_share_the_shuffle_of_the_rows(spark, scratch, capsys):
    lines_frame(spark, ["a, 1, 2.5", "a, 2, 20", "b, 3, 1"]).write.parquet(f"{scratch}/reading_lines.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for plan in (sensor_lines.rolling_sum, sensor_lines.temp_jump_alert):
            plan(spark, scratch).explain()
            shown = capsys.readouterr().out
            assert shown.count("FileScan") == 1 and "ReusedExchange" in shown
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_first_value_may_be_null_and_one_read_changes_nothing(spark):
    rows = [(1, "a", None), (2, "a", 5.0), (3, "a", 1.0), (4, "b", 2.0), (5, "b", None)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v double")
    steps = [First("f", "v"), Running("s", "sum", "v"), Previous("p", "v")]
    for one_read in (False, True):
        out = keyed_scan(df, ["k"], ["seq"], seq_block("seq", 2), steps, one_read=one_read).orderBy("seq").collect()
        assert [(r.f, r.s, r.p) for r in out] == [(None, None, None), (None, 5.0, None), (None, 6.0, 5.0), (2.0, 2.0, None), (2.0, 2.0, 2.0)]
