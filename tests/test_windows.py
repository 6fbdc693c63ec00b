import math

from streamlens.operators import windows
from streamlens.operators.scan import Blocks
from tests.conftest import SENSOR_SAMPLE, lines_frame, readings_frame
from streamlens.operators.readings import parse_readings

LATE_CASE = [(1, "k", 10, 9.0), (2, "k", 16, 8.0), (3, "k", 5, 2.0), (4, "k", 6, 1.0), (5, "k", 31, 7.0)]


def cells(df):
    return sorted((r.window_start, r.timestamp, r.temperature) for r in df.collect())


def test_last_arrived_timestamp(spark):
    df = readings_frame(spark, [(1, "k", 9, 1.0), (2, "k", 12, 5.0), (3, "k", 3, 4.0)])
    assert cells(windows.tumbling_window_min(df, 15)) == [(0, 3, 1.0)]


def test_sample_windows(spark):
    readings = parse_readings(lines_frame(spark, SENSOR_SAMPLE))
    got = {(r.id, r.window_start): (r.timestamp, r.temperature) for r in windows.tumbling_window_min(readings).collect()}
    assert got[("sensor_1", 1547718195)] == (1547718207, 22.0)
    assert got[("sensor_1", 1547718210)] == (1547718215, 20.0)
    assert got[("sensor_6", 1547718195)] == (1547718201, 15.4)


def test_nan_window(spark):
    df = readings_frame(spark, [(1, "k", 1, 5.0), (2, "k", 2, float("nan")), (3, "k", 3, 1.0), (4, "j", 1, -math.inf)])
    got = {r.id: r.temperature for r in windows.tumbling_window_min(df, 15).collect()}
    assert math.isnan(got["k"]) and got["j"] == -math.inf


def test_late_data(spark):
    df = readings_frame(spark, LATE_CASE)
    assert cells(windows.tumbling_window_min(df, 15)) == [(0, 6, 1.0), (15, 16, 8.0), (30, 31, 7.0)]
    blocks = Blocks(2, 3)
    assert cells(windows.window_min_with_watermark(df, blocks, 15, 1)) == [(0, 10, 9.0), (15, 16, 8.0), (30, 31, 7.0)]
    dropped = sorted((r.seq, r.watermark) for r in windows.drop_late_readings(df, blocks, 15, 1).collect())
    assert dropped == [(3, 15), (4, 15)]


def test_behind_watermark_but_open_window(spark):
    readings = parse_readings(lines_frame(spark, SENSOR_SAMPLE))
    assert windows.drop_late_readings(readings, Blocks(3, 5), 15, 1).count() == 0


def test_event_adapter_ignores_session_time_zone(spark):
    from datetime import datetime

    from streamlens.sources.tables import event_readings

    # Made-up events: two users, one row with a missing value.
    events = spark.createDataFrame(
        [(1, datetime(2024, 1, 1, 0, 0, 7), 8, "view", 6.5), (2, datetime(2024, 1, 1, 0, 0, 20), 8, "view", None)],
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = event_readings(events).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.seq, r.id, r.timestamp, r.temperature) for r in rows] == [(1, "sensor_8", 1704067207, 6.5)]
