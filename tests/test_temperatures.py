"""Outliers, forecasts and alerts judged in measuring order."""

from streamlens.operators.alerts import temp_jump_alert
from streamlens.operators.scan import seq_block
from streamlens.plans import corrections
from tests.conftest import readings_frame

NAN, INF = float("nan"), float("inf")


def test_alerts_are_corrected_once(spark, scratch):
    # The third reading of "a" arrives late, and "b" jumps only in measuring order.
    rows = [(1, "a", 10, 20.0), (2, "a", 30, 22.0), (3, "a", 5, 40.0), (4, "a", 40, 23.0), (5, "b", 2, 0.0), (6, "b", 3, 8.0), (7, "b", 1, 11.0)]
    readings = readings_frame(spark, rows)
    corrections.store_alerts(temp_jump_alert(readings, seq_block("seq", 100)), f"{scratch}/alerts")
    for width in (2, 100):
        found = corrections.correct_alerts(readings, f"{scratch}/alerts", rows_per_block=width).orderBy("seq").collect()
        expected = [(1, 40.0, None), (3, None, 22.0), (4, None, 40.0), (5, 11.0, None)] if width == 2 else []
        assert [(r.seq, r.prev_temperature, r.old_prev_temperature) for r in found] == expected
    valid = spark.read.parquet(f"{scratch}/alerts").filter("prev_temperature IS NOT NULL")
    assert sorted((r.seq, r.prev_temperature) for r in valid.collect()) == [(1, 40.0), (5, 11.0)]
