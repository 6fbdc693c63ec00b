import math

import pytest

from streamlens.operators.readings import bad_lines, parse_readings
from tests.conftest import SENSOR_SAMPLE, lines_frame


def parsed(spark, values):
    rows = parse_readings(lines_frame(spark, values)).orderBy("seq").collect()
    return [(r.id, r.timestamp, r.temperature) for r in rows]


def test_sample_lines_parse(spark):
    out = parsed(spark, SENSOR_SAMPLE)
    assert len(out) == 11
    assert out[0] == ("sensor_1", 1547718199, 35.8)
    assert out[6] == ("sensor_1", 1547718200, 25.0)
    assert out[2] == ("sensor_7", 1547718202, 6.72)


def test_padding_and_extra_fields(spark):
    out = parsed(spark, ["a, 1, 2.5, extra", "\tb\t,\t2 ,  3.5\r", "c,3,4,status=ok"])
    assert out == [("a", 1, 2.5), ("b", 2, 3.5), ("c", 3, 4.0)]


def test_special_numbers(spark):
    out = parsed(spark, ["a,1,NaN", "a,2,-Infinity", "a,3,+Infinity", "a,4,1.0E7", "a,5,-273.15", "a,6,+5", "a,7,.5", "a,8,5."])
    temps = [t for _, _, t in out]
    assert math.isnan(temps[0])
    assert temps[1:] == [-math.inf, math.inf, 1.0e7, -273.15, 5.0, 0.5, 5.0]


def test_bad_lines_are_quarantined(spark):
    bad = [
        "a,1",
        "a,1.0,2",
        "a,1,x",
        "",
        "   ",
        "id,timestamp,temperature",
        "a;1;2",
        "a,,2",
        "a,1e3,2",
        "a,99999999999999999999,2",
        "a,1,n/a",
        "a,1,1d",
        "a,1,0x10",
        "a,١٢,2",
    ]
    good = ["x, 5, 1.5"]
    frame = lines_frame(spark, bad + good)
    assert [r.value for r in bad_lines(frame).orderBy("line_id").collect()] == bad
    assert parsed(spark, bad + good) == [("x", 5, 1.5)]


def test_ids_keep_case_and_no_break_space(spark):
    out = parsed(spark, ["SENSOR_1, 1, 2", "sensor_1 , 1, 2", ", 1, 2"])
    assert [i for i, _, _ in out] == ["SENSOR_1", "sensor_1 ", ""]


def test_fail_mode_raises(spark):
    frame = lines_frame(spark, ["a,1,2", "broken"])
    with pytest.raises(Exception, match="unparsable sensor line"):
        parse_readings(frame, on_error="fail").collect()
    assert parse_readings(lines_frame(spark, ["a,1,2"]), on_error="fail").count() == 1


def test_every_line_lands_once(spark):
    values = SENSOR_SAMPLE + ["", "bad", "a,1,2,3"]
    frame = lines_frame(spark, values)
    assert parse_readings(frame).count() + bad_lines(frame).count() == len(values)


def test_tables_split_into_readings_and_quarantine(spark, data_root):
    from streamlens.sources.tables import read_table

    for folder in ("sf0.001", "odd"):
        lines = read_table(spark, f"{data_root}/{folder}", "reading_lines")
        good = parse_readings(lines).select("seq")
        bad = bad_lines(lines).select(bad_lines(lines)["line_id"].alias("seq"))
        assert good.count() + bad.count() == lines.count()
        assert good.unionByName(bad).distinct().count() == lines.count()
