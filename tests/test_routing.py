import math

from pyspark.sql import functions as F

from streamlens.functions.text import jvm_double_text
from streamlens.operators import routing
from streamlens.operators.readings import parse_readings
from tests.conftest import SENSOR_SAMPLE, lines_frame, readings_frame


def sample(spark):
    return parse_readings(lines_frame(spark, SENSOR_SAMPLE))


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_prefix_and_contains(spark):
    readings = sample(spark)
    assert seqs(routing.filter_id_prefix(readings, "sensor_1")) == [1, 4, 5, 6, 7, 8, 9, 10, 11]
    assert seqs(routing.filter_id_contains(readings, "sensor_1")) == [1, 4, 5, 6, 7, 8, 9, 10, 11]
    odd = readings_frame(spark, [(1, "x_sensor_1", 0, 1.0), (2, "sensor%1", 0, 1.0), (3, "sensorX1", 0, 1.0)])
    assert seqs(routing.filter_id_prefix(odd, "sensor_1")) == []
    assert seqs(routing.filter_id_contains(odd, "sensor_1")) == [1]
    assert seqs(routing.filter_id_contains(odd, "%")) == [2]
    assert seqs(routing.filter_id_contains(odd, "")) == [1, 2, 3]


def test_split_and_side_output_boundaries(spark):
    rows = readings_frame(spark, [(1, "a", 0, 30.0), (2, "a", 0, float("nan")), (3, "a", 0, 30.5), (4, "a", 0, -math.inf)])
    tags = {r.seq: r.tags for r in routing.split_by_temperature(rows).collect()}
    assert tags == {1: ["low"], 2: ["low"], 3: ["high"], 4: ["low"]}
    channels = {r.seq: r.channel for r in routing.side_output_low_temp(rows).collect()}
    assert channels == {1: "main", 2: "main", 3: "main", 4: "low-temp"}


def test_sample_routing(spark):
    readings = sample(spark)
    high = routing.select_tags(routing.split_by_temperature(readings), ["high"])
    assert seqs(high) == [1, 4, 5]
    assert seqs(routing.select_tags(routing.split_by_temperature(readings), ["high", "low"])) == list(range(1, 12))
    assert seqs(routing.select_tags(routing.split_by_temperature(readings), [])) == []
    assert seqs(routing.side_output_low_temp(readings).filter("channel = 'main'")) == [1, 4, 5]
    warnings = routing.high_temp_warning(readings)
    assert {r.status for r in warnings.collect()} == {"high temperature warning"}
    merged = routing.connect_co_map(warnings, routing.low_readings(readings)).collect()
    assert sum(r.status is None for r in merged) == 3 and sum(r.status == "healthy" for r in merged) == 8


def test_format_sample(spark):
    out = {r.seq: r.value for r in routing.format_readings(sample(spark)).collect()}
    assert out[7] == "SensorReading(sensor_1,1547718200,25.0)"
    assert out[3] == "SensorReading(sensor_7,1547718202,6.72)"


def test_jvm_double_text(spark):
    values = [25.0, 12.92, 1.0e7, 9999999.99, 0.001, 0.0009999, 1e-4, 123456789.0, -273.15, 30.0, float("nan"), math.inf, -math.inf, -0.0]
    expected = ["25.0", "12.92", "1.0E7", "9999999.99", "0.001", "9.999E-4", "1.0E-4", "1.23456789E8", "-273.15", "30.0", "NaN", "Infinity", "-Infinity", "-0.0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r.t for r in df.orderBy("i").select(jvm_double_text(F.col("v")).alias("t")).collect()]
    assert got == expected


def test_union_keeps_duplicates(spark):
    a = readings_frame(spark, [(1, "a", 0, 1.0)])
    assert routing.union_streams(a, a, a).count() == 3
