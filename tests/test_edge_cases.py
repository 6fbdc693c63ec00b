"""Unusual input: odd line ends and numbers, times before 1970, tables stored as several files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamlens.functions.time import epoch_seconds_of_ntz
from streamlens.operators.readings import parse_readings
from streamlens.operators.words import document_lines
from streamlens.plans import jobs, sensor_lines, streams
from tests.conftest import SENSOR_SAMPLE, lines_frame


def landed(spark, folder, values, files):
    lines = lines_frame(spark, values).withColumn("received_at", F.timestamp_seconds("line_id")).withColumn("file_time", F.col("received_at"))
    lines.repartition(files).write.parquet(f"{folder}/reading_lines.parquet")
    return str(folder)


def test_numbers_followed_by_a_line_separator_are_bad(spark):
    values = ["a,1,5.0", "a,1,5.0\u0085", "a,1,5.0 ", "a,1 ,5.0", "a,1,5.0\n"]
    assert [r.seq for r in parse_readings(lines_frame(spark, values)).orderBy("seq").collect()] == [1, 5]


def test_one_carriage_return_goes_with_the_line_feed(spark):
    docs = spark.createDataFrame([(1, "a\r\r\nb\r\nc\r")], "doc_id long, text string")
    assert [r.value for r in document_lines(docs).orderBy("line_no").collect()] == ["a\r", "b", "c\r"]


def test_seconds_round_down_before_1970(spark):
    times = ["1969-12-31 23:59:58.5", "1969-12-31 23:59:58", "1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", "2024-03-04 00:00:01.9"]
    frame = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    base = dt.datetime(1970, 1, 1)
    expected = [(dt.datetime.fromisoformat(t) - base) // dt.timedelta(seconds=1) for t in times]
    assert [r[0] for r in frame.select(epoch_seconds_of_ntz(F.col("t"))).collect()] == expected == [-2, -2, -1, 0, 1709510401]


def test_ingest_without_a_good_line_and_stop_on_a_bad_one(spark, scratch):
    folder = landed(spark, scratch, ["", "n/a"], 1)
    assert jobs.sensor_file_ingest_job(spark, folder).collect() == []
    with pytest.raises(Exception, match="not a reading: line"):
        jobs.sensor_file_ingest_job(spark, folder, fail_on_bad_line=True)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_every_file_of_a_table(spark, scratch, files):
    folder = landed(spark, scratch, SENSOR_SAMPLE, files)
    expected = {tuple(r) for r in sensor_lines.latest_per_key(spark, folder).select("id", "temperature").collect()}
    if files == 1:
        assert {tuple(r) for r in streams.latest_per_key_stream(spark, folder).select("id", "temperature").collect()} == expected
    assert streams.rolling_sum_stream(spark, folder).count() == len(SENSOR_SAMPLE)
    assert {r.id for r in streams.window_min_stream(spark, folder).collect()} == {i for i, _ in expected}
