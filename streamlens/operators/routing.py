"""Stateless filters, tags, routing and merges over readings.

All are Column expressions, so the same call serves a batch DataFrame and a
streaming one, and Catalyst can push the filters toward the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import jvm_double_text

HIGH_WARNING = "high temperature warning"
HEALTHY = "healthy"
LOW_TEMP_CHANNEL = "low-temp"
MAIN_CHANNEL = "main"


def _above(temp: Column, threshold: float) -> Column:
    # Spark orders NaN above every number; the JVM finds every comparison
    # with NaN false, so NaN is never above a threshold.
    return ~F.isnan(temp) & (temp > F.lit(threshold))


def _below(temp: Column, threshold: float) -> Column:
    return ~F.isnan(temp) & (temp < F.lit(threshold))


def filter_id_prefix(readings: DataFrame, keyword: str = "sensor_1", id_col: str = "id") -> DataFrame:
    """Readings whose id starts with ``keyword`` (plain characters, no wildcards)."""
    return readings.filter(F.col(id_col).startswith(F.lit(keyword)))


def filter_id_contains(readings: DataFrame, keyword: str = "7", id_col: str = "id") -> DataFrame:
    """Readings whose id contains ``keyword`` as a literal substring."""
    return readings.filter(F.col(id_col).contains(F.lit(keyword)))


def temperature_tags(temp: Column, threshold: float = 30.0) -> Column:
    """``['high']`` above the threshold, else ``['low']`` (30.0 and NaN are low)."""
    return F.array(F.when(_above(temp, threshold), F.lit("high")).otherwise(F.lit("low")))


def split_by_temperature(readings: DataFrame, threshold: float = 30.0, temp_col: str = "temperature") -> DataFrame:
    """Adds ``tags``, one tag per reading: high above the threshold, else low."""
    return readings.withColumn("tags", temperature_tags(F.col(temp_col), threshold))


def select_tags(tagged: DataFrame, names: Sequence[str] = ("high",), tags_col: str = "tags") -> DataFrame:
    """Tagged rows carrying any of ``names`` (exact, case-sensitive)."""
    names = list(names)
    if not names:
        return tagged.filter(F.lit(False))
    wanted = F.array(*[F.lit(n) for n in names])
    return tagged.filter(F.arrays_overlap(F.col(tags_col), wanted))


def high_temp_warning(readings: DataFrame, threshold: float = 30.0, message: str = HIGH_WARNING) -> DataFrame:
    """Warnings ``seq, id, temperature, status`` for readings above the threshold."""
    return readings.filter(_above(F.col("temperature"), threshold)).select(
        "seq", "id", "temperature", F.lit(message).alias("status")
    )


def side_output_channel(temp: Column, threshold: float = 30.0) -> Column:
    """``low-temp`` below the threshold, else ``main`` (30.0 and NaN go to main)."""
    return F.when(_below(temp, threshold), F.lit(LOW_TEMP_CHANNEL)).otherwise(F.lit(MAIN_CHANNEL))


def side_output_low_temp(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Adds ``channel``; every reading lands in exactly one of the two outputs."""
    return readings.withColumn("channel", side_output_channel(F.col("temperature"), threshold))


def reading_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``SensorReading(id,timestamp,temperature)`` with JVM number text."""
    return F.concat(
        F.lit("SensorReading("), id_col, F.lit(","), ts_col.cast("string"), F.lit(","), jvm_double_text(temp_col), F.lit(")")
    )


def format_readings(readings: DataFrame) -> DataFrame:
    """``seq, value`` where value renders the reading as SensorReading text."""
    return readings.select("seq", reading_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"))


def connect_co_map(warnings: DataFrame, low: DataFrame) -> DataFrame:
    """Merge warnings and low readings of different shapes into one table.

    Warnings keep ``seq, id, temperature`` and lose their message (status
    null); low readings are marked ``healthy``.
    """
    left = warnings.select("seq", "id", "temperature", F.lit(None).cast("string").alias("status"))
    right = low.select("seq", "id", "temperature", F.lit(HEALTHY).alias("status"))
    return left.unionByName(right)


def low_readings(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Readings that are not above the threshold (NaN and 30.0 included)."""
    return readings.filter(~_above(F.col("temperature"), threshold))


def union_streams(*frames: DataFrame) -> DataFrame:
    """Merge frames of one shape by column name, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
