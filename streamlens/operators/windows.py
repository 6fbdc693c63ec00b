"""Event-time tumbling windows and watermark-based late-data handling.

Batch forms reproduce a watermark that advances after every reading: the
watermark seen by a reading is the largest event time of all readings that
arrived before it (over every key) minus the allowed delay.  A reading is
dropped only when its window has already closed under that watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.time import window_start
from streamlens.operators.scan import BROADCAST_BLOCKS_LIMIT, Blocks, Running, keyed_scan


def _order_key(order: Sequence[str]) -> Column:
    # A single order column keeps the aggregation buffer fixed-width, which
    # lets Spark use hash aggregation instead of sorting.
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c) for c in order])


def tumbling_window_min(
    readings: DataFrame,
    length: int = 15,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    ts: str = "timestamp",
    value: str = "temperature",
) -> DataFrame:
    """Per key and epoch-aligned window: ``window_start``, the last-arrived
    reading's ``ts`` and the minimum ``value`` (NaN if any reading is NaN).

    ``length`` is in the unit of ``ts``.  All aggregates combine partially
    before the shuffle, so a hot key does not concentrate raw rows.
    """
    start = window_start(F.col(ts), length)
    grouped = readings.withColumn("window_start", start).groupBy(*keys, "window_start")
    agg = grouped.agg(
        F.max_by(F.col(ts), _order_key(order)).alias(ts),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    # Spark orders NaN above all numbers, so max is NaN exactly when some
    # reading is NaN; min then skips it, while the window must report NaN.
    lowest = F.when(F.isnan("_max"), F.lit(float("nan"))).otherwise(F.col("_min"))
    return agg.select(*keys, "window_start", ts, lowest.alias(value))


def mark_late(
    readings: DataFrame,
    blocks: Blocks,
    length: int = 15,
    delay: int = 1,
    order: Sequence[str] = ("seq",),
    ts: str = "timestamp",
) -> DataFrame:
    """Adds ``watermark`` (null for the first reading) and ``late``.

    ``late`` is true when the reading's window end is at or below the
    watermark, i.e. the window had closed before the reading arrived.
    ``blocks`` cut the arrival order so that the global running maximum is
    computed by many tasks; only the per-block maxima meet in one place.
    """
    scanned = keyed_scan(
        readings,
        [],
        order,
        blocks.of(order[0]),
        [Running("_earlier_max", "max", ts, inclusive=False)],
        broadcast_blocks=blocks.count <= BROADCAST_BLOCKS_LIMIT,
    )
    watermark = F.col("_earlier_max") - F.lit(delay)
    window_end = window_start(F.col(ts), length) + F.lit(length)
    return (
        scanned.withColumn("watermark", watermark.cast("bigint"))
        .withColumn("late", F.coalesce(window_end <= F.col("watermark"), F.lit(False)))
        .drop("_earlier_max")
    )


def drop_late_readings(readings: DataFrame, blocks: Blocks, length: int = 15, delay: int = 1,
                       order: Sequence[str] = ("seq",), ts: str = "timestamp") -> DataFrame:
    """The readings a watermark with ``delay`` discards, with their watermark."""
    marked = mark_late(readings, blocks, length, delay, order, ts)
    return marked.filter("late").drop("late")


def window_min_with_watermark(
    readings: DataFrame,
    blocks: Blocks,
    length: int = 15,
    delay: int = 1,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    ts: str = "timestamp",
    value: str = "temperature",
) -> DataFrame:
    """Window minimum over the readings that the watermark keeps."""
    kept = mark_late(readings, blocks, length, delay, order, ts).filter(~F.col("late"))
    return tumbling_window_min(kept, length, keys, order, ts, value)
