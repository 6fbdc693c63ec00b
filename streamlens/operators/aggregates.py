"""Rolling and last-value aggregates per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import First, Running, keyed_scan


def rolling_sum(
    readings: DataFrame,
    block: Column,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    value: str = "temperature",
    first_of: str = "timestamp",
) -> DataFrame:
    """One row per reading: the key's running sum of ``value``.

    ``first_of`` is replaced by its value on the key's first reading, as a
    running sum keeps the fields it does not sum from the first row.
    """
    out = keyed_scan(
        readings,
        keys,
        order,
        block,
        [Running("_sum", "sum", value), First("_first", first_of)],
        one_read=True,
    )
    return out.withColumn(value, F.col("_sum")).withColumn(first_of, F.col("_first")).drop("_sum", "_first")


def latest_per_key(
    readings: DataFrame,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] | Column = ("seq",),
    values: Sequence[str] = ("seq", "timestamp", "temperature"),
) -> DataFrame:
    """The last-arrived row of every key: what overwriting sinks converge to.

    With one order column its values must be unique within a key; with
    several, rows tied on all of them must agree on ``values``.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs
    one small partial row per task.
    """
    if not isinstance(order, Column) and len(order) == 1:
        # One unique order column: each value is taken at the largest order
        # value, with fixed-width buffers that allow hash aggregation.
        return readings.groupBy(*keys).agg(*[F.max_by(F.col(v), F.col(order[0])).alias(v) for v in values])
    order_key = order if isinstance(order, Column) else F.struct(*[F.col(c) for c in order])
    last = F.max_by(F.struct(*[F.col(v) for v in values]), order_key).alias("_last")
    return readings.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])
