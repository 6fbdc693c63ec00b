"""Stretches of high temperature, one row each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import Running, keyed_scan


def high_temp_episodes(
    readings: DataFrame,
    block: Column,
    threshold: float = 30.0,
    keys: Sequence[str] = ("id",),
    order: str = "seq",
    ts: str = "timestamp",
    value: str = "temperature",
) -> DataFrame:
    """Longest runs of readings of a key above ``threshold`` that no other reading of the key interrupts.

    Rows: keys, ``first_seq, last_seq, first_timestamp, last_timestamp,
    readings, peak, ongoing`` (no later reading of the key).  NaN is not high.
    A run is named by the lower readings before it.  Those are counted in
    blocks of the arrival order, and what each block knows of a run merges, so
    neither a busy key nor an endless run needs a task of its own.
    """
    high = (F.col(value) > F.lit(threshold)) & ~F.isnan(value)
    scanned = keyed_scan(
        readings.select(*keys, order, ts, value, (~high).cast("bigint").alias("_low")), keys, [order], block,
        [Running("_run", "sum", "_low"), Running("_later", "max", "_low", inclusive=False, reverse=True)],
    )
    return scanned.filter("_low = 0").groupBy(*keys, "_run").agg(
        F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"),
        F.min_by(ts, order).alias("first_timestamp"),
        F.max_by(ts, order).alias("last_timestamp"),
        F.count(F.lit(1)).alias("readings"),
        F.max(value).alias("peak"),
        (F.coalesce(F.max("_later"), F.lit(0)) == 0).alias("ongoing"),
    ).drop("_run")
