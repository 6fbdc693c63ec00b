"""A random-walk sensor feed, generated as a table by Spark.

Sensors ``sensor_1 .. sensor_N`` start near ``start_mean`` (spread
``start_spread``) and take one standard normal step per tick; every sensor
of a tick shares one millisecond timestamp.  Normal draws come from two
uniforms hashed from (seed, sensor, tick, draw) and the Box-Muller
transform, so the table does not depend on how Spark partitions it.  The
running sums are keyed scans, so long runs of ticks still spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.scan import Running, keyed_scan, seq_block

_TWO_53 = float(1 << 53)


def _uniform(seed: int, sensor: Column, tick: Column, draw: int) -> Column:
    # 53 random bits of a 64-bit hash, mapped into (0, 1].
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), sensor, tick, F.lit(draw)), 11)
    return (bits.cast("double") + F.lit(1.0)) / F.lit(_TWO_53)


def _normal(seed: int, sensor: Column, tick: Column, draw: int) -> Column:
    u1 = _uniform(seed, sensor, tick, 2 * draw)
    u2 = _uniform(seed, sensor, tick, 2 * draw + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_walk_readings(
    spark: SparkSession,
    sensors: int = 10,
    ticks: int = 1000,
    seed: int = 0,
    start_ms: int = 1_547_718_199_000,
    interval_ms: int = 100,
    start_mean: float = 65.0,
    start_spread: float = 20.0,
    ticks_per_block: int = 1 << 16,
) -> DataFrame:
    """``tick, sensor_id, ts_ms, temperature`` for every sensor and tick."""
    base = spark.range(sensors * ticks).select(
        (F.col("id") % sensors + 1).alias("sensor"),
        (F.col("id") / sensors).cast("bigint").alias("tick"),
    )
    steps = base.select(
        "tick",
        F.concat(F.lit("sensor_"), F.col("sensor").cast("string")).alias("sensor_id"),
        (F.lit(start_ms) + F.col("tick") * F.lit(interval_ms)).alias("ts_ms"),
        (
            F.when(F.col("tick") == 0, F.lit(start_mean) + F.lit(start_spread) * _normal(seed, F.col("sensor"), F.lit(-1), 0))
            .otherwise(F.lit(0.0))
            + _normal(seed, F.col("sensor"), F.col("tick"), 0)
        ).alias("step"),
    )
    walked = keyed_scan(steps, ["sensor_id"], ["tick"], seq_block("tick", ticks_per_block), [Running("temperature", "sum", "step")])
    return walked.select("tick", "sensor_id", "ts_ms", "temperature")
