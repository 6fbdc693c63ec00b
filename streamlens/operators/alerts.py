"""Per-sensor alerts: temperature jumps and sustained rises.

Both follow each sensor's readings in arrival order.  They are computed
with :func:`~streamlens.operators.scan.keyed_scan`, so one busy sensor is
still scanned by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.scan import BLOCK, DEFAULT_ROWS_PER_BLOCK, Previous, Running, keyed_scan, row_blocks
from streamlens.session import checkpoint_root

RISING_MESSAGE = "温度在10秒内连续上升"  # "temperature rose continuously within 10 seconds"


def _differs(temp: Column, prev: Column, threshold: float) -> Column:
    step = F.abs(temp - prev)
    # NaN compares false on the JVM but sorts above every number in Spark.
    return ~F.isnan(step) & (step > F.lit(threshold))


def jumped(temp: Column, prev: Column, threshold: float) -> Column:
    """Whether ``temp`` differs from a known ``prev`` by more than ``threshold``."""
    return prev.isNotNull() & _differs(temp, prev, threshold)


def jumps(scanned: DataFrame, threshold: float, value: str = "temperature") -> DataFrame:
    """Rows whose ``value`` differs from a known ``prev_temperature`` by more than ``threshold``."""
    return scanned.filter(jumped(F.col(value), F.col("prev_temperature"), threshold))


def temp_jump_alert(
    readings: DataFrame,
    block: Column,
    threshold: float = 10.0,
    initial: float | None = None,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    value: str = "temperature",
    carry: Sequence[str] = ("seq",),
) -> DataFrame:
    """Readings that differ from the key's previous one by more than ``threshold``.

    With ``initial=None`` a key's first reading is silent; with a number it is
    compared with that number.  Rows: ``carry``, keys, ``prev_temperature``,
    ``value``.
    """
    used = dict.fromkeys([*carry, *keys, *order, value])
    rows = readings.select(*used, block.alias(BLOCK))
    scanned = keyed_scan(rows, keys, order, F.col(BLOCK), [Previous("prev_temperature", value, initial)], one_read=True)
    return jumps(scanned, threshold, value).select(*carry, *keys, "prev_temperature", value)


# Runs with more rises than this are chained by pointer jumping instead of
# one fold per run, so no task ever holds more than this many rises of a run
# (the fold appends to an array, so its cost grows with the square of it).
MAX_FOLDED_RISES = 4096


def rising_temp_alert(
    readings: DataFrame,
    block: Column,
    horizon: int = 10,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    clock: str = "timestamp",
    value: str = "temperature",
    max_folded: int = MAX_FOLDED_RISES,
) -> DataFrame:
    """Firings of the rising-temperature timer: ``keys, fired_at`` (see :func:`rising_deadlines`).

    The input has ended: deadlines still pending fire too.
    """
    return rising_deadlines(readings, block, horizon, keys, order, clock, value, max_folded).drop("pending")


def rising_deadlines(
    readings: DataFrame,
    block: Column,
    horizon: int = 10,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    clock: str = "timestamp",
    value: str = "temperature",
    max_folded: int = MAX_FOLDED_RISES,
    due: str | None = None,
) -> DataFrame:
    """Deadlines of the rising-temperature timer that no drop has cleared: ``keys, fired_at, pending``.

    Per key, ``last`` starts at 0.0 and at most one deadline is pending.  A
    reading's clock is the key's running maximum of ``clock``.  For each
    reading: a pending deadline at or before the clock fires; a rise sets a
    deadline ``clock + horizon`` if none is pending; a drop clears it;
    equal readings and NaN change nothing.  ``pending`` marks the deadline
    that no rise or drop has followed; it fires once the clock reaches it.

    ``due`` names a column of structs that are null except on a key's first
    row, which may stand for all earlier readings of the key: its value and
    clock are the last ones, and the struct's ``at`` is the deadline pending.

    A drop starts a new run (runs are numbered by the drops so far).  Inside
    a run the deadlines form a chain: each is set by the first rise at or
    after the previous deadline.  Every chain deadline fires except the last,
    which fires only when the run's end (the clock of the next drop) has
    reached it or the input ended first.  Runs of up to ``max_folded`` rises
    are chained by one fold each; longer runs by pointer jumping
    (:func:`_long_run_chains`).
    """
    temp, prev = F.col(value), F.col("_prev")
    order_key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    first = keyed_scan(
        readings.select(*dict.fromkeys([*keys, *order, clock, value, *([due] if due else [])])),
        keys,
        order,
        block,
        [Previous("_prev", value, 0.0), Running("_clock", "max", clock)],
    )
    valid = ~F.isnan(temp) & ~F.isnan(prev)
    rise, drop = valid & (temp > prev), valid & (temp < prev)
    since = F.col("_clock")
    if due:
        # A pending deadline stands for the rise that set it.
        carried, at = F.col(due).isNotNull(), F.col(due)["at"]
        rise, drop = F.when(carried, at.isNotNull()).otherwise(rise), ~carried & drop
        since = F.coalesce(at - F.lit(horizon), since)
    marked = first.select(
        *keys,
        *order,
        since.alias("_clock"),
        rise.alias("_rise"),
        drop.cast("bigint").alias("_drop"),
        F.when(drop, F.col("_clock")).alias("_drop_clock"),
    )
    # Stored once so that the second scan's two branches read one copy.
    checkpoint_root(readings.sparkSession)
    marked = marked.checkpoint()
    runs = keyed_scan(
        marked,
        keys,
        order,
        block,
        [
            Running("_run", "sum", "_drop"),
            Running("_run_end", "min", "_drop_clock", inclusive=False, reverse=True),
        ],
    )
    run_keys = [*keys, "_run"]
    rises = runs.filter("_rise").select(*keys, "_run", "_run_end", "_clock", order_key.alias("_o"), block.alias(BLOCK))
    # Runs are sized by block, so that no join brings all rises of a long run together.
    in_block = rises.groupBy(*run_keys, BLOCK).agg(F.count(F.lit(1)).alias("_rises"))
    in_run = F.sum("_rises").over(Window.partitionBy(*run_keys)).alias("_rises_in_run")
    sizes = in_block.select(*run_keys, BLOCK, in_run)
    # The rises, with their run's size, are stored once in the checkpoint
    # folder: the size check and both chaining paths read that copy.
    checkpoint_root(readings.sparkSession)
    sized = rises.join(sizes, on=[*run_keys, BLOCK], how="inner").drop(BLOCK).checkpoint()
    short = _folded_chains(sized.filter(F.col("_rises_in_run") <= max_folded), keys, horizon)
    long_rises = sized.filter(F.col("_rises_in_run") > max_folded).drop("_rises_in_run")
    if long_rises.limit(1).count() == 0:
        return short
    return short.unionByName(_long_run_chains(long_rises, keys, horizon))


def _fires(deadline: Column, is_last: Column) -> Column:
    return ~is_last | F.col("_run_end").isNull() | (deadline <= F.col("_run_end"))


def _folded_chains(rises: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Chain each run's rises with one fold over its sorted clocks."""
    per_run = rises.groupBy(*keys, "_run").agg(
        F.array_sort(F.collect_list("_clock")).alias("_rises"), F.min("_run_end").alias("_run_end")
    )
    chain = F.aggregate(
        "_rises",
        F.struct(F.lit(None).cast("bigint").alias("due"), F.array().cast("array<bigint>").alias("all")),
        lambda acc, c: F.when(
            acc["due"].isNull() | (c >= acc["due"]),
            F.struct((c + F.lit(horizon)).alias("due"), F.array_append(acc["all"], c + F.lit(horizon)).alias("all")),
        ).otherwise(acc),
    )
    deadlines = per_run.select(*keys, "_run_end", chain["all"].alias("_all"))
    n = F.size("_all")
    fired = F.filter("_all", lambda d, i: _fires(d, i >= n - 1))
    last = F.when(F.col("_run_end").isNull(), F.element_at("_all", -1)).alias("_last")
    return deadlines.select(*keys, F.explode(fired).alias("fired_at"), last).select(
        *keys, "fired_at", F.coalesce(F.col("fired_at") == F.col("_last"), F.lit(False)).alias("pending")
    )


def _long_run_chains(
    rises: DataFrame, keys: Sequence[str], horizon: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Chain the rises of very long runs by pointer jumping.

    1. Each rise points to the first rise of its run at or after its clock
       plus the horizon: a blocked backward scan over the rises and one probe
       per rise, so no task holds a whole run.
    2. Pointer tables ``j_k`` (the rise ``2**k`` steps ahead) are built by
       repeated joins until no chain is that long.
    3. The chain from each run's first rise is unfolded by halving segments
       of ``2**K`` steps through the tables.
    Every round is a join on (key, run, rise) whose result is checkpointed.
    """
    spark = rises.sparkSession
    checkpoint_root(spark)
    run_keys = [*keys, "_run"]
    marks = rises.select(*run_keys, F.col("_clock").alias("_at"), F.lit(1).alias("_kind"),
                         F.lit(None).cast(rises.schema["_o"].dataType).alias("_src"), F.col("_o").alias("_cand"))
    probes = rises.select(*run_keys, (F.col("_clock") + F.lit(horizon)).alias("_at"), F.lit(0).alias("_kind"),
                          F.col("_o").alias("_src"), F.lit(None).cast(rises.schema["_o"].dataType).alias("_cand"))
    both = marks.unionByName(probes)
    scanned = keyed_scan(
        both,
        run_keys,
        ["_at", "_kind"],
        row_blocks(both, "_at", rows_per_block),
        [Running("_next", "min", "_cand", inclusive=True, reverse=True)],
    )
    pointers = scanned.filter(F.col("_kind") == 0).select(*run_keys, F.col("_src").alias("_o"), F.col("_next").alias("_j0"))
    table = rises.select(*run_keys, "_o", "_clock", "_run_end").join(pointers, on=[*run_keys, "_o"], how="left")
    table = table.checkpoint()
    level = 0
    while table.filter(F.col(f"_j{level}").isNotNull()).limit(1).count() > 0:
        target = table.select(*run_keys, F.col("_o").alias("_t"), F.col(f"_j{level}").alias(f"_j{level + 1}"))
        condition = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in run_keys] + [F.col(f"a._j{level}") == F.col("b._t")]
        table = (
            table.alias("a").join(target.alias("b"), condition, "left").select("a.*", F.col(f"b._j{level + 1}")).checkpoint()
        )
        level += 1
    segments = rises.groupBy(*run_keys).agg(F.min("_o").alias("_start"))
    for step in range(level - 1, -1, -1):
        jumps = table.select(*run_keys, F.col("_o").alias("_start"), F.col(f"_j{step}").alias("_ahead"))
        split = segments.join(jumps, on=[*run_keys, "_start"], how="left")
        segments = split.select(*run_keys, "_start").unionByName(
            split.filter(F.col("_ahead").isNotNull()).select(*run_keys, F.col("_ahead").alias("_start"))
        ).checkpoint()
    nodes = segments.join(table.withColumnRenamed("_o", "_start"), on=[*run_keys, "_start"], how="inner")
    deadline = F.col("_clock") + F.lit(horizon)
    last = F.col("_j0").isNull()
    return nodes.filter(_fires(deadline, last)).select(*keys, deadline.alias("fired_at"), (last & F.col("_run_end").isNull()).alias("pending"))


def temp_jump_alert_zero_init(readings: DataFrame, block: Column, threshold: float = 10.0, **options) -> DataFrame:
    """Jump alerts where each key's first reading is compared with 0.0, so a
    first reading beyond plus or minus ``threshold`` alerts."""
    return temp_jump_alert(readings, block, threshold, initial=0.0, **options)
