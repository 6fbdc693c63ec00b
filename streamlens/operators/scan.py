"""Ordered scans per key that stay parallel when one key is huge.

Running sums, previous values and running maxima follow an order within a
key.  A plain ``Window.partitionBy(key)`` puts every row of a key into one
task, which fails when one sensor or one word holds a large share of the
data.  ``keyed_scan`` instead cuts each key into blocks of the order column:

1. Inside each (key, block) a window computes the in-block result.
2. A per-(key, block) aggregate, small next to the data, gives each
   block's total; a window over those totals gives the carry from all
   earlier (or later) blocks of the key.
3. The carries join back on (key, block) and combine with the in-block
   results.

The big side is shuffled once on (key, block); the join reuses that
partitioning, and with ``one_read`` the block totals do too.  The per-block table has one row per non-empty block of each
key, so its size is bounded by the data divided by the block width.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_scan_block"
_ROW = "_scan_row"

# Target number of rows per block when the width is derived from the data.
DEFAULT_ROWS_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class Running:
    """Running ``agg`` ("sum", "max", "min") of ``col``.

    ``inclusive`` counts the current row; ``reverse`` runs over the later
    rows instead of the earlier ones.
    """

    out: str
    agg: str
    col: str
    inclusive: bool = True
    reverse: bool = False


@dataclass(frozen=True)
class Position:
    """1-based position of the row within its key (a running count)."""

    out: str


@dataclass(frozen=True)
class Previous:
    """Value of ``col`` on the previous row of the key, else ``default``."""

    out: str
    col: str
    default: Any = None


@dataclass(frozen=True)
class First:
    """Value of ``col`` on the first row of the key."""

    out: str
    col: str


_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(agg: str, carry: Column, inner: Column) -> Column:
    if agg == "sum":
        return F.when(carry.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
        )
    if agg == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


@dataclass(frozen=True)
class Blocks:
    """Blocks of an integral order column: their width and how many exist."""

    width: int
    count: int

    def of(self, seq: str | Column) -> Column:
        return seq_block(seq, self.width)


def plan_blocks(
    df: DataFrame, seq_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, min_blocks: int | None = None
) -> Blocks:
    """Blocks of ``seq_col`` that hold about ``rows_per_block`` rows each.

    Runs one small aggregate over a single column; the result is one row.
    The width follows the middle 98 % of the rows, so that a few far-off
    values do not put all others into one block.
    ``count`` bounds the number of rows of any per-block table.  At least
    ``min_blocks`` blocks are made (default: four per core), so that a scan
    without keys still spreads over the cluster.
    """
    middle = F.percentile_approx(seq_col, [0.01, 0.99], 1000).alias("middle")
    row = df.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi"), F.count(seq_col).alias("n"), middle).first()
    if not row["n"]:
        return Blocks(1, 1)
    if min_blocks is None:
        min_blocks = 4 * df.sparkSession.sparkContext.defaultParallelism
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    per_block = max(1, min(rows_per_block, math.ceil(n / max(1, min_blocks))))
    first, last = row["middle"]
    width = max(1, math.ceil((int(last) - int(first) + 1) * per_block / (0.98 * n)))
    return Blocks(width, hi // width - lo // width + 1)


# Per-block tables up to this many rows are sent whole to every task.
BROADCAST_BLOCKS_LIMIT = 1 << 20


def seq_block(seq: str | Column, width: int) -> Column:
    """Block number of an integral order column for a given width."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(col / F.lit(width)).cast("bigint")


def row_blocks(
    df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, max_bounds: int = 1000
) -> Column:
    """Block number of an integral order column, by bounds that part the rows evenly.

    The bounds are approximate quantiles, so dense stretches get narrow blocks
    and far-off values do not widen the others.  Where more than ``max_bounds``
    would be needed, the stretch between two bounds is cut into blocks of equal
    width.  Rows of one value share a block.
    """
    lo, hi, rows = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    blocks = math.ceil(rows / rows_per_block)
    if blocks < 2:
        return F.lit(0).cast("bigint")
    stretches = min(blocks, max_bounds + 1)
    shares = [i / stretches for i in range(1, stretches)]
    bounds = sorted(set(df.agg(F.percentile_approx(order_col, shares, max(10_000, 10 * stretches))).first()[0]))
    value = F.col(order_col)
    # Binary search for the number of bounds up to the value.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    stretch = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.try_element_at(F.lit(bounds), at + step) <= value, at + step).otherwise(at)
    ).cast("bigint")
    cuts = math.ceil(blocks / stretches)
    if cuts == 1:
        return stretch
    starts = [lo, *bounds]
    widths = [max(1, math.ceil((end - start) / cuts)) for start, end in zip(starts, [*bounds, hi + 1])]
    at = (stretch + 1).cast("int")
    cut = F.floor((value - F.element_at(F.lit(starts), at)) / F.element_at(F.lit(widths), at))
    return stretch * cuts + F.least(F.coalesce(cut, F.lit(0)), F.lit(cuts - 1))


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    steps: Sequence[Running | Position | Previous | First],
    *,
    broadcast_blocks: bool = False,
    one_read: bool = False,
) -> DataFrame:
    """Add one column per step, computed in ``order`` within each key.

    ``block`` must not decrease along ``order`` within a key; rows sharing a
    block are scanned together.  ``broadcast_blocks`` sends the per-block
    table to every task, which is right only when its size is known to be
    small (for example a global scan, whose table has one row per block).
    Key columns must not be null.

    ``one_read`` takes the block totals from the shuffled rows instead of
    reading ``df`` a second time.  That needs ``df`` to have no columns
    besides those that the steps and the caller use.  Rows with a null key
    are left out then.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    part = keys + [BLOCK]
    data = df.withColumn(BLOCK, block)
    if one_read:
        # Without a null block both uses of these rows get the same plan, and so one shuffle.  Nulls come first in the order.
        data = df.withColumn(BLOCK, F.coalesce(block, F.lit(-(1 << 63)))).repartition(*part)
    inner_w = Window.partitionBy(*part).orderBy(*order_cols)
    blocks_w = Window.partitionBy(*keys).orderBy(BLOCK) if keys else Window.orderBy(BLOCK)
    # Scans over later rows run backwards: a frame from the current row to
    # the end would be recomputed for every row.
    inner_back = Window.partitionBy(*part).orderBy(*[c.desc() for c in order_cols])
    blocks_back = (
        Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc()) if keys else Window.orderBy(F.col(BLOCK).desc())
    )
    unb_pre = Window.unboundedPreceding

    inner_exprs: list[Column] = []
    block_aggs: list[Column] = []
    carry_exprs: list[Column] = []
    need_row = False
    for i, step in enumerate(steps):
        inner, blk, carry = f"_scan_in{i}", f"_scan_blk{i}", f"_scan_carry{i}"
        if isinstance(step, Running):
            fn = _AGGS[step.agg]
            within, across = (inner_back, blocks_back) if step.reverse else (inner_w, blocks_w)
            frame = (unb_pre, 0 if step.inclusive else -1)
            inner_exprs.append(fn(step.col).over(within.rowsBetween(*frame)).alias(inner))
            block_aggs.append(fn(step.col).alias(blk))
            carry_exprs.append(fn(blk).over(across.rowsBetween(unb_pre, -1)).alias(carry))
        elif isinstance(step, Position):
            inner_exprs.append(F.row_number().over(inner_w).cast("bigint").alias(inner))
            block_aggs.append(F.count(F.lit(1)).alias(blk))
            carry_exprs.append(F.sum(blk).over(blocks_w.rowsBetween(unb_pre, -1)).alias(carry))
        elif isinstance(step, Previous):
            need_row = True
            inner_exprs.append(F.lag(step.col).over(inner_w).alias(inner))
            block_aggs.append(F.max_by(step.col, order_key).alias(blk))
            carry_exprs.append(F.lag(blk).over(blocks_w).alias(carry))
        elif isinstance(step, First):
            inner_exprs.append(F.first(step.col).over(inner_w.rowsBetween(unb_pre, 0)).alias(inner))
            block_aggs.append(F.min_by(step.col, order_key).alias(blk))
            # Packed, so that a first value of null differs from no earlier block.
            carry_exprs.append(F.first(F.struct(blk)).over(blocks_w.rowsBetween(unb_pre, -1)).alias(carry))
        else:
            raise TypeError(f"unknown scan step {step!r}")
    if need_row:
        inner_exprs.append(F.row_number().over(inner_w).alias(_ROW))

    scanned = data.select("*", *inner_exprs)
    # Block totals follow the same (key, block) partitioning as the scanned rows.
    carries = scanned.groupBy(*part).agg(*block_aggs).select(*part, *carry_exprs)
    if broadcast_blocks:
        carries = F.broadcast(carries)
    joined = scanned.join(carries, on=part, how="inner" if one_read else "left")

    outputs: list[Column] = []
    for i, step in enumerate(steps):
        inner, carry = F.col(f"_scan_in{i}"), F.col(f"_scan_carry{i}")
        if isinstance(step, Running):
            value = _combine(step.agg, carry, inner)
        elif isinstance(step, Position):
            value = F.coalesce(carry, F.lit(0)) + inner
        elif isinstance(step, Previous):
            value = F.when(F.col(_ROW) == 1, carry).otherwise(inner)
            if step.default is not None:
                value = F.coalesce(value, F.lit(step.default))
        else:
            value = F.when(carry.isNull(), inner).otherwise(carry[f"_scan_blk{i}"])
        outputs.append(value.alias(step.out))
    temp = [c for c in joined.columns if c.startswith("_scan_")]
    return joined.select(*[c for c in joined.columns if c not in temp], *outputs)
