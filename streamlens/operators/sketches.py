"""Bounded-memory summaries: distinct counts, count-min, heavy hitters.

Each summary is built in one pass with a fixed size per task and merges
across tasks, so a hot key or a huge input never needs more memory than
the summary itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root

# log2 of the number of HLL registers: relative standard error about
# 1.04 / sqrt(2**14) = 0.8%; small sets are counted exactly.
HLL_LG_K = 14


def approx_distinct(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct values (HyperLogLog sketch)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def distinct_per_group(df: DataFrame, groups: Sequence[str], col: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``col`` values per group."""
    return df.groupBy(*groups).agg(approx_distinct(col, lg_k).alias(out))


def _cms_shape(eps: float, delta: float) -> tuple[int, int]:
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _cms_cells(item: Column, width: int, depth: int) -> Column:
    # Double hashing: hash once, derive ``depth`` bucket numbers from the two
    # 32-bit halves (Kirsch and Mitzenmacher).
    h = F.xxhash64(item)
    lo = F.pmod(h, F.lit(1 << 32))
    hi = F.pmod(F.shiftright(h, 32), F.lit(1 << 32))
    return F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda i: F.struct(i.alias("row"), F.pmod(lo + i.cast("bigint") * hi, F.lit(width)).alias("cell")),
    )


def count_min_sketch(items: DataFrame, item: str = "word", eps: float = 0.0005, delta: float = 0.001) -> DataFrame:
    """Count-min sketch ``row, cell, count`` of the ``item`` column.

    Its size is fixed by ``eps`` and ``delta``: ``ceil(ln(1/delta))`` rows of
    ``ceil(e/eps)`` cells, whatever the input size.  An estimate read from it
    never undercounts and exceeds the true count by more than ``eps`` times
    the total with probability at most ``delta``.
    """
    width, depth = _cms_shape(eps, delta)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((depth, width), np.int64)
        for batch in batches:
            hashes = batch.column(0).to_numpy()
            low, high = hashes & 0xFFFFFFFF, (hashes >> 32) & 0xFFFFFFFF
            for row in range(depth):
                table[row] += np.bincount((low + row * high) % width, minlength=width)
        row, cell = np.nonzero(table)
        columns = [pa.array(row, pa.int32()), pa.array(cell, pa.int64()), pa.array(table[row, cell])]
        yield pa.RecordBatch.from_arrays(columns, ["row", "cell", "count"])

    # One small table per task is shuffled, not one row per item and sketch row.
    parts = items.select(F.xxhash64(item)).mapInArrow(add_up, "row int, cell bigint, count bigint")
    return parts.groupBy("row", "cell").agg(F.sum("count").alias("count"))


def count_min_estimates(
    keys: DataFrame, sketch: DataFrame, item: str = "word", eps: float = 0.0005, delta: float = 0.001
) -> DataFrame:
    """``item, n_est``: each key's count read from the sketch (minimum over rows).

    The sketch has a fixed number of cells, so it is broadcast to every task.
    """
    width, depth = _cms_shape(eps, delta)
    probes = keys.select(item, F.explode(_cms_cells(F.col(item), width, depth)).alias("c")).select(
        item, F.col("c.row").alias("row"), F.col("c.cell").alias("cell")
    )
    hits = probes.join(F.broadcast(sketch), on=["row", "cell"], how="left")
    return hits.groupBy(item).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).alias("n_est"))


def _misra_gries(capacity: int, item: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[item]
            total += len(values)
            counts = counts.add(values.value_counts(dropna=True), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({item: counts.index.astype(object), "count": counts.values.astype("int64"), "total": 0})
        tail = pd.DataFrame({item: [None], "count": [0], "total": [total]})
        yield pd.concat([out, tail], ignore_index=True)

    return summarize


def heavy_hitters(items: DataFrame, share: float = 0.01, eps: float = 0.001, item: str = "word") -> DataFrame:
    """Items making up at least ``share`` of all rows, with lower-bound counts.

    Each task keeps a Misra-Gries summary of ``ceil(1/eps)`` counters while it
    streams its rows; summaries are merged by adding counters.  Every
    estimate ``n_est`` satisfies ``n - eps*N <= n_est <= n``; every item with
    ``n >= share*N`` is reported and none with ``n < (share-eps)*N``.
    """
    capacity = math.ceil(1.0 / eps)
    schema = f"{item} string, count bigint, total bigint"
    summaries = items.select(item).mapInPandas(_misra_gries(capacity, item), schema)
    # The summaries are small (at most ``capacity`` rows per task); writing
    # them once to the checkpoint folder lets the total and the merge read
    # them without streaming the input a second time.
    checkpoint_root(items.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    total = summaries.agg(F.sum("total")).first()[0] or 0
    merged = summaries.filter(F.col(item).isNotNull()).groupBy(item).agg(F.sum("count").alias("n_est"))
    return merged.filter(F.col("n_est") >= F.lit((share - eps) * total))
