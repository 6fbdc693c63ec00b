"""Embeddings whitened by exact covariances from bit-sliced sums.

Entries are rounded down to a grid of whole steps.  For the sums over all
vectors, each dimension is cut into bit planes, one bit of every row packed
into words.  The ones that two planes share, counted by AND and popcount and
weighted by the planes' place values, add up to the exact sum of products.
Spark adds the sums of all tasks as whole numbers, and they are centred as
whole numbers too, so nothing is lost however far the data lie from zero.
Only the covariance matrix comes to the driver; its size does not depend on
the number of vectors.

Vectors of different lengths have nothing in common and are whitened apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Steps of the grid in one unit.
STEPS = 64

# Entries further from zero, in steps, count as this far.
FARTHEST = 1 << 52

# Components returned.
COMPONENTS = 16

_LONGEST = (1 << 63) - 1


@dataclass
class Whitening:
    """Number of distinct vectors, their sums by dimension, and what turns a centred vector into components."""

    n: int
    sums: list[int]
    project: np.ndarray
    explained: list[float]
    identity_error: float | None


def _on_grid(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid vectors of all whole vectors, those of each length together.

    Null vectors, empty ones, and vectors with a null, NaN or infinite entry are left out.
    """
    sizes = pa.compute.fill_null(pa.compute.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pa.compute.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for length in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == length)
        found = values[starts[rows][:, None] + np.arange(length)]
        whole = np.isfinite(found).all(1)
        with np.errstate(over="ignore"):
            steps = np.clip(np.floor(found[whole] * STEPS), -FARTHEST, FARTHEST)
        yield rows[whole], steps.astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grid vectors as bytes, each in the narrowest integers that hold it: equal vectors give equal bytes."""
    for batch in batches:
        for _, steps in _on_grid(batch.column(0)):
            far = np.maximum(steps.max(1), -steps.min(1) - 1)
            width = np.select([far < 1 << 7, far < 1 << 15, far < 1 << 31], [1, 2, 4], 8)
            for w in np.unique(width).tolist():
                data = steps[width == w].astype(f"<i{w}")
                ends = pa.array(np.arange(len(data) + 1) * (w * data.shape[1]), pa.int32())
                packed = pa.Array.from_buffers(pa.binary(), len(data), [None, ends.buffers()[1], pa.py_buffer(data.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(data), w), pa.int32()), packed], ["width", "steps"])


def cross_sums(steps: np.ndarray) -> np.ndarray:
    """Exact sums of the rows' products with themselves, after a leading 1: counts, sums and cross-products."""
    n, dims = steps.shape
    low = steps.min(0)
    shifted = (steps - low).astype(np.uint64)
    bits = np.array([max(1, int(m).bit_length()) for m in shifted.max(0)])
    first = np.cumsum(bits) - bits
    dim, place = np.repeat(np.arange(dims), bits), np.arange(bits.sum()) - np.repeat(first, bits)
    ones = np.zeros((-(-n // 64) * 64, len(dim)), np.uint8)
    ones[:n] = (shifted[:, dim] >> place.astype(np.uint64)) & np.uint64(1)
    planes = np.ascontiguousarray(np.packbits(ones, axis=0).T).view(np.uint64)
    shared = np.zeros((len(dim), len(dim)), np.int64)
    for a, plane in enumerate(planes):
        shared[a, a:] = np.bitwise_count(planes[a:] & plane).sum(1, dtype=np.int64)
    shared = np.maximum(shared, shared.T)
    # Whole numbers of any size where 64 bits could be too few.
    kind = np.int64 if 2 * int(bits.max()) + n.bit_length() + 2 < 63 else object
    weight = np.array([1 << int(p) for p in place], kind)
    products = np.add.reduceat(np.add.reduceat(shared.astype(kind) * np.multiply.outer(weight, weight), first, 0), first, 1).astype(object)
    sums = np.add.reduceat(np.diag(shared).astype(kind) * weight, first).astype(object)
    low = low.astype(object)
    out = np.empty((dims + 1, dims + 1), object)
    out[0, 0] = n
    out[0, 1:] = out[1:, 0] = sums + n * low
    out[1:, 1:] = products + np.multiply.outer(low, sums) + np.multiply.outer(sums, low) + n * np.multiply.outer(low, low)
    return out


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The upper half of ``cross_sums`` of all rows of a task, by vector length and cell."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        width = batch.column(0).to_numpy()
        sizes = pa.compute.binary_length(batch.column(1)).to_numpy()
        for w, size in {*zip(width.tolist(), sizes.tolist())}:
            chosen = batch.column(1).filter(pa.array((width == w) & (sizes == size)))
            steps = np.frombuffer(b"".join(chosen.to_pylist()), f"<i{w}").reshape(len(chosen), -1).astype(np.int64)
            totals[steps.shape[1]] = totals.get(steps.shape[1], 0) + cross_sums(steps)
    for dims, total in totals.items():
        cells = [Decimal(v) for v in total[np.triu_indices(dims + 1)]]
        columns = [pa.array(np.full(len(cells), dims), pa.int32()), pa.array(np.arange(len(cells)), pa.int32()), pa.array(cells, pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["dims", "cell", "total"])


def _solve(dims: int, totals: list[int], components: int) -> Whitening:
    whole = np.empty((dims + 1, dims + 1), object)
    whole[np.triu_indices(dims + 1)] = totals
    whole.T[np.triu_indices(dims + 1)] = totals
    n, sums = int(whole[0, 0]), whole[0, 1:]
    covariance = (n * whole[1:, 1:] - np.multiply.outer(sums, sums)).astype(float) / float(n) ** 2
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varies = values > np.trace(covariance) * dims * np.finfo(float).eps
    project = np.full((dims, len(values)), np.nan)
    project[:, varies] = vectors[:, varies] / np.sqrt(values[varies])
    error = np.abs(project[:, varies].T @ covariance @ project[:, varies] - np.eye(int(varies.sum())))
    total = float(np.trace(covariance))
    explained = [max(0.0, float(v)) / total if total else 0.0 for v in values]
    return Whitening(n, [int(s) for s in sums], project, explained, float(error.max()) if error.size else None)


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn the whitening of each vector length; of equal grid vectors one counts."""
    distinct = vectors.select(column).mapInArrow(_packed, "width int, steps binary").distinct()
    sums = distinct.mapInArrow(_summed, "dims int, cell int, total decimal(38,0)").groupBy("dims", "cell").agg(F.sum("total").alias("total"))
    cells: dict[int, dict[int, int]] = {}
    for row in sums.collect():
        cells.setdefault(row.dims, {})[row.cell] = int(row.total)
    return {dims: _solve(dims, [found[k] for k in range(len(found))], components) for dims, found in cells.items()}


def _deviations(steps: np.ndarray, model: Whitening) -> tuple[np.ndarray, list[int | None]]:
    """Centred rows times n, and their exact squared lengths; null where 64 bits are too few."""
    farthest = model.n * int(np.abs(steps).max(initial=0)) + max(map(abs, model.sums))
    kind = np.int64 if farthest**2 * steps.shape[1] <= _LONGEST else object
    centred = steps.astype(kind) * model.n - np.array(model.sums, kind)
    return centred, [s if s <= _LONGEST else None for s in (centred * centred).sum(1).tolist()]


def whiten(vector: Column, models: dict[int, Whitening]) -> Column:
    """A vector column's distance from the mean and its whitened components.

    A struct of ``n`` and ``deviation`` (the squared distance from the mean in
    steps, times n squared) and ``components`` (array of component, whitened,
    explained), with ``identity_error``: the largest entry by which the whitened
    covariance differs from the identity.  Null for a vector that is null,
    empty, or has a null, NaN or infinite entry.  A component along which the
    data do not vary has null for ``whitened``.
    """
    part = pa.struct([("component", pa.int32()), ("whitened", pa.float64()), ("explained", pa.float64())])
    returns = (
        "struct<n: bigint, deviation: bigint, identity_error: double,"
        " components: array<struct<component: int, whitened: double, explained: double>>>"
    )

    @F.arrow_udf(returns)
    def run(vectors: pa.Array) -> pa.Array:
        rows, parts = [np.zeros(0, np.int64)], []
        for at, steps in _on_grid(vectors):
            model = models[steps.shape[1]]
            centred, squares = _deviations(steps, model)
            white = (centred.astype(float) / model.n) @ model.project
            k = white.shape[1]
            numbers = [np.tile(np.arange(1, k + 1), len(at)), white.ravel(), np.tile(model.explained, len(at))]
            fields = [pa.array(v, f.type, from_pandas=True) for v, f in zip(numbers, part)]
            components = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * k, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(part)))
            n, error = pa.array([model.n] * len(at), pa.int64()), pa.array([model.identity_error] * len(at), pa.float64())
            names = ["n", "deviation", "identity_error", "components"]
            parts.append(pa.StructArray.from_arrays([n, pa.array(squares, pa.int64()), error, components], names))
            rows.append(at)
        if not parts:
            return pa.nulls(len(vectors), pa.struct([("n", pa.int64()), ("deviation", pa.int64()), ("identity_error", pa.float64()), ("components", pa.list_(part))]))
        place = np.full(len(vectors), -1)
        place[np.concatenate(rows)] = np.arange(sum(map(len, rows)))
        return pa.concat_arrays(parts).take(pa.array(place, mask=place < 0))

    return run.asNondeterministic()(vector)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every whole vector of ``embeddings``, one row per vector and component."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    found = vectors.select("vec_id", whiten(F.col("embedding"), fit(vectors)).alias("found")).filter("found IS NOT NULL")
    parts = found.select("vec_id", "found.n", "found.deviation", "found.identity_error", F.explode("found.components").alias("part"))
    return parts.select("vec_id", "part.component", "n", "deviation", "part.whitened", "part.explained", "identity_error")
