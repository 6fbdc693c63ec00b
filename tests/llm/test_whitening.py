"""Whitening against covariances computed from the definition."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import whitening


@pytest.mark.parametrize("spread", [1, 100, 1 << 20, 1 << 50])
def test_bit_planes_give_exact_cross_products(spread):
    rng = np.random.default_rng(2)
    steps = rng.integers(-spread, spread, (203, 5))
    steps[:, 3] = 7
    rows = np.concatenate((np.ones((203, 1), np.int64), steps), 1).astype(object)
    assert (whitening.cross_sums(steps) == rows.T @ rows).all()


def vectors_frame(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")


def test_whitened_rows_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    base = (rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) * 3 + 50).astype(np.float32)
    odd = [None, [], [1.0, None, 2.0, 3.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0]]
    frame = vectors_frame(spark, base.tolist() + base[:150].tolist() + odd)
    models = whitening.fit(frame)
    rows = frame.withColumn("found", whitening.whiten(F.col("embedding"), models)).orderBy("vec_id").collect()
    assert [r.found for r in rows[450:]] == [None] * 5

    steps = np.floor(base.astype(float) * 64).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert [r.found.deviation for r in rows[:300]] == ((n * steps - sums) ** 2).sum(1).tolist()
    assert [c.explained for c in rows[0].found.components] == pytest.approx((values / values.sum()).tolist())
    white = {tuple(s): [c.whitened for c in r.found.components] for s, r in zip(steps.tolist(), rows)}
    assert np.abs(np.cov(np.array(list(white.values())).T, bias=True) - np.eye(4)).max() < 1e-9
    assert rows[0].found.n == n and rows[0].found.identity_error < 1e-9


def test_lengths_are_whitened_apart_and_flat_directions_have_no_value(spark):
    frame = vectors_frame(spark, [[1.0, 5.0], [2.0, 5.0], [9.0], [9.0], [1e30, 5.0]])
    rows = frame.withColumn("found", whitening.whiten(F.col("embedding"), whitening.fit(frame))).orderBy("vec_id").collect()
    assert [r.found.n for r in rows] == [3, 3, 1, 1, 3]
    assert rows[0].found.components[1].whitened is None and rows[2].found.components[0].whitened is None
    assert rows[2].found.identity_error is None and rows[2].found.deviation == 0
    assert rows[4].found.deviation is None


def test_empty_table(spark, scratch):
    vectors_frame(spark, [None]).limit(0).write.parquet(f"{scratch}/embeddings.parquet")
    assert whitening.whiten_embeddings(spark, scratch).collect() == []
