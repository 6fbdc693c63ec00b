"""Text quality by gradient-boosted trees over document statistics.

Spark's histogram trees learn on a bounded sample of labelled documents.  The
fitted trees are flattened into arrays, and every text is scored by walking
all trees at once in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.columns import crc_bucket, documents, stored, with_fields
from streamlens.llm.features import text_statistics
from streamlens.llm.pieces import CHUNK_CHARS, chunks

# Labelled documents that the trees learn from, about; a random share of more.
SAMPLE_ROWS = 20_000

# A document is good from this probability on.
THRESHOLD = 0.3

TREES, DEPTH, BINS, STEP = 20, 4, 32, 0.3


@dataclass
class Trees:
    """Flattened trees: node ``i`` goes to ``left[i]`` or ``right[i]``; a leaf goes to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    depth: int
    prior: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not len(self.roots):
            return np.full(len(x), self.prior)
        node = np.repeat(self.roots[None, :], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * (self.value[node] @ self.weights)))


def _flatten(model) -> Trees:
    """Arrays of a fitted Spark tree ensemble."""
    nodes: list[list[float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2:4] = add(node.leftChild()), add(node.rightChild())
        return at

    roots = [add(t._java_obj.rootNode()) for t in model.trees]
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    depth = max(t.depth for t in model.trees)
    whole = (feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots))
    return Trees(*whole, np.array(model.treeWeights), depth, 0.5)


def statistics(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([text_statistics([]), *_batches(texts)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))

    return run.asNondeterministic()(text)


def _batches(texts: pa.Array):
    """Statistics of consecutive chunks of rows."""
    sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    for a, b in chunks(sizes, CHUNK_CHARS):
        yield text_statistics(texts.slice(a, b - a).to_pylist())


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit trees on documents (doc_id, text) that have a label (doc_id, label).

    Rows without an id or a label are left out; a document with several
    labels counts as 1 if at least half of them are 1.  With one class only,
    or no labelled document, every text scores the share of label 1 (0.5
    without labels).
    """
    one = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("double").alias("label"))
    n = one.count()
    share = F.lit(min(1.0, sample_rows / max(1, n)))
    chosen = one.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded by ``sample_rows``, two numbers a row.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", statistics(F.col("text")).alias("statistics"))
    data = stored(rows.repartition(4), "quality-sample").select("label", array_to_vector("statistics").alias("features"))
    seen = data.agg(F.avg("label"), F.count_distinct("label")).first()
    if seen[1] != 2:
        empty = np.zeros(0)
        return Trees(empty, empty, empty, empty, empty, empty, empty, 0, 0.5 if seen[0] is None else float(seen[0]))
    return _flatten(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=STEP, seed=7).fit(data))


def score_quality(docs: DataFrame, model: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (probability of good quality, 0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored by their statistics, which are zeros.
    """

    @F.arrow_udf("score double, predicted int")
    def run(texts: pa.Array) -> pa.Array:
        score = np.concatenate([np.zeros(0), *(model.probability(x) for x in _batches(texts))])
        return pa.StructArray.from_arrays([pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["score", "predicted"])

    return with_fields(docs, run.asNondeterministic()(F.col("text")), ["score", "predicted"])


def quality_model(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees learned from the quality labels outside the held-out fifth of documents."""
    return learn_quality(docs, labels.filter(crc_bucket("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text of ``documents``; a fifth of the labels is held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (crc_bucket("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
