"""Benchmark items inside documents, by MinHash containment search.

An item of n shingles that is contained to a share t misses at most
(1 - t) * n of them.  So of its smallest (1 - t) * n + 1 hashes at least one
stands in the document, however long that is.  Items are partitioned by size,
and each partition has its own number of hashes.  Documents that hold one are
checked against the exact shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.columns import documents, lookup, stored
from streamlens.llm.shingles import SHINGLE_WORDS, shingle_hashes, shingle_texts
from streamlens.llm.shingles import words as word_list

CONTAINED = 0.8


def item_sketches(items: DataFrame, contained: float, words: int) -> DataFrame:
    """The hashes (h) by which the items are found, once each.

    Partition k has the items of 2**k to 2**(k + 1) - 1 distinct shingles; its
    largest size sets how many of the smallest hashes an item keeps.
    """
    hashes = items.select(F.sort_array(F.array_distinct(shingle_hashes(F.col("text"), words))).alias("hashes"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    kept = F.floor(largest * (1 - contained) + 1e-9).cast("int") + 1
    return hashes.select(F.explode(F.slice("hashes", F.lit(1), kept)).alias("h")).distinct()


def contained_items(
    docs: DataFrame, items: DataFrame, contained: float = CONTAINED, words: int = SHINGLE_WORDS, least_words: int = 2
) -> DataFrame:
    """Pairs of a document (doc_id, text) and an item (item_id, text) that it contains.

    ``containment`` is the share of the item's distinct word shingles that
    stand in the document, at least ``contained``.  Rows with the same id
    count as one text.  Rows with a null id, null texts and items without a
    word are left out.  An item of fewer words than a shingle is looked up by
    shingles of its own length; one of fewer than ``least_words``, which says
    nothing inside a text, is found only where it is the whole text.
    """
    length = F.size(word_list(F.col("text")))
    items = items.select("item_id", "text").filter("item_id IS NOT NULL")
    is_short = length.between(least_words, words - 1)
    sizes = [r[0] for r in items.filter(is_short).select(length).distinct().collect()]
    found = _contained(docs, items.filter(~is_short), contained, words)
    for size in sizes:
        found = found.unionByName(_contained(docs, items.filter(length == size), contained, size))
    return found


def _contained(docs: DataFrame, items: DataFrame, contained: float, words: int) -> DataFrame:
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    items = items.filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    sketches = lookup(stored(item_sketches(items, contained, words), "item-sketches"))
    seen = docs.select("doc_id", F.explode(shingle_hashes(F.col("text"), words)).alias("h")).join(sketches, "h")
    found = lookup(stored(seen.select("doc_id").distinct(), "suspects"))

    wanted = stored(items.select("item_id", F.explode(shingle_texts(F.col("text"), words)).alias("shingle")).distinct(), "item-shingles")
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    suspects = docs.join(found, "doc_id", "left_semi").select("doc_id", F.explode(F.array_distinct(shingle_texts(F.col("text"), words))).alias("shingle"))
    shared = suspects.join(lookup(wanted), "shingle").groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("n_shared"))
    share = F.col("n_shared") / F.col("n_shingles")
    return shared.join(sizes, "item_id").select("doc_id", "item_id", "n_shared", "n_shingles", share.alias("containment")).filter(F.col("containment") >= contained)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table that stand in texts of ``documents``."""
    return contained_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
