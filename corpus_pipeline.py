"""From raw documents to token ids: quality, language, near-duplicates, benchmark leaks, encoding.

Each stage takes all documents that the one before has kept and returns those
that it keeps, with all their columns; the last one returns their token ids.
Rows keep their columns whatever those are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm import bpe, decontaminate, language_id, quality, simhash
from streamlens.llm.columns import documents, lookup, stored

# A text counts as written in a language if at least this share of its n-grams is typical of it.
LANGUAGE_SHARE = 0.4


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.score_quality(rows, model).filter("predicted = 1").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a known language; texts without a letter and mere mixtures go."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.identify(rows, language_id.language_filters(docs))
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("typical") >= LANGUAGE_SHARE)).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document, by doc_id, of each group of near-duplicates.  Rows with one doc_id count as one document."""
    groups = simhash.near_duplicates(docs)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    kept = docs.select("doc_id", "text", F.struct("*").alias("row")).join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    again = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("text")
    return kept.withColumn("again", F.row_number().over(again)).filter("again = 1").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table.

    Items of a few words count only where they are the whole text: inside a
    text they may stand by chance.  Documents without a doc_id are kept.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontaminate.contained_items(docs, items, least_words=decontaminate.SHINGLE_WORDS)
    return docs.join(lookup(stored(leaks.select("doc_id").distinct(), "leaks")), "doc_id", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    both = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(F.col("text"), bpe.vocabulary_path()).alias("both"))
    exact = F.col("both.text") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", "lang", "source", "both.ids", F.size("both.ids").cast("bigint").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
