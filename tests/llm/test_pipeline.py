"""Every stage of the corpus pipeline on small made-up tables, and the whole of it."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from streamlens.llm import bpe
from tests.llm.test_models import junk, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, Score double"


def frame(spark, texts, first=0):
    rows = [(i, t, "en", "web", len(t or ""), "own", None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(4)
    texts = [prose(rng, rng.randrange(40, 120)) if i % 4 else junk(rng, 60) for i in range(160)]
    copied, item = texts[5], "seven tall ships carried the copper bells across a frozen northern bay"
    texts += [copied, copied.upper(), f"{texts[6]} {item}. {texts[7]}", None, ""]
    docs = frame(spark, texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).filter("doc_id < 160").write.parquet(f"{folder}/labels.parquet")
    items = [(1, item), (2, "green"), (3, None), (None, "x")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_quality_stage_drops_junk_and_keeps_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    kept = pipeline.good_quality(spark, docs, tables[0])
    assert kept.columns == docs.columns
    assert {i for i in ids(kept) if i < 160} == {i for i in range(160) if i % 4}


def test_language_stage_drops_texts_in_no_language(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").filter("doc_id % 4 != 0")
    more = frame(spark, ["12 + 34", None, "Жили были дед и баба у самого синего моря"], 900).withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.known_language(spark, docs.unionByName(more), tables[0])
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs.filter("length(text) > 0"))


def test_one_document_of_each_group_of_copies_stays(spark, tables):
    text = tables[1][5]
    docs = frame(spark, [text, text.upper(), tables[1][6], text]).unionByName(frame(spark, [tables[1][6]], 2))
    kept = pipeline.without_near_duplicates(spark, docs, tables[0])
    assert kept.columns == docs.columns and ids(kept) == [0, 2]


def test_documents_with_a_benchmark_item_go(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    # The item "green" stands in many texts and is none of them.
    assert set(ids(docs)) - set(ids(pipeline.without_benchmarks(spark, docs, tables[0]))) == {162}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_whole_pipeline(spark, tables):
    rows = {r.doc_id: r for r in pipeline.run(spark, tables[0]).collect()}
    assert all(r.exact and r.n_tokens == len(r.ids) for r in rows.values())
    assert not rows.keys() & {160, 161, 162} and all(i % 4 for i in rows) and len(rows) > 100
    codec = bpe.codec(bpe.vocabulary_path())
    assert codec.decode(np.array(rows[5].ids), np.array([len(rows[5].ids)])) == [tables[1][5]]


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:4]])
def test_stages_take_empty_tables(spark, tables, stage):
    assert stage(spark, frame(spark, []), tables[0]).collect() == []
