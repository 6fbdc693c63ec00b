"""Byte-level BPE, Elias-Fano coding and the token store against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.llm import bpe, token_store
from streamlens.llm.elias_fano import EliasFano

tokenizers = pytest.importorskip("tokenizers")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD = [None, "", " ", "a", "aaaaaaa aaaa", "It's  two   gaps\n\n and\ttabs ", "<|endoftext|>x <|endoftext|>", "\x00 nul\x00", "½ ²³ é 中文 🙂👨‍👩‍👧", "x" * 5000, " lead", "trail "]


def random_texts(n=200):
    rng = random.Random(5)
    return ["".join(rng.choice("aàbth 'sl1²\n\t!?🙂<|endoftext|>中") for _ in range(rng.randrange(120))) for _ in range(n)]


def test_encoding_equals_the_library_and_decodes_back():
    path = bpe.vocabulary_path()
    model, library = bpe.BytePairCodec(path), tokenizers.Tokenizer.from_file(path)
    texts = ODD + random_texts()
    ids, counts = model.encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert model.decode(ids, counts) == [t or "" for t in texts]


def test_columns_of_ids_and_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    path = bpe.vocabulary_path()
    rows = docs.select("doc_id", "text", bpe.encode(F.col("text"), path).alias("ids"))
    back = rows.withColumn("back", bpe.decode(F.col("ids"), path)).collect()
    assert all(r.back == (r.text or "") for r in back)
    both = {r.doc_id: r.both for r in docs.select("doc_id", bpe.round_trip(F.col("text"), path).alias("both")).collect()}
    assert all(both[r.doc_id] == (r.ids, r.back) for r in back)
    assert bpe.round_trip_digests(docs.limit(0), path).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-(1 << 40), 1 << 40), max_size=200))
def test_elias_fano_selects_every_value(values):
    values = np.array(sorted(values), np.int64)
    code = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert code.select(np.arange(len(values))).tolist() == values.tolist()


def test_elias_fano_is_small():
    values = np.cumsum(np.random.default_rng(1).integers(0, 1000, 100_000))
    assert len(EliasFano.encode(values).to_bytes()) * 8 < 12 * len(values)


def test_store_returns_all_ids_in_order(spark, scratch):
    rows = [(7 * i % 101, t) for i, t in enumerate(ODD + random_texts(60))] + [(None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path = bpe.vocabulary_path(token_store.VOCABULARY)
    got = token_store.read_tokens(token_store.write_tokens(docs, scratch, path), scratch).orderBy("start").collect()
    library, start = tokenizers.Tokenizer.from_file(path), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    for row, (doc_id, text) in zip(got, ordered, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_store(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_store.write_tokens(docs, scratch, bpe.vocabulary_path(token_store.VOCABULARY))
    assert token_store.read_tokens(manifest, scratch).collect() == []
