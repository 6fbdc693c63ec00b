"""Framed texts and fill-in-the-middle examples against plain string slicing."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.llm import frames
from streamlens.llm.frames import Frames, arrange, restore

TEXTS = [None, "", "a", "two words", "né 中文 🙂", "has <S> inside", "<<P", "x" * 5000, "ends with <"]


def example(text, form, a, b):
    """An example by slicing the whole text."""
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if form == "plain":
        return text
    return f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"


@pytest.fixture()
def small_frames(monkeypatch):
    monkeypatch.setattr(frames, "FRAME_CHARS", 7)


@settings(max_examples=200, deadline=None)
@given(st.text("ab<>🙂é\n", max_size=60), st.integers(0, 60), st.integers(0, 60), st.sampled_from(["psm", "spm", "plain"]))
def test_any_cut_of_many_frames_gives_the_example_and_the_text_back(text, a, b, form):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "FRAME_CHARS", 7)
        stored = Frames()
        stored.write(text)
        stored.close()
        a, b = sorted((min(a, len(text)), min(b, len(text))))
        made = arrange(stored, form, a, b)
        assert "".join(made.texts()) == example(text, form, a, b)
        assert "".join(restore(made, form).texts()) == text


def test_whole_frames_move_without_being_written_anew(small_frames):
    stored = Frames()
    stored.write("0123456" * 20)
    stored.close()
    made = arrange(stored, "psm", 10, 80)
    assert len(set(map(id, stored.frames)) & set(map(id, made.frames))) >= 16


def test_examples_of_a_table(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "kept"), (3, "two words", "kept"), (3, "two words", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    made = frames.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "example"]
    texts = made.withColumn("made", frames.frame_text(F.col("example"))).withColumn("digest", frames.frame_digest(F.col("example"))).collect()
    assert len(texts) == len(rows)
    for r in texts:
        text = r.text or ""
        a = r.prefix_chars or 0
        assert r.n == len(text)
        assert r.made == example(text, r.form, a, a + (r.middle_chars or 0))
        assert r.digest == hashlib.sha256(r.made.encode()).hexdigest()
        assert r.form == "plain" or not any(m in text for m in ("<P>", "<S>", "<M>"))
        assert (r.prefix_chars is None) == (r.form == "plain")
    assert {r.form for r in texts} == {"plain", "psm", "spm"}
    assert frames.fill_in_middle(docs.limit(0)).collect() == []


def test_shares_of_the_forms(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    shares = {r.form: r["count"] / 4000 for r in frames.fill_in_middle(docs).groupBy("form").count().collect()}
    assert abs(shares["plain"] - 0.1) < 0.03 and abs(shares["spm"] - 0.18) < 0.03


def test_digests_of_documents(spark, scratch):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab <é") for _ in range(rng.randrange(300)))) for i in range(50)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in frames.example_digests(spark, scratch).collect()}
    assert all(found[i].restored_sha256 == hashlib.sha256(t.encode()).hexdigest() for i, t in rows)
