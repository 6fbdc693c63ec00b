"""Token counts of the transducers against the tokenizers library."""

import os
import random

import numpy as np
import pytest

from streamlens.llm import token_counts
from streamlens.llm.bpe import vocabulary_path

tokenizers = pytest.importorskip("tokenizers")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD = [None, "", " ", "  ", "a ", " a", "'", "'r", "'re", "it's 'tis they'll  go", "a\n\n b\t", "=" * 5000, "a" * 3000, " " * 700, "½ ²³ é 中文 🙂👨‍👩‍👧", "\x00", "<|endoftext|>x <|endoftext|>"]


def random_texts():
    rng = random.Random(8)
    texts = ["".join(rng.choice("aàbth 'slvremd1²\n\t!?🙂<|endoftext|>中  ") for _ in range(rng.randrange(150))) for _ in range(800)]
    return texts + ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)) for n in (63, 64, 65, 2000)]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(vocabulary_path())


def test_counts_equal_the_library(library, counter):
    texts = ODD + random_texts()
    assert counter.count(texts).tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_long_texts_are_cut_without_changing_tokens(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 50)
    monkeypatch.setattr(token_counts, "STATES", 100)
    texts = [" ".join(["some words", "of one  text", "it's", "x" * 70]) * 30, "no cut" * 40]
    assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_scan_gives_the_state_before_every_chunk():
    to, _ = token_counts._splitter()
    symbols = np.random.default_rng(4).integers(0, 16, (37, 5)).astype(np.uint8)
    state, expected = token_counts.DONE, []
    for row in symbols:
        expected.append(state)
        for symbol in row:
            state = to[symbol, state]
    assert token_counts.start_states(symbols, to).tolist() == expected


def test_measures_of_a_table(spark, library):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)] + [(1, "again", "old")] * 2, "doc_id long, text string, n_tokens string")
    rows = token_counts.measure(docs, vocabulary_path()).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        text = r.text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)
    assert token_counts.measure(docs.limit(0), vocabulary_path()).collect() == []
