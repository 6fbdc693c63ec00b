"""Quality, language and language-model scores: held-out accuracy and exact sums."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import language_id, ngram_lm, quality

PROSE = ["the", "water", "runs", "under", "stone", "and", "light", "falls", "on", "green", "leaves", "by", "old", "walls"]
SYLLABLES = {"aa": ["ba", "do", "mi", "ran"], "bb": ["küh", "sch", "ter", "ön"], "cc": ["жи", "ло", "мен", "ра"]}


def prose(rng, n):
    words = [rng.choice(PROSE) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


def junk(rng, n):
    return " ".join(rng.choice(["$$$", "###", "BUY!!", "|", "%%%", "NOW!!"]) + rng.choice(PROSE).upper() for _ in range(n))


def test_quality_of_texts_not_seen_in_training(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randrange(20, 200)) if i % 3 else junk(rng, rng.randrange(20, 200)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    model = quality.learn_quality(docs, docs.filter("doc_id < 200").select("doc_id", F.col("score").alias("label")))
    scored = quality.score_quality(docs.filter("doc_id >= 200"), model).collect()
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in scored) >= 0.97 * len(scored)
    odd = quality.score_quality(spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, expected in (([], 0.5), ([(1, 1), (1, 1), (2, None), (None, 0)], 1.0)):
        model = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert [r.score for r in quality.score_quality(docs, model).collect()] == [expected] * 2


def test_languages_by_their_ngrams(spark):
    rng = random.Random(2)

    def write(lang, n):
        return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(n))

    rows = [(i, write(lang, rng.randrange(5, 60)), lang) for i, lang in enumerate(["aa", "bb", "cc", "aa"] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.filter("doc_id < 120"))
    found = language_id.identify(docs.filter("doc_id >= 120"), model).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.5 for r in found)
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !", 0), (4, "qqqqqqq", 0)], "doc_id long, text string, Score int")
    assert [(r.lang_pred, r.score) for r in language_id.identify(odd, model).orderBy("doc_id").collect()] == [("und", 0.0)] * 3 + [("aa", 0.0)]
    empty = language_id.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(odd, empty).collect()} == {"und"}


def test_more_languages_than_bits_of_a_number(spark):
    rows = [(i, " ".join(chr(0x4E00 + 40 * (i % 70) + k) * 3 for k in range(30)), f"l{i % 70:02d}") for i in range(140)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == r.lang for r in language_id.identify(docs, language_id.learn_languages(docs)).collect())


def model_texts():
    rng = random.Random(3)
    return [" ".join(rng.choice(PROSE[: 3 + 11 * (i % 2)]) for _ in range(rng.randrange(30))) for i in range(60)] + ["", None, "The THE é É"]


def trained_frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, trained boolean")


def expected_score(counts, tokens):
    """The score by the definition of the backoff model, from counts of all n-grams as tuples."""
    every = sum(n for g, n in counts.items() if len(g) == 1) + 0.1 * (sum(len(g) == 1 for g in counts) + 1)

    def p(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / every
        k = ngram_lm.BACKOFF_TOKENS[len(gram) - 2]
        return (counts[gram] + k * p(gram[1:])) / (counts[gram[:-1]] + k)

    return sum(math.log10(p(tuple(tokens[max(0, i - 2) : i + 1]))) for i in range(len(tokens)))


@pytest.mark.parametrize("small", [False, True])
def test_scores_equal_the_definition(spark, monkeypatch, small):
    if small:
        # Many groups of texts and many shards of n-grams.
        monkeypatch.setattr(ngram_lm, "CHUNK_CHARS", 100)
        monkeypatch.setattr(ngram_lm, "GROUP_TOKENS", 40)
        monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", 90)
    texts = model_texts()
    rows = [(i, t, i % 4 != 1) for i, t in enumerate([*texts, "unseen the words", "the"])]
    rows += [(5, texts[5], False), (None, "the end", None), (None, None, True), (6, texts[6], True)]
    trained = [ngram_lm.tokenize(t) for _, t, learn in rows if learn]
    counts = Counter(tuple(t[i : i + n]) for t in trained for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, distinct = sum(map(len, trained)), sum(len(g) == 1 for g in counts)
    scored = ngram_lm.score_texts(trained_frame(spark, rows)).collect()
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in scored)
    expected = []
    for doc_id, text, _ in rows:
        tokens = ngram_lm.tokenize(text)
        base = sum(math.log10((counts[(w,)] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        known = sum((w,) in counts for w in tokens)
        expected.append((doc_id is None, doc_id or 0, len(tokens), known, total, round(base, 6), round(expected_score(counts, tokens), 6)))
    assert found == sorted(expected)


def test_probabilities_add_up_in_every_state():
    texts = [ngram_lm.tokenize(t) for t in model_texts()]
    words = sorted({w for t in texts for w in t})
    tokens, lengths = np.array([words.index(w) for t in texts for w in t]), np.array(list(map(len, texts)))
    found = ngram_lm.levels(np.arange(len(words)) * 7919, tokens, lengths, 3)
    counts = [np.bincount(level.at[level.at >= 0]) for level in found]
    every = len(tokens) + 0.1 * (len(words) + 1)
    a = ngram_lm.build_automaton(found, counts, (counts[0] + 0.1) / every, ngram_lm.BACKOFF_TOKENS)
    size, end = len(words), words.index(ngram_lm.END)
    assert a.fail.max() > 0 and len(a.arcs) > 50
    for start in {0, *a.word_next.tolist(), *a.arc_next.tolist()} - {int(a.word_next[end])}:
        mass = 0.0
        for word in (*range(size), -1):
            state, log, back = start, None, 0.0
            while log is None and state:
                at = np.searchsorted(a.arcs, state * size + word)
                if word >= 0 and a.arcs[at] == state * size + word:
                    log = a.arc_log[at]
                else:
                    back, state = back + a.backoff[state], a.fail[state]
            log = log if log is not None else a.word_log[word] if word >= 0 else math.log10(0.1 / every)
            mass += 10 ** (back + log)
        if not any(p[1] == end and start == 1 + size + k for k, p in enumerate(zip(found[1].context, found[1].word))):
            assert math.isclose(mass, 1, rel_tol=1e-6)


def test_packed_numbers_come_back():
    values = np.array([0, 1, -1, 1 << 62, -(1 << 62), 300])
    assert ngram_lm.unpack(ngram_lm.pack(values)).tolist() == values.tolist() and not len(ngram_lm.unpack(ngram_lm.pack(values[:0])))


def test_model_of_nothing(spark):
    assert ngram_lm.score_texts(trained_frame(spark, [])).collect() == []
    row = ngram_lm.score_texts(trained_frame(spark, [(1, "a b", False)])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isclose(row.score, 0, abs_tol=1e-9)
