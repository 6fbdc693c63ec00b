from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.operators.words import document_lines, running_count_of_texts, running_word_count, tokenize, top_words, word_count
from streamlens.plans import words
from tests.conftest import WORD_SAMPLE


def reference_tokens(line):
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def word_lines(spark, values):
    return spark.createDataFrame([(i * 10, v) for i, v in enumerate(values)], "line_id bigint, value string")


def test_tokenize_edges(spark):
    frame = word_lines(spark, [" a  b  ", "", " ", "tab\there", "Word, word"])
    got = {}
    for r in tokenize(frame).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert [w for _, w in sorted(got[0])] == ["", "a", "", "b"]
    assert got[10] == [(0, "")]
    assert 20 not in got
    assert [w for _, w in sorted(got[30])] == ["tab\there"]
    assert [w for _, w in sorted(got[40])] == ["Word,", "word"]


def test_sample_counts(spark):
    tokens = tokenize(word_lines(spark, WORD_SAMPLE))
    totals = {r.word: r.n for r in word_count(tokens).collect()}
    assert len(totals) == 9 and totals["you"] == 3 and totals["hello"] == 2
    running = running_word_count(tokens, block_width=20).collect()
    assert len(running) == 12
    assert sorted(r.n for r in running if r.word == "you") == [1, 2, 3]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "c", "", "é", "é"]), max_size=6), min_size=1, max_size=25),
    st.integers(min_value=1, max_value=40),
)
def test_running_count_matches_brute_force(spark, lines, width):
    values = [" ".join(ws) for ws in lines]
    tokens = tokenize(word_lines(spark, values))
    got = {(r.line_id, r.pos): (r.word, r.n) for r in running_word_count(tokens, block_width=width).collect()}
    seen = Counter()
    expected = {}
    for i, v in enumerate(values):
        for pos, w in enumerate(reference_tokens(v)):
            seen[w] += 1
            expected[(i * 10, pos)] = (w, seen[w])
    assert got == expected


def test_top_words_ties_and_empty(spark):
    tokens = tokenize(word_lines(spark, ["b a", "a b", "c", "", "z z z"]))
    top = [(r.rank, r.word, r.n) for r in top_words(word_count(tokens), 3).orderBy("rank").collect()]
    assert top == [(1, "z", 3), (2, "a", 2), (3, "b", 2)]


def test_document_lines(spark):
    docs = spark.createDataFrame(
        [(1, "a b\r\nc\n"), (2, "x\ry"), (3, None), (4, "\n"), (5, "last\r")], "doc_id bigint, text string"
    )
    got = sorted((r.doc_id, r.line_no, r.value) for r in document_lines(docs).collect())
    assert got == [(1, 0, "a b"), (1, 1, "c"), (2, 0, "x\ry"), (4, 0, ""), (5, 0, "last\r")]


def test_running_count_of_texts_in_blocks(spark):
    values = ["a b a", "", None, "b  a", "a", " ", "c b a", "a a a a"] * 3
    texts = word_lines(spark, values)
    seen, expected = Counter(), []
    for i, v in enumerate(values):
        for pos, w in enumerate(reference_tokens(v) if v is not None else []):
            seen[w] += 1
            expected.append((i * 10, pos, w, seen[w]))
    for size in (1, 20, 1000):
        found = running_count_of_texts(
            texts, lambda rows, keep: tokenize(rows, keep=("line_id", *keep)), ("line_id", "pos"), "value", text_per_block=size
        )
        assert sorted(map(tuple, found.collect())) == expected


def test_running_count_shuffles_texts_and_not_their_tokens(spark, scratch):
    docs = [(i, "one two\nthree " * 40) for i in range(50)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    counted = words.documents_running_word_count(spark, scratch)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffled and not any("word" in line and "_scan_block" in line for line in shuffled)
    assert counted.agg({"n": "max"}).first()[0] == 2000
