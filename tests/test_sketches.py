import random
from collections import Counter

from streamlens.operators import sketches


def zipf_words(n, vocab, seed=7):
    rng = random.Random(seed)
    weights = [1.0 / (r + 1) for r in range(vocab)]
    return rng.choices([f"w{r}" for r in range(vocab)], weights=weights, k=n)


def test_distinct_estimates(spark):
    words = zipf_words(20000, 3000)
    df = spark.createDataFrame([(w,) for w in words], "word string")
    exact = len(set(words))
    est = df.agg(sketches.approx_distinct("word").alias("d")).first().d
    assert abs(est - exact) <= 0.05 * exact
    small = spark.createDataFrame([(i % 7, f"s{i % 90}") for i in range(500)], "g int, id string")
    per = {r.g: r.n for r in sketches.distinct_per_group(small, ["g"], "id", "n").collect()}
    truth = Counter()
    for g in range(7):
        truth[g] = len({i % 90 for i in range(500) if i % 7 == g})
    assert per == dict(truth)


def test_count_min_never_undercounts(spark):
    words = zipf_words(30000, 2000)
    df = spark.createDataFrame([(w,) for w in words], "word string")
    sketch = sketches.count_min_sketch(df)
    est = {r.word: r.n_est for r in sketches.count_min_estimates(df.distinct(), sketch).collect()}
    exact = Counter(words)
    assert set(est) == set(exact)
    assert all(est[w] >= n for w, n in exact.items())
    close = sum(est[w] <= n + 0.001 * len(words) for w, n in exact.items())
    assert close >= 0.99 * len(exact)


def test_heavy_hitters_bounds(spark):
    words = zipf_words(40000, 500)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    got = {r.word: r.n_est for r in sketches.heavy_hitters(df, share=0.01, eps=0.001).collect()}
    exact = Counter(words)
    total = len(words)
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.009 * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.001 * total <= est <= exact[w]
