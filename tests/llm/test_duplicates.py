"""Near-duplicates, fingerprints and benchmark search against brute force."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from streamlens.llm import decontaminate, minhash, simhash
from streamlens.llm.components import connected_components

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "e", "io", "un", "art")]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng, words, n):
    words = words.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def brute_components(prints, max_bits):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def plain_simhash(value):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = [text(rng, n) for n in (1, 2, 3, 40, 300, 900)]
    texts = [None, "", " \n", "É É É", "A\x85b c d"] + base + [edited(rng, b, k) for b in base[3:] for k in (0, 1, 1, 2, 5)]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    prints = [plain_simhash(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == [3 * c for c in brute_components(prints, 3)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_trie_join_finds_all_links_in_dense_groups(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(400)} | {rng.getrandbits(64) for _ in range(50)}
    prints = sorted(prints)
    expected = brute_components(prints, 3)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    for limit in (10_000, 150):
        # A small limit deals groups again by further bits.
        roots = {r.node: r.root for r in connected_components(simhash.near_pairs(rows, 3, limit)).collect()}
        classes = {}
        for p, c in zip(prints, expected):
            signed = p - (1 << 64) if p >> 63 else p
            classes.setdefault(c, set()).add(roots.get(signed, signed))
        assert all(len(x) == 1 for x in classes.values())
        assert len({min(x) for x in classes.values()}) == len(classes)


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = [*zip(order, order[1:]), (500, 501), (501, 500), (7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.root) for r in rows} == {(i, 0) for i in range(200)} | {(500, 500), (501, 500)}


def shingles(value):
    words = [w for w in re.split(r"[\W_]+", (value or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def test_fingerprints_estimate_common_shingles(spark):
    rng = random.Random(3)
    pairs = []
    for n in (6, 30, 200, 2000):
        for k in (0, 1, n // 20, n // 8):
            a = text(rng, n)
            pairs.append((a, edited(rng, a, k)))
    pairs += [(None, ""), ("one", "One!"), ("one", "two"), (text(rng, 300), text(rng, 300))]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", minhash.fingerprint(F.col("a")).alias("x"), minhash.fingerprint(F.col("b")).alias("y")
    )
    errors = []
    for r in rows.select("*", minhash.likeness(F.col("x"), F.col("y")).alias("near")).collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
        assert (r.x == r.y) or a != b
    assert np.abs(errors).max() < 0.2 and abs(np.mean(errors)) < 0.05


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(8)
    items = [(i, text(rng, n)) for i, n in enumerate((5, 9, 14, 40, 90, 200))] + [(6, None), (7, "!"), (8, "two words"), (None, "x")]
    docs, name = [(0, None, 1), (1, "", 1), (2, "Two, words", 1), (None, items[0][1], 1)], 10
    for _, item in items[:6]:
        for changes in (0, 1, 2, 4, 8):
            docs.append((name, f"{text(rng, 700)}. {edited(rng, item, changes).upper()}!\n{text(rng, 50)}", 1))
            name += 1
    frame = spark.createDataFrame(docs + docs[4:6], "doc_id long, text string, h int")
    rows = decontaminate.contained_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    wanted = {}
    for doc_id, value, _ in docs:
        for item_id, item in items[:6] + items[8:9]:
            share = len(shingles(value) & shingles(item)) / len(shingles(item))
            if doc_id is not None and value and share >= 0.8:
                wanted[doc_id, item_id] = share
    assert len(rows) == len(wanted) and {(r.doc_id, r.item_id): r.containment for r in rows} == wanted
    assert decontaminate.contained_items(frame.limit(0), frame.select(F.col("doc_id").alias("item_id"), "text")).collect() == []


def test_short_items_are_found_inside_longer_texts(spark):
    texts = ["so the green stone fell down", "green stone", "the green", "stone green the", "green"]
    items = [(1, "Green stone!"), (2, "the green stone fell"), (3, "green"), (4, "?")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, frame).collect())
    # A single word says nothing inside a text.
    assert found == [(0, 1), (0, 2), (1, 1), (4, 3)]
