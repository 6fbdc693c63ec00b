"""Chat transcripts read back exactly; URL verdicts by explicit and mined rules."""

import hashlib
import random

from pyspark.sql import functions as F

from streamlens.llm import chat, url_rules
from streamlens.llm.columns import lookup

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branch_becomes_the_conversation(spark):
    # Made-up messages: tree 1 branches, tree 2 is a ring, tree 3 answers a missing message.
    rows = [
        (1, 1, None, "user", "a", 0.0),
        (1, 2, 1, "assistant", "b", 1.0),
        (1, 3, 1, "assistant", "c", 5.0),
        (1, 4, 3, "user", "d", 1.0),
        (1, 5, 2, "user", "e", 1.0),
        (2, 1, 2, "user", "r", 0.0),
        (2, 2, 1, "user", "r", 0.0),
        (3, 7, 99, None, None, None),
    ]
    out = {r.tree_id: r for r in chat.format_trees(spark.createDataFrame(rows, MESSAGES), best=1).collect()}
    assert out[1].formatted == "<s>user\na</s><s>assistant\nc</s><s>user\nd</s>"
    mask = out[1].loss_mask[0]
    assert out[1].formatted[mask.start : mask.start + mask.length] == "c"
    assert out.keys() == {1, 3} and out[3].formatted == "<s>\n</s>" and out[3].loss_mask == []


def test_branches_are_ranked_by_their_mean_score(spark):
    # Made-up trees: random parents, and two roots in one tree.
    rng = random.Random(6)
    rows = [(t, i, None if i < t else rng.randrange(i), "user", f"{i}", rng.choice([None, 0.0, 1.0, 2.0])) for t in (1, 2) for i in range(25)]
    paths = {}
    for tree, leaf, *_ in rows:
        if not any(r[0] == tree and r[2] == leaf for r in rows):
            way, at = [], leaf
            while at is not None:
                message = next(r for r in rows if r[:2] == (tree, at))
                way, at = [message, *way], message[2]
            paths.setdefault(tree, []).append((-sum(m[5] or 0 for m in way) / len(way), leaf, "".join(f"<s>user\n{m[1]}</s>" for m in way)))
    frame = spark.createDataFrame([*rows, (None, 1, None, "user", "x", 1.0)], MESSAGES)
    for best in (1, 3, None):
        found = sorted((r.tree_id, r.leaf_id, r.formatted) for r in chat.format_trees(frame, best).collect())
        assert found == sorted((t, leaf, text) for t, ways in paths.items() for _, leaf, text in sorted(ways)[:best])


def test_long_chain_is_one_conversation(spark):
    rows = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(150)]
    out = chat.format_trees(spark.createDataFrame(rows, MESSAGES)).first()
    assert out.formatted == "".join(f"<s>user\n{i}</s>" for i in range(150))


def test_texts_with_control_strings_read_back(spark):
    # Made-up turns that try to break out of the template.
    rng = random.Random(1)
    pieces = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<\\s>", "<", "\n", "é🙂", "n>", ""]
    turns = [(c, t, rng.choice(["user", "assistant", "a\nb<\\n>"]), "".join(rng.choice(pieces) for _ in range(8))) for c in range(20) for t in range(c % 5 + 1)]
    turns += [(50, 0, None, None), (50, 1, "assistant", None)]
    rows = {r.conv_id: r for r in chat.transcript_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv_id in {t[0] for t in turns}:
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv_id]
        learned = "".join(x for r, x in own if r == "assistant")
        row = rows[conv_id]
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_conversations(spark):
    assert chat.transcript_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_explicit_rules(spark):
    urls = [
        (1, "https://A.Example.ORG/es/x?y#z", "a.example.org", "/es/x", "example.org/es/", "block"),
        (2, "http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "x://org/", "org", "/", "org/", "allow"),
        (4, "http://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
        (5, "http://shop.com/fr/a://b", "shop.com", "/fr/a://b", "com/fr/", "allow"),
        (6, None, "", "", None, "allow"),
        (7, "no host", "", "", None, "allow"),
        (8, "", "", "", None, "allow"),
    ]
    frame = spark.createDataFrame([(*u[:2], "own") for u in urls] * 2, "page_id long, url string, HOST string")
    rows = url_rules.judge_urls(frame).select("page_id", "url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == sorted(urls * 2, key=lambda r: r[0])
    assert url_rules.judge_urls(frame.limit(0)).collect() == []


def test_callers_columns_stay(spark):
    frame = spark.createDataFrame([("http://a.org/x", 1, "m", "f", "r")], "url string, parts int, mined string, found string, row string")
    row = url_rules.judge_urls(frame).first()
    assert tuple(row) == ("http://a.org/x", 1, "m", "f", "r", "a.org", "/x", "org/", "allow")


def test_mined_combinations_judge_other_urls(spark):
    # Shops' ad pages are blocked by a rule for one country; the same combination holds elsewhere.
    rng = random.Random(2)
    urls = [f"http://{rng.choice(['shop', 'news'])}.site{rng.randrange(9)}.{d}/{rng.choice(['ads', 'text'])}/{i}" for i, d in enumerate(["aa", "bb"] * 400)]
    rules = [("allow", "aa", "/"), *(("block", f"shop.site{k}.aa", "/ads/") for k in range(9))]
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = url_rules.judge_urls(frame, rules).filter(F.col("rule").isNull()).collect()
    assert len(rows) == 400
    assert all((r.verdict == "block") == ("shop" in r.url and "/ads/" in r.url) for r in rows)


def test_a_long_path_shared_by_many_urls_counts_as_one_part(spark):
    folders = [f"f{k}" for k in range(30)]
    urls = [f"http://a.aa/{'/'.join(folders)}/{i}" for i in range(60)] + [f"http://b.aa/{i}" for i in range(60)]
    # One folder of the path is enough to know the other URLs by.
    urls += ["http://c.bb/f7/x", "http://c.bb/g/x"]
    rules = [("block", "a.aa", "/"), ("allow", "b.aa", "/")]
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).filter("rule IS NULL").collect()
    assert {r.url: r.verdict for r in rows} == {"http://c.bb/f7/x": "block", "http://c.bb/g/x": "allow"}


def test_large_tables_are_not_broadcast(spark, capsys):
    long_text = spark.createDataFrame([(1, "x" * 2000)], "k long, t string")
    few = spark.createDataFrame([(k, "") for k in range(20)], "k long, t string")
    for table, limits, sent in ((long_text, {"size": 1000}, False), (long_text, {}, True), (few, {"rows": 10}, False), (few.limit(0), {}, True)):
        spark.range(5).join(lookup(table, **limits), F.col("id") == F.col("k")).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == sent
