"""Language-model scores from weighted backoff automata.

A model of words, pairs and triples is learned from the texts marked for it,
with every n-gram in them, and rates all texts.  Tokens are packed once into
groups of bounded size.  Each group asks for the corpus-wide counts of the
n-grams in its own texts: the requests of all groups meet in shards of the key
space, are added up there and go back as plain lists of counts.  Neither a
task nor the driver ever holds the model of the whole corpus.

From its counts a group builds an automaton.  Words and pairs are its states,
arcs carry smoothed log-probabilities, and a failure arc leads from a state to
the shorter context at the cost of a backoff weight.  The texts are read once
from left to right; the state moves along and log-probabilities add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.columns import crc_bucket, documents, stored
from streamlens.llm.pieces import Numbering, chunks

# Added to the count of every word.
ADDED = 0.1

# Weight of the shorter context next to the counts of pairs and of triples: that of so many tokens.
BACKOFF_TOKENS = (3000.0, 30.0)

# The token that ends a text; no word is empty.
END = b""

CHUNK_CHARS = 4_000_000

# Tokens of a group; a longer text is a group of its own.
GROUP_TOKENS = 700_000

# Tokens of the corpus for each shard of the key space.
SHARD_TOKENS = 1_000_000

# Bits that tell the pairs, and the triples, of one shard apart.
CODE_BITS = 48


def tokenize(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes, so that small ones take little room."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


GROUPS = "group long, n_tokens long, trained_tokens long, doc_ids array<bigint>, lengths binary, trained binary, words binary, tokens binary"


def pack_texts(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (doc_id, text, trained) in groups: the keys of their words, and all tokens as positions therein."""

    def row(group: int, index: Numbering, ids: list, lengths: list, names: list, trained: list) -> pa.RecordBatch:
        ids, lengths, trained = np.concatenate(ids), np.concatenate(lengths), np.concatenate(trained)
        # Frequent words get small numbers, which compress well.
        order = np.argsort(-np.bincount(ids, minlength=len(index)), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        keys = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index)).view(np.int64)[order]
        doc_ids = pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.concat_arrays(names))
        numbers = [[group], [len(ids)], [int(lengths[trained].sum())]]
        blobs = [pack(lengths), pack(trained), pack(keys), pack(rank[ids])]
        columns = [*(pa.array(n, pa.int64()) for n in numbers), doc_ids, *(pa.array([b], pa.binary()) for b in blobs)]
        return pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in GROUPS.split(", ")])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for a, b in chunks(sizes, CHUNK_CHARS):
                held = held or (Numbering(), [], [], [], [])
                index, ids, lengths, names, trained = held
                number = index.__getitem__
                for text in batch.column(1).slice(a, b - a).to_pylist():
                    words = tokenize(text)
                    ids.append(np.fromiter(map(number, words), np.int32, len(words)))
                lengths.append(np.fromiter(map(len, ids[-(b - a) :]), np.int64, b - a))
                names.append(batch.column(0).slice(a, b - a))
                trained.append(batch.column(2).slice(a, b - a).to_numpy(zero_copy_only=False).astype(bool))
                if sum(int(n.sum()) for n in lengths) >= GROUP_TOKENS:
                    yield row(group, *held)
                    group, held = group + 1, None
        if held:
            yield row(group, *held)

    return docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce("trained", F.lit(False))).mapInArrow(gather, GROUPS)


def join_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of n-grams from those of their parts without the last and without the first word."""
    x = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


@dataclass
class Level:
    """The distinct n-grams of one length in a group of texts.

    ``context`` and ``rest`` are the n-grams without the last and the first
    word, as rows of the level below; ``at`` is the row of the n-gram that ends
    at each token, -1 where its text has just begun.
    """

    keys: np.ndarray
    at: np.ndarray
    context: np.ndarray | None = None
    rest: np.ndarray | None = None
    word: np.ndarray | None = None


def levels(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, order: int) -> list[Level]:
    """All n-grams of the texts up to ``order`` words."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = [Level(words, tokens)]
    for n in range(1, order):
        below, ends = out[-1], np.flatnonzero(place >= n)
        _, first, row = np.unique(below.at[ends - 1] * len(words) + tokens[ends], return_index=True, return_inverse=True)
        context, rest, word = below.at[ends[first] - 1], below.at[ends[first]], tokens[ends[first]]
        at = np.full(len(tokens), -1)
        at[ends] = row
        out.append(Level(join_keys(below.keys[context], below.keys[rest]), at, context, rest, word))
    return out


def dealt(keys: np.ndarray, n: int, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ascending order of keys, their codes in that order, and where each shard (an equal range of keys) ends."""
    order = np.argsort(keys.view(np.uint64))
    ranked = keys.view(np.uint64)[order]
    bounds = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
    spared = np.uint64(max(0, 64 - CODE_BITS - shards.bit_length()) if n > 1 else 0)
    return order, (ranked >> spared).view(np.int64), np.append(np.searchsorted(ranked, bounds), len(ranked))


def _unpacked(row: dict, order: int) -> tuple[list[Level], np.ndarray, np.ndarray]:
    words, tokens, lengths, trained = (unpack(row[c]) for c in ("words", "tokens", "lengths", "trained"))
    return levels(words, tokens, lengths, order), lengths, trained.astype(bool)


def corpus_counts(groups: DataFrame, shards: int, order: int) -> DataFrame:
    """Counts in all training texts of the n-grams of every group: (group, n, shard, totals, known).

    ``totals`` follow the order of ``dealt``; ``known`` is how many different
    n-grams of a shard the training texts have, given once.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            found, lengths, trained = _unpacked(row, order)
            learned = np.repeat(trained, lengths)
            for n, level in enumerate(found, 1):
                at = level.at[learned & (level.at >= 0)]
                rows, codes, ends = dealt(level.keys, n, shards)
                counts = np.bincount(at, minlength=len(level.keys))[rows]
                asked = []
                for shard, (a, b) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
                    if b > a:
                        asked.append({"n": n, "shard": shard, "group": row["group"], "codes": pack(np.diff(codes[a:b], prepend=0)), "counts": pack(counts[a:b])})
                if asked:
                    yield pa.RecordBatch.from_pylist(asked, pa.schema([("n", pa.int32()), ("shard", pa.int32()), ("group", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary())]))

    def add(table: pa.Table) -> pa.Table:
        codes, counts = ([unpack(x.as_py()) for x in table[c]] for c in ("codes", "counts"))
        distinct, row = np.unique(np.concatenate([np.cumsum(c) for c in codes]), return_inverse=True)
        totals = np.bincount(row, np.concatenate(counts), len(distinct)).astype(np.int64)
        parts = np.split(totals[row], np.cumsum([len(c) for c in codes])[:-1])
        known = [int((totals > 0).sum()), *[0] * (len(parts) - 1)]
        return table.select(["group", "n", "shard"]).append_column("totals", pa.array(map(pack, parts), pa.binary())).append_column("known", pa.array(known, pa.int64()))

    asked = groups.mapInArrow(ask, "n int, shard int, group long, codes binary, counts binary")
    return asked.groupBy("n", "shard").applyInArrow(add, "group long, n int, shard int, totals binary, known long")


@dataclass
class Automaton:
    """Arrays of the automaton; state 0 is the empty context."""

    word_log: np.ndarray  # log10 probability of each word without context
    word_next: np.ndarray  # state after such a word
    arcs: np.ndarray  # sorted keys: state * words + word
    arc_log: np.ndarray
    arc_next: np.ndarray
    backoff: np.ndarray  # log10 weight of each state's failure arc
    fail: np.ndarray  # where it leads

    def read(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each text.  All texts advance together, one token at a time."""
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        going = np.searchsorted(-lengths[order], -np.arange(1, (lengths.max() if len(lengths) else 0) + 1), side="right")
        starts, state, total = starts[order], np.zeros(len(order), np.int64), np.zeros(len(order))
        size = len(self.word_log)
        for t, n in enumerate(going.tolist()):
            word, now = words[starts[:n] + t], state[:n]
            gain, after = self.word_log[word], self.word_next[word]
            open_ = np.flatnonzero(now)
            while len(open_):
                key = now[open_] * size + word[open_]
                at = np.searchsorted(self.arcs, key)
                hit = self.arcs[at] == key
                gain[open_[hit]], after[open_[hit]] = self.arc_log[at[hit]], self.arc_next[at[hit]]
                open_ = open_[~hit]
                total[open_] += self.backoff[now[open_]]
                now[open_] = self.fail[now[open_]]
                open_ = open_[now[open_] > 0]
            total[:n] += gain
            state[:n] = after
        out = np.zeros(len(order))
        out[order] = total
        return out


def build_automaton(found: list[Level], counts: list[np.ndarray], word_chances: np.ndarray, backoff_tokens: tuple[float, ...]) -> Automaton:
    """The automaton of all n-grams that the training texts have.

    A word's chance after a context is (count + k * its chance after the
    shorter context) / (count of the context + k), with k of ``backoff_tokens``.
    """
    size, first = len(word_chances), 1 + np.cumsum([0, *(len(c) for c in counts[:-1])])
    chances, backoff, fail = word_chances, [np.zeros(1)], [np.zeros(1, np.int64)]
    arcs, logs, nexts = [], [], []
    for n, (level, count, k) in enumerate(zip(found[1:], counts[1:], backoff_tokens), 1):
        many = counts[n - 1]
        backoff.append(np.log10(k / (many + k)))
        fail.append(np.zeros(size, np.int64) if n == 1 else first[n - 2] + found[n - 1].rest)
        chances = (count + k * chances[level.rest]) / (many[level.context] + k)
        seen = count > 0
        arcs.append(((first[n - 1] + level.context) * size + level.word)[seen])
        logs.append(np.log10(chances[seen]))
        # The longest n-grams lead to their last words, shorter ones to themselves.
        nexts.append((first[n] + np.arange(len(count)) if n < len(counts) - 1 else first[n - 1] + level.rest)[seen])
    arcs = np.concatenate([*arcs, [np.iinfo(np.int64).max]])
    order = np.argsort(arcs)
    logs, nexts = np.concatenate([*logs, [0.0]]), np.concatenate([*nexts, [0]]).astype(np.int64)
    word_next = first[0] + np.arange(size) if len(counts) > 1 else np.zeros(size, np.int64)
    return Automaton(np.log10(word_chances), word_next, arcs[order], logs[order], nexts[order], np.concatenate(backoff), np.concatenate(fail))


SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame, backoff_tokens: tuple[float, ...] = BACKOFF_TOKENS) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, trained) that are marked ``trained``, and score all rows.

    One row per text: its tokens (its words and the end), how many of them the
    training texts have, the tokens of those texts, and log10 probabilities:
    ``base_score`` rates each token by its count alone, ``score`` is the
    model's.  ``backoff_tokens`` has one weight for pairs and one for each
    longer n-gram.  Null texts count as empty, a null mark as false; repeated
    rows give repeated results and count each time.
    """
    order = 1 + len(backoff_tokens)
    groups = stored(pack_texts(docs), "token-groups")
    sizes = groups.agg(F.sum("n_tokens"), F.sum("trained_tokens")).first()
    shards, total = 1 + (sizes[0] or 0) // SHARD_TOKENS, sizes[1] or 0
    counts = stored(corpus_counts(groups, shards, order), "ngram-counts")
    distinct = counts.filter("n = 1").agg(F.sum("known")).first()[0] or 0
    every = total + ADDED * (distinct + 1)

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        for row in group.to_pylist():
            parts, lengths, _ = _unpacked(row, order)
            totals: dict[int, list] = {n: [] for n in range(1, order + 1)}
            for answer in answers.select(["n", "shard", "totals"]).sort_by([("n", "ascending"), ("shard", "ascending")]).to_pylist():
                totals[answer["n"]].append(unpack(answer["totals"]))
            counted = []
            for n, level in enumerate(parts, 1):
                count = np.zeros(len(level.keys), np.int64)
                count[dealt(level.keys, n, shards)[0]] = np.concatenate([np.zeros(0, np.int64), *totals[n]])
                counted.append(count)
            chances, tokens = (counted[0] + ADDED) / every, parts[0].at
            scores = build_automaton(parts, counted, chances, backoff_tokens).read(tokens, lengths)
            text = np.repeat(np.arange(len(lengths)), lengths)
            known = np.bincount(text[counted[0][tokens] > 0], minlength=len(lengths))
            base = np.bincount(text, np.log10(chances)[tokens], len(lengths))
            names = pa.array(row["doc_ids"], pa.int64())
            columns = [names, pa.array(lengths), pa.array(known), pa.array(np.full(len(lengths), total)), pa.array(base), pa.array(scores)]
            found.append(pa.Table.from_arrays(columns, [c.split(" ")[0] for c in SCORES.split(", ")]))
        return pa.concat_tables(found)

    return groups.groupBy("group").cogroup(counts.drop("known").groupBy("group")).applyInArrow(score, SCORES)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text of ``documents``; a tenth is held out of training."""
    held = crc_bucket("doc_id", 10) == 0
    scored = score_texts(documents(spark, data_dir).select("doc_id", "text", (~held).alias("trained")))
    return scored.select("doc_id", held.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])
