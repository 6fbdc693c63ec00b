"""Near-duplicate documents by SimHash and a binary trie self-join.

A fingerprint has one bit per bit of its shingles' hashes: the majority's.
Two fingerprints that differ in at most ``d`` bits agree wholly in one of
``d + 1`` blocks of bits, so fingerprints meet in groups that share a block.
Within a group, sorted fingerprints are a binary trie; the self-join walks
pairs of nodes down together, adds up the bits in which they differ, and
drops a pair as soon as they are too many.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.columns import documents, stored
from streamlens.llm.components import connected_components

SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42

# Fingerprints of a group that one task joins; larger groups share more bits first.
GROUP_LIMIT = 10_000

# Node pairs walked together, pairs of leaves compared directly, rows joined together.
FRONTIER, DIRECT, ROWS = 200_000, 64, 100_000


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 without a word."""
    tokens = text.encode("utf-8", "replace").lower().split() if text else []
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(functools.partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for k in range(0, count, 255):
        # Up to 255 bits add up within a byte.
        ones += np.add.reduce(np.unpackbits(hashes[k : k + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return run.asNondeterministic()(text)


def _blocks(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` equal runs of its free bits added."""
    free = [b for b in range(64) if not mask >> b & 1]
    runs = np.array_split(free, parts)
    return [mask | sum(1 << int(b) for b in run) for run in runs if len(run)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def grouped(prints: DataFrame, max_bits: int, limit: int = GROUP_LIMIT) -> DataFrame:
    """Distinct fingerprints (fp) with the bits (mask) that their group shares.

    Any two fingerprints within ``max_bits`` meet in a group.  A group of more
    than ``limit`` is dealt again by further shared bits, so however alike the
    fingerprints are, no task gets them all.
    """
    # Groups with ``max_bits`` free bits or fewer are never larger than this.
    limit = max(limit, 1 << max_bits)
    masks, done = [0], None
    rest = prints.select("fp", F.lit(0).cast("long").alias("mask"))
    while masks:
        children = {m: _blocks(m, max_bits + 1) for m in masks}
        choice = F.create_map(*[x for m, c in children.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(x)) for x in c]))])
        dealt = rest.select("fp", F.explode(choice[F.col("mask")]).alias("mask"))
        # From the second time on, different ways can lead to the same bits.
        rest = (dealt if masks == [0] else stored(dealt.distinct(), "dealt-again")).withColumn("part", F.col("fp").bitwiseAND(F.col("mask")))
        masks = [x for c in children.values() for x in c if (~x & (1 << 64) - 1).bit_count() > max_bits]
        large = stored(rest.groupBy("mask", "part").count().filter(F.col("count") > limit).select("mask", "part"), "large-groups")
        if not masks or large.isEmpty():
            return rest if done is None else done.unionByName(rest)
        fits = rest.join(large, ["mask", "part"], "left_anti").select("fp", "mask", "part")
        done = fits if done is None else done.unionByName(fits)
        rest = rest.join(large, ["mask", "part"], "left_semi").select("fp", "mask")
        held = {r[0] for r in large.select("mask").distinct().collect()}
        masks = [m for m in masks if _signed(m) in held]
    return done


class _Forest:
    """Links between rows, kept as each row's smallest linked row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def trie_links(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first row of its group that it is linked to, over any number of links.

    ``prints`` are uint64, ascending within each group; ``starts`` are the
    groups' first rows.
    """
    forest = _Forest(len(prints))
    ends = np.append(starts[1:], len(prints))
    ones: dict[int, np.ndarray] = {}
    stack = [(63, np.stack((starts, ends, starts, ends, np.zeros(len(starts), np.int64))))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, bits = pairs
        sizes = (a_end - a) * (b_end - b)
        leaf = (sizes <= DIRECT) | (bit < 0)
        if leaf.any():
            of = np.repeat(np.flatnonzero(leaf), sizes[leaf])
            k = np.arange(len(of)) - np.repeat(np.cumsum(sizes[leaf]) - sizes[leaf], sizes[leaf])
            width = (b_end - b)[of]
            x, y = a[of] + k // width, b[of] + k % width
            near = (x < y) & (np.bitwise_count(prints[x] ^ prints[y]) <= max_bits)
            forest.link(x[near], y[near])
        if leaf.all():
            continue
        a, a_end, b, b_end, bits = pairs[:, ~leaf]
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a_end - (ones[bit][a_end] - ones[bit][a]), b_end - (ones[bit][b_end] - ones[bit][b])
        twin = a == b
        below = [(a, a_mid, b, b_mid, bits), (a_mid, a_end, b_mid, b_end, bits), (a, a_mid, b_mid, b_end, bits + 1)]
        cross = np.stack((a_mid, a_end, b, b_mid, bits + 1))[:, ~twin]
        nodes = np.concatenate([*map(np.stack, below), cross], axis=1)
        stack.append((bit - 1, nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= max_bits)]))
    return forest.root


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp) within ``max_bits`` of each other.

    Groups give a link from each fingerprint to the first one it is connected
    to, so a dense group costs as many rows as it has fingerprints.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            group, prints = np.cumsum(new), rows[2].view(np.uint64)
            order = np.lexsort((prints, group))
            root = trie_links(prints[order], np.flatnonzero(new), max_bits)
            far = root != np.arange(len(root))
            prints = prints[order].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(prints[far]), pa.array(prints[root[far]])], ["a", "b"])

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate((held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])), axis=1)
            if held.shape[1] >= ROWS:
                # The last group may go on in the next batch.
                last = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
                cut = int(last[-1]) + 1 if len(last) else 0
                if cut:
                    yield links(held[:, :cut])
                    held = held[:, cut:]
        if held.shape[1]:
            yield links(held)

    groups = grouped(prints, max_bits, limit).select("mask", "part", "fp")
    return groups.repartition("mask", "part").sortWithinPartitions("mask", "part").mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document (doc_id, text): its fingerprint and its class of near-duplicates.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id
    that links of at most ``max_bits`` differing bits reach.  Texts without a
    word, null ones too, have fingerprint zero and are linked like others.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fp")), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_pairs(firsts.select("fp"), max_bits))
    classes = firsts.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(least, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every text of ``documents``."""
    return near_duplicates(documents(spark, data_dir))
