"""Byte-level BPE encoding and decoding in batched numpy rounds.

The words of many texts lie in one flat symbol array.  Each
round looks up every neighbouring pair in the sorted merge table, takes the
lowest rank of each word and merges that pair wherever it stands in the word.
Words without a mergeable pair leave the array, so later rounds are short.
Decoding gathers the bytes of all tokens of a batch at once.
"""

from __future__ import annotations

import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.columns import documents, per_worker
from streamlens.llm.pieces import CHUNK_CHARS, PieceTable, chunks, gather

VOCABULARY = "byte_bpe_50k.json"

# The published split of byte-level BPE vocabularies into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters whose letter or number class is the same in every Unicode version in use.
SETTLED = r"[\u0000-\u0557\u20a0-\u20b5\u2010-\u2064\u3000-\u312d\u4e00-\u9fa5\uac00-\ud7a3\uff00-\uffdc\U0001f300-\U0001f6ff]*"

# Pieces kept between batches.
KEPT_PIECES = 120_000

ROUND_TRIP = pa.struct([("ids", pa.list_(pa.int32())), ("text", pa.string())])

_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the others take the letters from
    U+0100 on, in byte order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.size = size
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.added.items():
            pieces[i] = token.encode()
        self.piece_len = np.array([len(p) for p in pieces], np.int64)
        self.piece_at = np.concatenate(([0], np.cumsum(self.piece_len)[:-1]))
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_rank = keys[order], order.astype(np.int64)
        self.pair_to = np.array([vocab[a + b] for a, b in merges], np.int64)[order]
        self.words = regex.compile(WORDS)
        self.settled = re.compile(SETTLED)
        # The tokenizer library's own split, without its vocabulary.
        self.library = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.table = PieceTable(self._encode_pieces, self._split, KEPT_PIECES)
        self.encode = self.table.encode
        self.specials = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None

    def _split(self, text: str) -> list[str]:
        """Words of a text; the strings of added tokens stand alone."""
        if self.specials is None or not any(t in text for t in self.added):
            return self._plain_words(text)
        out, at = [], 0
        for m in self.specials.finditer(text):
            out += [*self._plain_words(text[at : m.start()]), m[0]]
            at = m.end()
        return out + self._plain_words(text[at:])

    def _plain_words(self, text: str) -> list[str]:
        """Words by the split pattern; rare scripts go by the tokenizer library's own character tables."""
        if self.settled.fullmatch(text):
            return self.words.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank and merged symbol of the pairs that start at ``at``; no rank at a word's end."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * self.size + symbols[after]
        row = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
        known = (self.pair_keys[row] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.pair_rank[row], _NO_RANK), self.pair_to[row]

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and each word's token count."""
        raw = [w.encode("utf-8") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), lengths)
        rank, to = self._look_up(symbols, word, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            keep = lowest != _NO_RANK
            if not keep.all():
                done.append((word[~keep], symbols[~keep]))
            hit = np.flatnonzero(keep & (rank == lowest))
            if not len(hit):
                break
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            new_run = np.concatenate(([True], np.diff(hit) != 1))
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            symbols[hit] = to[hit]
            keep[hit + 1] = False
            moved = (np.cumsum(keep) - 1)[hit]
            symbols, word, rank, to = symbols[keep], word[keep], rank[keep], to[keep]
            # Only pairs that hold a merged symbol have changed.
            changed = np.concatenate((moved, np.maximum(moved - 1, 0)))
            rank[changed], to[changed] = self._look_up(symbols, word, changed)
        all_words = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        all_ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(all_words, kind="stable")
        return all_ids[order], np.bincount(all_words, minlength=len(words))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and each piece's number of ids."""
        everything = "".join(pieces)
        plain = self.settled.fullmatch(everything) and not any(t in everything for t in self.added)
        words = list(map(self.words.findall if plain else self._split, pieces))
        flat = list(itertools.chain.from_iterable(words))
        ids, counts = self._merge_words([w if w not in self.added else "" for w in flat])
        if added := [(i, self.added[w]) for i, w in enumerate(flat) if w in self.added]:
            at, new = np.array(added).T
            ids = np.insert(ids, (np.cumsum(counts) - counts)[at], new)
            counts[at] = 1
        ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum([0, *map(len, words)])]
        return ids.astype(np.int32), np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts`` ids; broken UTF-8 becomes U+FFFD."""
        lengths = self.piece_len[ids]
        data = gather(self.piece_bytes, self.piece_at[ids], lengths).tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once per worker process."""
    return per_worker(("bpe", path), lambda: BytePairCodec(path))


def vocabulary_path(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, path: str) -> Column:
    """Token ids (``array<int>``) of a text column; null counts as empty."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        parts, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for ids, n in codec(path).table.encode_arrow(texts):
            parts.append(ids)
            counts.append(n)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(parts)))

    return run.asNondeterministic()(text)


def decode(ids: Column, path: str) -> Column:
    """Text of a column of token ids; null ids stay null."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        model, out = codec(path), []
        sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        for a, b in chunks(sizes, CHUNK_CHARS):
            part = lists.slice(a, b - a)
            out += model.decode(part.flatten().to_numpy(zero_copy_only=False), sizes[a:b])
        return pa.array([t if ok else None for t, ok in zip(out, lists.is_valid().to_pylist())], pa.string())

    return run.asNondeterministic()(ids)


def round_trip(text: Column, path: str) -> Column:
    """A text's token ids and the text decoded from them (``struct<ids, text>``); null counts as empty.

    Both are made where the text is read, so ids need not travel to a second Python worker.
    """

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def run(texts: pa.Array) -> pa.Array:
        model, parts = codec(path), [pa.array([], ROUND_TRIP)]
        for ids, n in model.table.encode_arrow(texts):
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32()), pa.array(ids))
            parts.append(pa.StructArray.from_arrays([lists, pa.array(model.decode(ids, n), pa.string())], fields=list(ROUND_TRIP)))
        return pa.concat_arrays(parts)

    return run.asNondeterministic()(text)


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the text decoded from them.

    Null text counts as empty; repeated rows give repeated results; other
    columns are left out.
    """
    both = docs.select("doc_id", round_trip(F.col("text"), path).alias("both"))
    return both.select(
        "doc_id",
        F.size("both.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("both.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents`` and return the digests."""
    return round_trip_digests(documents(spark, data_dir), vocabulary_path(VOCABULARY, tokenizer_dir))
