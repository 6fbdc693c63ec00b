"""Encoding of texts piece by piece, each distinct piece once.

Texts are cut at single spaces between words, where no token can span.  A
table that lives as long as the worker process keeps the ids of the pieces
seen so far; it starts anew when it is full, so its memory is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Marks a piece that stands as it is; other pieces follow a space.
VERBATIM = "\x00"

# Pieces kept between batches.
TABLE_LIMIT = 250_000

# Characters of text encoded together; bounds the memory of a task.
CHUNK_CHARS = 2_000_000

# New pieces encoded together.
FRESH = 50_000

_UNEVEN = re.compile(r"\s \s?| \s|^ | $")


class Numbering(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        row = self[key] = len(self)
        return row


class PieceTable:
    """Ids of pieces, made by ``encode_pieces`` (strings to flat ids and counts).

    ``split`` cuts a text whose white space is more than single spaces; without
    it white space has no tokens, and texts are cut at every space.
    """

    def __init__(self, encode_pieces: Callable, split: Callable[[str], list[str]] | None, limit: int = TABLE_LIMIT):
        self.encode_pieces, self.split, self.limit = encode_pieces, split, limit
        self._clear()

    def _clear(self) -> None:
        self.index = Numbering()
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _pieces(self, text: str) -> list[str]:
        if self.split is None:
            return text.split(" ")
        if VERBATIM in text or _UNEVEN.search(text):
            return [VERBATIM + p for p in self.split(text)]
        pieces = text.split(" ")
        pieces[0] = VERBATIM + pieces[0]
        return pieces

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's number of ids; null counts as empty."""
        if len(self.index) > self.limit:
            self._clear()
        row_of = self.index.__getitem__
        used, per_text = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                pieces = self._pieces(text)
                per_text[i] = len(pieces)
                used.append(np.fromiter(map(row_of, pieces), np.int64, len(pieces)))
        if fresh := list(self.index)[len(self.counts) :]:
            if self.split:
                fresh = [p[1:] if p[0:1] == VERBATIM else " " + p for p in fresh]
            made = [(self.ids, self.counts), *(self.encode_pieces(fresh[k : k + FRESH]) for k in range(0, len(fresh), FRESH))]
            self.ids, self.counts = map(np.concatenate, zip(*made))
        piece = np.concatenate(used)
        lengths = self.counts[piece]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(per_text)))]
        return gather(self.ids, (np.cumsum(self.counts) - self.counts)[piece], lengths), np.diff(ends)

    def encode_arrow(self, texts: pa.Array):
        """``encode`` in chunks of bounded size: yields (ids, counts) for consecutive rows."""
        sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        for a, b in chunks(sizes, CHUNK_CHARS):
            yield self.encode(texts.slice(a, b - a).to_pylist())


def gather(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Slices of ``source`` one after another."""
    before = np.cumsum(lengths) - lengths
    return source[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def chunks(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Consecutive ranges of rows whose sizes add up to about ``limit``; a larger row stands alone.

    Called once for every batch, it first gives back what earlier batches left unused.
    """
    pa.default_memory_pool().release_unused()
    block = np.cumsum(sizes) // max(1, limit)
    cuts = np.flatnonzero(np.diff(block)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])) if len(sizes) else []
