"""Token counts by finite-state transducers: no token is ever built.

Two machines read the text.  The splitter marks where words start.  It has
eight states, so a stretch of text acts on it as a map from states to states:
many short chunks are mapped side by side, a prefix scan composes the maps,
and every chunk then knows the state that it starts from.  The counter reads
the bytes of all words in step.  Each of its transitions carries the change in
the number of tokens that the byte causes, so a word's count is a running sum.

The counter is compiled from the merge list as far as the texts need it.  Its
state holds each place where a token could still end later: the path of that
token so far, the token before it, and how many tokens have followed.  A token
may follow another if no merge across their border comes before the merges
that built them.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.bpe import VOCABULARY, _byte_letters, vocabulary_path
from streamlens.llm.columns import documents, per_worker, with_fields
from streamlens.llm.pieces import chunks

# Characters of text read together, and the longest piece of one text among them.
BATCH_CHARS = 1_000_000

# Characters that one chunk of the splitter's scan holds.
CHUNK = 64

# Bytes of a word that are read in step with other words; the rest of a longer one is read alone.
IN_STEP = 64

# States kept; the counter is compiled anew beyond, so its memory is bounded.
STATES = 400_000

# More tokens than this are over the limit of a training sequence.
SEQUENCE_LIMIT = 512

# Between two words of plain letters: here a text can be cut without changing its tokens.
_BETWEEN_WORDS = re.compile(r"(?<=[a-z]) (?=[a-z])")

# What a character is to the splitter.  Apostrophes may open a contraction of one or two letters;
# white space may be the last before a word, and then a space belongs to that word.
LETTER, NUMBER, OTHER, APOSTROPHE_1, APOSTROPHE_2, SPACE_RUN, SPACE_LAST, BLANK_LAST = range(8)
_UNKNOWN = 255

# States of the splitter: after a finished word, inside a run of one kind, after a word's leading space,
# and one or two letters before the end of a contraction.
DONE, LETTERS, NUMBERS, OTHERS, SPACES, LEAD, LAST_1, LAST_2 = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word starts, by symbol and state.

    Symbols from 8 on are the same characters at the start of a text, where
    the state before does not count.
    """
    to, start = np.zeros((16, 8), np.uint8), np.zeros((16, 8), bool)
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, APOSTROPHE_1: OTHERS, APOSTROPHE_2: OTHERS, SPACE_RUN: SPACES}
    opens = run | {APOSTROPHE_1: LAST_1, APOSTROPHE_2: LAST_2, SPACE_LAST: LEAD, BLANK_LAST: DONE}
    for symbol, opened in opens.items():
        to[symbol], start[symbol] = opened, True
        if symbol in run:
            to[symbol, run[symbol]], start[symbol, run[symbol]] = run[symbol], False
        if symbol < SPACE_RUN:
            to[symbol, LEAD], start[symbol, LEAD] = run[symbol], False
        to[symbol, LAST_2], start[symbol, LAST_2] = LAST_1, False
        to[symbol, LAST_1], start[symbol, LAST_1] = DONE, False
        to[symbol + 8], start[symbol + 8] = opened, True
    return to, start


def start_states(symbols: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The state before each row of ``symbols``, whose rows follow one another."""
    maps = np.broadcast_to(np.arange(to.shape[1], dtype=np.uint8), (len(symbols), to.shape[1]))
    flat, width = to.ravel(), np.intp(to.shape[1])
    for column in symbols.T:
        maps = flat[(column * width)[:, None] + maps]
    step = 1
    while step < len(maps):
        # Each map now spans 2 * step rows: first the earlier half, then the later one.
        maps = np.concatenate((maps[:step], np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), 1)))
        step *= 2
    return np.concatenate(([DONE], maps[:-1, DONE])).astype(np.uint8)


class Counter:
    """Transducer from the bytes of a word to its number of tokens, for one merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        letters = _byte_letters()
        self.path: dict[int, int] = {}
        self.token: dict[int, int] = {}
        self.inner: set[int] = set()
        for text, token in vocab.items():
            if all(c in letters for c in text):
                node = 0
                for c in text:
                    self.inner.add(node)
                    node = self.path.setdefault(node * 256 + letters[c], len(self.path) + 1)
                self.token[node] = token
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.halves = {vocab[a + b]: (vocab[a], vocab[b], r) for r, (a, b) in reversed(list(enumerate(merges)))}
        self.clear()

    def clear(self) -> None:
        """Forget all that was compiled; state 0 is the start of a word."""
        self.states = {((), None): 0}
        self.meaning = [((), None)]
        self.follows: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._allocate(16)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge of ``token`` while it was built, and the merge that ended each."""
        if (token, side) not in self.edges:
            out, inner = [(token, math.inf)], token
            while inner in self.halves:
                inner, merged = self.halves[inner][side], self.halves[inner][2]
                out.append((inner, merged))
            self.edges[token, side] = out
        return self.edges[token, side]

    def _may_follow(self, before: int | None, token: int) -> bool:
        """Whether ``token`` stays apart from the token before it."""
        if before is None:
            return True
        known = self.follows.get((before, token))
        if known is None:
            known = True
            for left, left_end in self._edge(before, 1):
                for right, right_end in self._edge(token, 0):
                    rank = self.rank.get((left, right))
                    # Of equal merges the left one comes first.
                    if rank is not None and rank < left_end and rank <= right_end:
                        known = False
            self.follows[before, token] = known
        return known

    def _compile(self, key: int) -> tuple[int, int]:
        """The next state of a state (``key // 256``) on a byte, and the change in the number of tokens."""
        open_tokens, last = self.meaning[key >> 8]
        byte, grown, found, change = key & 255, [], None, 0
        for node, before, since in (*open_tokens, (0, last, 0)):
            node = self.path.get(node << 8 | byte)
            if node is None:
                continue
            if found is None:
                token = self.token.get(node)
                if token is not None and self._may_follow(before, token):
                    found, change = token, 1 - since
            if node in self.inner:
                grown.append((node, before, since))
        meaning = tuple([(node, before, since + change) for node, before, since in grown]), found
        state = self.states.setdefault(meaning, len(self.meaning))
        if state == len(self.meaning):
            self.meaning.append(meaning)
        return state, change

    def _allocate(self, bits: int) -> None:
        """An empty hash table of transitions."""
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, np.int64)
        self.to, self.change = np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.intp)

    def _add(self, keys: np.ndarray, to: np.ndarray, change: np.ndarray) -> None:
        """Put new transitions into the table, each at the first free slot from its own on."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            old = self.keys >= 0
            kept = self.keys[old], self.to[old], self.change[old]
            self._allocate((2 * (self.used + len(keys))).bit_length())
            self._add(*kept)
        self.used += len(keys)
        slot = self._slots(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.to[slot[placed]], self.change[slot[placed]] = to[placed], change[placed]
            keys, to, change, slot = keys[~placed], to[~placed], change[~placed], (slot[~placed] + 1) % len(self.keys)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Where the transitions of ``keys`` stand in the table; new ones are compiled."""
        slot = self._slots(keys)
        left, new = np.flatnonzero(self.keys[slot] != keys), []
        while len(left):
            taken = self.keys[slot[left]] >= 0
            new.append(left[~taken])
            left = left[taken]
            slot[left] = (slot[left] + 1) % len(self.keys)
            left = left[self.keys[slot[left]] != keys[left]]
        if new and len(new := np.unique(keys[np.concatenate(new)])):
            self._add(new, *np.array([self._compile(key) for key in new.tolist()]).T)
            return self._find(keys)
        return slot

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of tokens of each word, given as a slice of the bytes ``data``."""
        order = np.argsort(-lengths, kind="stable")
        at, length = starts[order], lengths[order]
        state, tokens = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        reading = np.searchsorted(-length, -np.arange(min(IN_STEP, int(length[0]) if len(length) else 0)), side="left")
        for k, n in enumerate(reading.tolist()):
            slot = self._find(state[:n] * 256 + data[at[:n] + k])
            state[:n] = self.to[slot]
            tokens[:n] += self.change[slot]
        alone: dict[int, tuple[int, int]] = {}
        for i in np.flatnonzero(length > IN_STEP).tolist():
            now, total = int(state[i]), 0
            for byte in data[at[i] + IN_STEP : at[i] + length[i]].tolist():
                key = now << 8 | byte
                if key not in alone:
                    alone[key] = self._compile(key)
                now, change = alone[key]
                total += change
            tokens[i] += total
        out = np.empty_like(tokens)
        out[order] = tokens
        return out


class TokenCounter:
    """Splitter and counter of one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.counter = Counter(spec["model"]["vocab"], merges)
        self.library = tokenizers.Tokenizer.from_file(path).pre_tokenizer
        added = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.added = re.compile("|".join(added)) if added else None
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self.to, self.start = _splitter()

    def _kind(self, char: str) -> int:
        """What the tokenizer library takes a character for: that which it joins with others of the same kind."""
        joined = (k for k, like in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self.library.pre_tokenize_str(like + char)) == 1)
        return next(joined, SPACE_RUN)

    def _symbols(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The splitter's symbols for code points; ``first`` marks those that start a text."""
        kinds = self.kinds[points]
        if (kinds == _UNKNOWN).any():
            for point in np.unique(points[kinds == _UNKNOWN]).tolist():
                self.kinds[point] = self._kind(chr(point))
            kinds = self.kinds[points]
        ends = np.append(first[1:], True)
        after = np.where(ends, 0, np.append(points[1:], 0))
        before_word = ~ends & (np.append(kinds[1:], SPACE_RUN) != SPACE_RUN) & (kinds == SPACE_RUN)
        kinds[before_word] = np.where(points[before_word] == ord(" "), SPACE_LAST, BLANK_LAST)
        quote = np.flatnonzero(points == ord("'"))
        one = after[quote]
        two = np.where(one > 0, after[np.minimum(quote + 1, len(points) - 1)], 0)
        kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
        pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
        kinds[quote[np.isin(one.astype(np.int64) << 32 | two, pairs)]] = APOSTROPHE_2
        return kinds + np.uint8(8) * first

    def _word_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Positions at which words start."""
        rows = np.zeros(-(-len(symbols) // CHUNK) * CHUNK, np.uint8)
        rows[: len(symbols)] = symbols
        rows = rows.reshape(-1, CHUNK)
        state, starts = start_states(rows, self.to), np.zeros(rows.shape, bool)
        for k, column in enumerate(rows.T):
            starts[:, k] = self.start[column, state]
            state = self.to[column, state]
        return np.flatnonzero(starts.ravel()[: len(symbols)])

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        joined = "".join(pieces)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        first = np.zeros(len(points), bool)
        first[np.cumsum(sizes) - sizes] = True
        starts = self._word_starts(self._symbols(points, first))
        piece = (np.cumsum(first) - 1)[starts]
        data = np.frombuffer(joined.encode("utf-8"), np.uint8)
        if len(data) > len(points):
            widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            starts = (np.cumsum(widths) - widths)[starts]
        tokens = self.counter.count(data, starts, np.diff(starts, append=len(data)))
        return np.bincount(piece, tokens, len(pieces)).astype(np.int64)

    def _pieces(self, text: str) -> list[str]:
        """A text in pieces of about ``BATCH_CHARS`` characters at most, cut between two words."""
        out, at = [], 0
        while len(text) - at > BATCH_CHARS and (cut := _BETWEEN_WORDS.search(text, at + BATCH_CHARS)):
            out.append(text[at : cut.start()])
            at = cut.start()
        return [*out, text[at:]]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; null counts as empty, and the string of an added token as that token."""
        tokens, pieces, owner = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            parts = self.added.split(text) if text and self.added else [text or ""]
            tokens[i] = len(parts) - 1
            for piece in (p for part in parts if part for p in self._pieces(part)):
                pieces.append(piece)
                owner.append(i)
        for a, b in chunks(np.fromiter(map(len, pieces), np.int64, len(pieces)), BATCH_CHARS):
            np.add.at(tokens, owner[a:b], self._count_pieces(pieces[a:b]))
            if len(self.counter.meaning) > STATES:
                self.counter.clear()
        return tokens


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens (``bigint``) that the vocabulary file at ``path`` gives a text column; null text has none."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        model = per_worker(("token counts", path), lambda: TokenCounter(path))
        sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(model.count(texts.slice(a, b - a).to_pylist()) for a, b in chunks(sizes, BATCH_CHARS))]))

    return run.asNondeterministic()(text)


def measure(docs: DataFrame, path: str, limit: int = SEQUENCE_LIMIT) -> DataFrame:
    """Columns ``n_bytes`` (of the UTF-8 text), ``n_tokens`` and ``over_limit`` beside those of ``docs``.

    Null and empty texts have 0 of both.  Repeated rows give repeated results.
    A column of ``docs`` with one of the new names gives way to the new one.
    """
    size, tokens = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"), count_tokens(F.col("text"), path)
    found = with_fields(docs, F.struct(size.alias("n_bytes"), tokens.alias("n_tokens")), ["n_bytes", "n_tokens"])
    return with_fields(found, F.struct((F.col("n_tokens") > limit).alias("over_limit")), ["over_limit"])


def measure_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every text of ``documents``, and whether it exceeds a training sequence."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return measure(docs, vocabulary_path(VOCABULARY, tokenizer_dir)).select("doc_id", "n_bytes", "n_tokens", "over_limit")
