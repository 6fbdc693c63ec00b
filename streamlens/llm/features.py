"""Statistics of a text that tell prose from junk: character mix, words and lines."""

from __future__ import annotations

import numpy as np

FEATURES = (
    "log_bytes", "upper_share", "digit_share", "space_share", "newline_share", "sentence_marks", "exclamations",
    "table_marks", "symbol_share", "other_bytes", "word_length", "distinct_words", "top_word_share", "repeated_neighbours",
    "distinct_lines", "line_length",
)


def _classes() -> np.ndarray:
    """One row per byte, one column per class of characters."""
    groups = [
        range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1), b" \t", b"\r\n",
        b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", range(0x80, 0x100),
    ]
    table = np.zeros((256, len(groups)))
    for k, members in enumerate(groups):
        table[list(members), k] = 1
    return table


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts give zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    classes = _classes()
    for row, text in zip(out, texts):
        if not text:
            continue
        data = text.encode("utf-8", "replace")
        upper, lower, digit, space, newline, marks, shouts, bars, symbols, high = (
            np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ classes
        )
        words, lines = data.split(), data.split(b"\n")
        counts: dict[bytes, int] = {}
        for w in words:
            counts[w] = counts.get(w, 0) + 1
        n, w = len(data), max(1, len(words))
        row[:] = (
            np.log1p(n), upper / max(1, upper + lower), digit / n, space / n, newline / n, marks / n, shouts / n,
            bars / n, symbols / n, high / n, (n - space - newline) / w, len(counts) / w, max(counts.values(), default=0) / w,
            sum(map(bytes.__eq__, words, words[1:])) / w, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        )
    return out
