"""Word tokens, totals, running counts and top-k over lines of text."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import word_tokens
from streamlens.operators.scan import BLOCK, Position, keyed_scan, row_blocks, seq_block

# Bytes of text whose words one task counts.
TEXT_PER_BLOCK = 12 << 20


def tokenize(lines: DataFrame, value: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(word_tokens(F.col(value))).alias("pos", "word"))


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Total occurrences ``n`` of every distinct word (map-side combined)."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def running_word_count(
    tokens: DataFrame,
    order: Sequence[str] = ("line_id", "pos"),
    block_width: int = 1 << 16,
    word: str = "word",
) -> DataFrame:
    """Every token with ``n``, the count of its word up to and including it.

    Order is ``order``; its first column (a line or document number) is cut
    into blocks of ``block_width`` so that a very common word is counted by
    many tasks, with earlier blocks' totals carried in.
    """
    return keyed_scan(tokens, [word], order, seq_block(order[0], block_width), [Position("n")])


def running_count_of_texts(
    texts: DataFrame, tokens_of: Callable[[DataFrame, Sequence[str]], DataFrame], order: Sequence[str], text: str,
    text_per_block: int = TEXT_PER_BLOCK,
) -> DataFrame:
    """Like :func:`running_word_count`, for tokens that still lie in stored ``texts``: the ``order`` columns, ``word`` and ``n``.

    ``tokens_of(texts, keep)`` gives the tokens of texts with the columns
    ``keep``.  Texts are cut into blocks along the first ``order`` column, an
    integer, and shuffled whole, which is far less than their tokens.  A block
    is counted where it lies; only the number of times that each word occurs
    in it goes on to later blocks.
    """
    rows, size = texts.agg(F.count(text), F.sum(F.octet_length(text))).first()
    blocks = max(1, math.ceil((size or 0) / text_per_block))
    block = row_blocks(texts, order[0], max(1, math.ceil(rows / blocks)))
    # With more tasks than blocks few of them get several blocks.
    tasks = 3 * blocks
    placed = texts.withColumn(BLOCK, block).repartition(tasks, BLOCK)
    tokens = tokens_of(placed, [BLOCK]).select(BLOCK, *order, "word", F.lit(1).cast("bigint").alias("n"))
    totals = tokens.groupBy(BLOCK, "word").agg(F.sum("n").alias("n"), F.max(order[0]).alias(order[0]))
    earlier = Window.partitionBy("word").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # What came before a block is one row for each word, placed at the last text that had it, and so before the block's own.
    before = totals.select(BLOCK, "word", *[f(c).over(earlier).alias(c) for f, c in ((F.sum, "n"), (F.max, order[0]))])
    before = before.filter("n IS NOT NULL").repartition(tasks, BLOCK)
    so_far = Window.partitionBy(BLOCK, "word").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = tokens.unionByName(before, allowMissingColumns=True).withColumn("n", F.sum("n").over(so_far))
    return counted.filter(F.col(order[-1]).isNotNull()).select(*order, "word", "n")


def top_words(counts: DataFrame, k: int = 20, exclude_empty: bool = True) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, n``; ties by word.

    The limit runs as a distributed top-k: each task keeps its best ``k``.
    """
    if exclude_empty:
        counts = counts.filter(F.col("word") != "")
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "n")


def document_lines(documents: DataFrame, text: str = "text", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Lines of documents: ``key, line_no (0-based), value`` and the ``keep`` columns.

    Text splits at each LF; a CR right before an LF is removed; there is no
    line after a final LF; null text has no lines.
    """
    parts = F.split(F.col(text), "\n", -1)
    n = F.size(parts)
    ends_lf = F.col(text).endswith("\n")
    lines = F.when(ends_lf, F.slice(parts, 1, n - 1)).otherwise(parts)
    last = F.size(lines) - 1
    cleaned = F.transform(
        lines,
        lambda x, i: F.when((ends_lf | (i < last)) & x.endswith("\r"), F.left(x, F.char_length(x) - 1)).otherwise(x),
    )
    return documents.filter(F.col(text).isNotNull()).select(
        key, *keep, F.posexplode(cleaned).alias("line_no", "value")
    )
