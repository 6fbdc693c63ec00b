"""Word shingles as Spark SQL expressions.

A word is a run of letters and digits, lower-cased; a shingle is a number of
consecutive words.  A text with fewer words has one shingle, all its words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of each shingle of a text."""

    def combine(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))
        return F.when(F.size(w) < n, F.array(F.xxhash64(w))).otherwise(runs)

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), combine)


def shingle_texts(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Each shingle of a text, its words joined by spaces."""

    def combine(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.array_join(F.slice(w, i, n), " "))
        return F.when(F.size(w) < n, F.array(F.array_join(w, " "))).otherwise(runs)

    return let(words(text), combine)
