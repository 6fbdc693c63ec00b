"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once.  The top bits of the hash name a bin, and a bin
keeps its smallest hash.  An empty bin copies a full one that a fixed random
probing order leads to, so that two texts have equal bins as often as they
have shingles in common.  The fingerprint keeps the low byte of every bin;
the comparison takes off the matches that bytes have by chance.  All steps
are SQL expressions on one row.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.llm.shingles import SHINGLE_WORDS, let, shingle_hashes

# Bins of a fingerprint, each with one byte; eight bytes make a number.
BINS = 128

# Bins that an empty bin tries in turn; then it takes the full bin that a hash puts first.
PROBES = 4


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - (BINS.bit_length() - 1)).cast("int")


def _minima(ordered: Column) -> Column:
    """The smallest hash of each bin, from sorted hashes: those whose predecessor lies in another bin."""
    return F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1))))


def _densify(minima: Column) -> Column:
    """One hash for every bin; empty bins copy a full one."""

    def fill(full: Column) -> Column:
        def value(i: Column) -> Column:
            tries = [F.try_element_at(full, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
            rest = F.array_min(F.transform(minima, lambda h: F.struct(F.xxhash64(i, _bin(h)).alias("at"), h.alias("h"))))["h"]
            return F.coalesce(F.try_element_at(full, i), *tries, rest)

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)

    return let(F.map_from_arrays(F.transform(minima, _bin), minima), fill)


def _pack(bins: Column) -> Column:
    """The low bytes of all bins, eight to a long."""

    def eight(j: Column) -> Column:
        parts = [F.shiftleft(F.get(bins, j * 8 + k).bitwiseAND(F.lit(255)), 8 * k) for k in range(8)]
        return functools.reduce(Column.bitwiseOR, parts)

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), eight)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The packed fingerprint (``array<long>``) of a text column.

    Null and empty texts have the fingerprint of no words; equal texts have
    equal fingerprints.
    """
    ordered = F.sort_array(shingle_hashes(text, words))
    return let(ordered, lambda s: let(_minima(s), lambda m: let(_densify(m), _pack)))


def fingerprint_text(packed: Column) -> Column:
    """A packed fingerprint as hex digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two packed fingerprints."""

    def equal_bytes(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        for k in (4, 2, 1):
            d = d.bitwiseOR(F.shiftrightunsigned(d, k))
        return 8 - F.bit_count(d.bitwiseAND(F.lit(0x0101010101010101)))

    equal = F.aggregate(F.zip_with(a, b, equal_bytes), F.lit(0), lambda s, x: s + x) / F.lit(BINS)
    return F.greatest(F.lit(0.0), (equal - 1 / 256) / (1 - 1 / 256))
