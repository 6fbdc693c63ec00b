"""Language identification by bit-sliced Bloom filters of letter n-grams.

Every language has a Bloom filter of the n-grams that are typical of it.  The
filters are stored side by side: one slot holds a bit for each language, so
looking up an n-gram once returns the mask of all languages that contain it.
A text's language is the one with most of its n-grams, after taking off the
hits that the filter's fill lets expect by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.columns import crc_bucket, documents, per_worker, stored, with_fields
from streamlens.llm.pieces import chunks

UNKNOWN = "und"

# Letters of an n-gram; a word's ends count as a letter.
N = 4

# Documents that the filters learn from, about, in each language.
SAMPLE_ROWS = 5_000

# An n-gram is typical of a language if its share there is at least this part of its largest share.
TYPICAL = 0.25

# Slots of the filters, and slots that an n-gram sets.
SLOTS, PROBES = 1 << 20, 4

# Characters looked up together; each takes about 100 bytes for a moment.
CHUNK_CHARS = 500_000

_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts one after another, and each text's count.

    Letters are lower-cased, everything else separates words; n-grams lie
    within a word and its two ends, and a shorter word is one n-gram.
    """
    letters = per_worker(("letters",), _letters)
    lowered = [" " * N + t.lower() + " " * N if t else "" for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters[np.minimum(code, 0x10FFFF)]
    code = np.where(letter, code, 0).astype(np.uint64)
    # One separator after each word is enough.
    keep = letter | np.concatenate(([False], letter[:-1])) | np.concatenate((letter[1:], [False]))
    text = np.repeat(np.arange(len(texts)), sizes)[keep]
    code = code[keep]
    if len(code) < N:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    hashes = np.zeros(len(code) - N + 1, np.uint64)
    for k in range(N):
        hashes = hashes * np.uint64(_MIX[0]) + code[k : len(code) - N + 1 + k] + np.uint64(1)
    hashes ^= hashes >> np.uint64(32)
    inside = text[: len(hashes)] == text[N - 1 :]
    return hashes[inside], np.bincount(text[: len(hashes)][inside], minlength=len(texts))


def _slots(hashes: np.ndarray, probe: int) -> np.ndarray:
    """The slot that a probe of each n-gram goes to."""
    mixed = hashes * np.uint64(_MIX[probe % 4] + 2 * (probe // 4))
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(_MIX[1]) >> np.uint64(64 - (SLOTS.bit_length() - 1))).astype(np.int64)


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``slots[w]`` holds the bits of languages 64w to 64w + 63, the likeliest language first."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray  # probability that an n-gram hits a language's filter by chance

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of each text's language (-1: no letter), its share of the evidence, and the share of the text's n-grams that it has."""
        none = np.array([not t or not any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        hashes, counts = ngrams(texts)
        masks = self.slots[:, _slots(hashes, 0)]
        for probe in range(1, PROBES):
            masks &= self.slots[:, _slots(hashes, probe)]
        ends = np.concatenate(([0], np.cumsum(counts)))
        found = np.zeros((len(self.languages), len(texts)))
        for i in range(len(self.languages)):
            hit = (masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            found[i] = np.diff(np.concatenate(([0], np.cumsum(hit, dtype=np.int64)))[ends])
        chance = self.chance[:, None]
        true = np.maximum(0, (found - counts * chance) / np.maximum(1e-9, 1 - chance))
        best, total = true.argmax(axis=0), true.sum(axis=0)
        score = np.where(total > 0, true.max(axis=0) / np.maximum(total, 1e-9), 0.0)
        typical = np.clip(true.max(axis=0) / np.maximum(counts, 1), 0, 1)
        return np.where(none, -1, best), np.where(none, 0.0, np.clip(score, 0, 1)), np.where(none, 0.0, typical)


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Filters from documents (doc_id, text, lang).

    Rows without a text or a language are left out.  About ``sample_rows``
    documents of each language are read; n-grams and their shares are
    counted over all of those.
    """
    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return LanguageFilters([], np.zeros((1, SLOTS), np.uint64), np.zeros(0))
    index = {x: i for i, x in enumerate(languages)}
    share = {x: min(1.0, sample_rows / n) for x, n in sizes.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = np.array([index[x] for x in batch.column(1).to_pylist()], np.int64)
            lengths = pa.compute.utf8_length(batch.column(0)).to_numpy(zero_copy_only=False)
            for a, b in chunks(lengths, CHUNK_CHARS):
                hashes, counts = ngrams(batch.column(0).slice(a, b - a).to_pylist())
                language = np.repeat(of[a:b], counts)
                for i in np.unique(language):
                    gram, n = np.unique(hashes[language == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), i)), pa.array(gram.view(np.int64)), pa.array(n)], ["language", "gram", "n"])

    part = F.element_at(F.create_map(*[F.lit(v) for x in languages for v in (x, share[x])]), F.col("lang"))
    sample = known.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < part * 1_000_000).select("text", "lang")
    grams = sample.mapInArrow(count, "language long, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # How often an n-gram stands in a language, as a share of the language's n-grams.
    grams = stored(grams, "language-ngrams")
    totals = grams.groupBy("language").agg(F.sum("n").alias("total"))
    rates = grams.join(F.broadcast(totals), "language").withColumn("rate", F.col("n") / F.col("total"))
    typical = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter(F.col("rate") >= TYPICAL * F.col("most"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, gram = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            slot = np.concatenate([_slots(gram.view(np.uint64), k) for k in range(PROBES)])
            columns = (slot, np.tile(language // 64, PROBES), np.tile(np.int64(1) << (language % 64), PROBES))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "word", "mask"])

    # At most one row per slot comes to the driver, however many n-grams there are.
    bits = typical.select("language", "gram").mapInArrow(place, "slot long, word long, mask long").groupBy("slot", "word")
    filled = bits.agg(F.bit_or("mask").alias("mask")).toArrow()
    slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    slots[filled["word"].to_numpy(), filled["slot"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    fill = [((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
    return LanguageFilters(languages, slots, np.array(fill) ** PROBES)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the language's share of the evidence, 0 to 1) and ``typical``.

    ``typical`` is the share of the text's n-grams that are typical of the
    language; other languages, however many, do not change it.

    A null text and a text without a letter are ``und`` with score 0.  A text
    none of whose n-grams is known, and a tie, go to the likeliest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.slots, filters.chance))

    @F.arrow_udf("lang_pred string, score double, typical double")
    def run(texts: pa.Array) -> pa.Array:
        model, names, scores, shares = LanguageFilters(*shared.value), [], [np.zeros(0)], [np.zeros(0)]
        sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        for a, b in chunks(sizes, CHUNK_CHARS):
            best, score, typical = model.predict(texts.slice(a, b - a).to_pylist())
            names += [model.languages[i] if i >= 0 else UNKNOWN for i in best.tolist()]
            scores.append(score)
            shares.append(typical)
        columns = [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(shares))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "typical"])

    return with_fields(docs, run.asNondeterministic()(F.col("text")), ["lang_pred", "score", "typical"])


def language_filters(docs: DataFrame) -> LanguageFilters:
    """Filters learned outside the held-out quarter of documents."""
    return learn_languages(docs.filter(crc_bucket("doc_id", 4) != 2).select("doc_id", "text", "lang"))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text of ``documents``; a quarter of the languages given is held out."""
    docs = documents(spark, data_dir)
    found = identify(docs.select("doc_id", "text"), language_filters(docs))
    return found.select("doc_id", (crc_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
