"""Texts as seekable compressed frames, and fill-in-the-middle examples made from them.

A text is stored as independent zstandard frames of a fixed number of
characters (code points), with the running count of characters at each frame's
end.  To cut a text, only the frames that hold a cut are decompressed; the
others move to their new place as they are.  Digests read the frames in order,
one at a time, so no text is ever whole in memory after it was stored.

A fill-in-the-middle example shows a model the text before and after a gap and
then what belongs there.  ``psm`` puts the prefix first, ``spm`` the suffix;
``plain`` leaves the text as it is.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.columns import documents, per_worker, with_fields

# Characters of a frame.
FRAME_CHARS = 1 << 16

# What stands before each part of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = re.compile("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))

# Of 100 texts, so many are cut at all, and of 100 cut ones so many have the suffix first.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

FRAMES = "struct<frames: array<binary>, ends: array<bigint>>"
_FRAMES = pa.struct([("frames", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64()))])


def _zstd() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return per_worker(("zstd",), lambda: (zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()))


class Frames:
    """A text in frames: written from strings and whole frames, read by character positions."""

    def __init__(self, frames: list[bytes] | None = None, ends: list[int] | None = None):
        self.frames, self.ends = frames or [], ends or []
        self.waiting: list[str] = []
        self.waiting_chars = 0

    def __len__(self) -> int:
        return (self.ends[-1] if self.ends else 0) + self.waiting_chars

    def _append(self, frame: bytes, chars: int) -> None:
        self.ends.append((self.ends[-1] if self.ends else 0) + chars)
        self.frames.append(frame)

    def close(self) -> Frames:
        """Compress what has been written and not yet made a frame."""
        if self.waiting_chars:
            text, self.waiting, self.waiting_chars = "".join(self.waiting), [], 0
            self._append(_zstd()[0].compress(text.encode("utf-8")), len(text))
        return self

    def write(self, text: str) -> None:
        """Add text; full frames are compressed at once."""
        for at in range(0, len(text), FRAME_CHARS):
            part = text[at : at + FRAME_CHARS]
            if self.waiting_chars + len(part) > FRAME_CHARS:
                self.close()
            self.waiting.append(part)
            self.waiting_chars += len(part)

    def texts(self) -> Iterator[str]:
        """The text of each frame in order."""
        for frame in self.frames:
            yield _zstd()[1].decompress(frame).decode("utf-8")

    def copy(self, start: int, end: int, to: Frames) -> None:
        """Write the characters from ``start`` to ``end`` to another text."""
        k = bisect_right(self.ends, start)
        while start < end:
            first, last = self.ends[k - 1] if k else 0, self.ends[k]
            if start == first and last <= end and 2 * (last - first) > FRAME_CHARS:
                to.close()
                to._append(self.frames[k], last - first)
            else:
                to.write(_zstd()[1].decompress(self.frames[k]).decode("utf-8")[start - first : end - first])
            start, k = last, k + 1


def arrange(text: Frames, form: str, prefix_end: int, middle_end: int) -> Frames:
    """The example made from a text by cutting it at two places."""
    if form == "plain":
        return text
    out, n = Frames(), len(text)
    prefix, suffix = (PREFIX, 0, prefix_end), (SUFFIX, middle_end, n)
    for mark, start, end in (*((suffix, prefix) if form == "spm" else (prefix, suffix)), (MIDDLE, prefix_end, middle_end)):
        out.write(mark)
        text.copy(start, end, out)
    return out.close()


def restore(example: Frames, form: str) -> Frames:
    """The text that an example was made from, by the marks that stand in it."""
    if form == "plain":
        return example
    marks, before, tail = [], 0, ""
    for text in example.texts():
        # A mark may begin in one frame and end in the next.
        marks += [(m[0], before - len(tail) + m.start()) for m in _MARK.finditer(tail + text)]
        before += len(text)
        tail = (tail + text)[-len(PREFIX) + 1 :]
    ends = [at for _, at in marks[1:]] + [len(example)]
    part = {mark: (at + len(mark), end) for (mark, at), end in zip(marks, ends)}
    out = Frames()
    for mark in (PREFIX, MIDDLE, SUFFIX):
        example.copy(*part[mark], out)
    return out.close()


def _rows(column: pa.Array) -> Iterator[Frames]:
    frames, ends = column.field("frames"), column.field("ends")
    for i in range(len(column)):
        yield Frames(frames[i].as_py(), ends[i].as_py())


def _column(texts: Iterator[Frames]) -> pa.Array:
    return pa.array([{"frames": t.frames, "ends": t.ends} for t in texts], _FRAMES)


def _udf(returns: str, run: Callable[..., pa.Array], *columns: Column) -> Column:
    return F.arrow_udf(run, returns).asNondeterministic()(*columns)


def text_frames(text: Column) -> Column:
    """A text column as frames; null counts as empty and has none."""

    def store(value: str | None) -> Frames:
        out = Frames()
        out.write(value or "")
        return out.close()

    def run(texts: pa.Array) -> pa.Array:
        return _column(store(t.as_py()) for t in texts)

    return _udf(FRAMES, run, text)


def frame_text(frames: Column) -> Column:
    """The text of frames."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array(["".join(t.texts()) for t in _rows(column)], pa.string())

    return _udf("string", run, frames)


def frame_digest(frames: Column) -> Column:
    """SHA-256 of the text (UTF-8) in lowercase hex."""

    def digest(text: Frames) -> str:
        out = hashlib.sha256()
        for part in text.frames:
            out.update(_zstd()[1].decompress(part))
        return out.hexdigest()

    def run(column: pa.Array) -> pa.Array:
        return pa.array(map(digest, _rows(column)), pa.string())

    return _udf("string", run, frames)


def restored(example: Column, form: Column) -> Column:
    """Frames of the text that each example was made from."""

    def run(examples: pa.Array, forms: pa.Array) -> pa.Array:
        return _column(map(restore, _rows(examples), forms.to_pylist()))

    return _udf(FRAMES, run, example, form)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add an example made from each text of ``docs`` (doc_id, text).

    New columns: ``n`` (characters), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``example`` (frames, see
    ``frame_text``).  Cuts and form follow from the seed and doc_id alone, so
    rows with equal ids are cut at the same shares; a null id counts as empty.
    Null and empty texts, and those that hold a mark themselves, stay plain.
    A column of ``docs`` with one of the new names gives way to the new one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    cut_1, cut_2, whole, order = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4))
    n = F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint")
    marked = F.coalesce(F.col("text").rlike(_MARK.pattern), F.lit(False))
    plain = (n == 0) | marked | (whole % 100 >= CUT_PERCENT)
    form = F.when(plain, "plain").when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    first, second = F.least(cut_1 % (n + 1), cut_2 % (n + 1)), F.greatest(cut_1 % (n + 1), cut_2 % (n + 1))

    def run(texts: pa.Array, forms: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        return _column(map(arrange, _rows(texts), forms.to_pylist(), firsts.to_pylist(), seconds.to_pylist()))

    example = _udf(FRAMES, run, text_frames(F.col("text")), form, first, second)
    fields = {
        "n": n,
        "form": form,
        "prefix_chars": F.when(~plain, first),
        "middle_chars": F.when(~plain, second - first),
        "example": example,
    }
    return with_fields(docs, F.struct(*[c.alias(name) for name, c in fields.items()]), list(fields))


def example_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples from all texts of ``documents``: their cuts, and digests of the example and of the text restored from it."""
    made = fill_in_middle(documents(spark, data_dir).select("doc_id", "text")).drop("text")
    return made.select(
        *[c for c in made.columns if c != "example"],
        frame_digest(F.col("example")).alias("output_sha256"),
        frame_digest(restored(F.col("example"), F.col("form"))).alias("restored_sha256"),
    )
