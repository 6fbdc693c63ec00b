"""Binary token files for training: one id array per file and where documents end.

A file holds the ids of its documents one after another as little-endian
unsigned integers (16 bits when the vocabulary allows it), then the document
ends and the document ids, both Elias-Fano coded, then a fixed footer.  Files
follow each other in ascending order of document ids.  Every task writes
under a name of its own and reports it; a manifest table lists the files that
count, so a repeated task leaves no duplicate in the store.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.bpe import vocabulary_path
from streamlens.llm.columns import documents, per_worker
from streamlens.llm.elias_fano import EliasFano
from streamlens.llm.pieces import PieceTable
from streamlens.session import fresh_dir, qualified

VOCABULARY = "word_bpe_49k.json"

# The id that ends each document in training files.
END_ID = 2

# Sizes of the ids, the two codes and the documents without an id, the bytes of one token id, and a mark.
_FOOTER = "<qqqqi4s"
_MARK = b"TOKS"

# Pieces kept between batches.
KEPT_PIECES = 1_000_000

# Pieces that the tokenizer gets as one text.
GROUP = 100

# Documents whose ids are read from a file at a time.
_READ_DOCUMENTS = 4096

MANIFEST = "shard long, path string, n_docs long, n_tokens long"


def _piece_table(path: str) -> tuple[PieceTable, int]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)

    special = [t for t in model.get_added_tokens_decoder().items() if t[1].special]

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not special or special[0][1].content in "".join(pieces):
            ids = [e.ids for e in model.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.array([i for x in ids for i in x], np.int32), np.fromiter(map(len, ids), np.int64, len(ids))
        # A special token between pieces keeps them apart, so that many go through one call.
        mark, text = special[0][0], special[0][1].content
        joined = [text.join(pieces[k : k + GROUP]) + text for k in range(0, len(pieces), GROUP)]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in model.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark)
        return ids[ids != mark], np.diff(ends, prepend=-1) - 1

    # The vocabulary drops white space, so a text may be cut at every space.
    return PieceTable(encode_pieces, None, KEPT_PIECES), model.get_vocab_size()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts of ``docs`` (doc_id, text) below ``folder`` and return the manifest.

    Null texts count as empty and give the end id alone.  Documents without
    an id come first.  ``folder`` must be a path or URL that every executor
    can write to.
    """
    folder = qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, size = per_worker(("token store", tokenizer), lambda: _piece_table(tokenizer))
        kind = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")
        shard = TaskContext.get().partitionId()
        store, base = pa.fs.FileSystem.from_uri(folder)
        path = f"{base}/tokens-{shard:06d}-{uuid.uuid4().hex}.bin"
        counts, names, nameless, out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or store.open_output_stream(path)
            ids = batch.column(0)
            nameless += ids.null_count
            names.append(ids.drop_null().to_numpy(zero_copy_only=False))
            for tokens, n in table.encode_arrow(batch.column(1)):
                out.write(np.insert(tokens.astype(kind), np.cumsum(n), end_id).tobytes())
                counts.append(n + 1)
        if out is None:
            return
        ends = np.cumsum(np.concatenate(counts))
        codes = [EliasFano.encode(x).to_bytes() for x in (ends, np.concatenate(names))]
        for part in (*codes, struct.pack(_FOOTER, int(ends[-1]) * kind.itemsize, *map(len, codes), nameless, kind.itemsize, _MARK)):
            out.write(part)
        out.close()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "n_docs": len(ends), "n_tokens": int(ends[-1])}])

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


class TokenFile:
    """A token file opened for reading; only the parts asked for are read."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        length = struct.calcsize(_FOOTER)
        ids, ends, names, self.nameless, width, mark = struct.unpack(_FOOTER, file.read_at(length, file.size() - length))
        if mark != _MARK:
            raise ValueError("not a token file")
        self.kind = np.dtype(f"<u{width}")
        self.ends = EliasFano.from_bytes(file.read_at(ends, ids))
        self.names = EliasFano.from_bytes(file.read_at(names, ids + ends))

    def __len__(self) -> int:
        return self.ends.n

    def doc_ids(self, a: int, b: int) -> list[int | None]:
        """Ids of documents ``a`` to ``b``."""
        named = self.names.select(np.arange(max(a, self.nameless), max(b, self.nameless)) - self.nameless)
        return [None] * (b - a - len(named)) + named.tolist()

    def bounds(self, a: int, b: int) -> np.ndarray:
        """Where documents ``a`` to ``b`` start, and where the last one ends."""
        ends = self.ends.select(np.arange(max(a - 1, 0), b))
        return ends if a else np.concatenate(([0], ends))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Token ids from position ``start`` to ``end``."""
        return np.frombuffer(self.file.read_at((end - start) * self.kind.itemsize, start * self.kind.itemsize), self.kind)


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document of a store: its id, where its ids start in the whole store, how many, and their checksum."""

    folder = qualified(manifest.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pa.fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(row["path"]) as f:
                file = TokenFile(f)
                for a in range(0, len(file), _READ_DOCUMENTS):
                    b = min(len(file), a + _READ_DOCUMENTS)
                    bounds = file.bounds(a, b)
                    sums = [zlib.crc32(file.tokens(x, y).astype("<u4").tobytes()) for x, y in zip(bounds.tolist(), bounds[1:].tolist())]
                    columns = (file.doc_ids(a, b), row["before"] + bounds[:-1], np.diff(bounds), sums)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file: the running sum over files is as small as the list of files.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = manifest.select("shard", "path", before.alias("before"))
    # With a number given, Spark does not merge the short list of files into one task.
    return placed.repartition(max(1, manifest.count()), "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all of ``documents`` as token files below the shared work folder and read them back."""
    folder = fresh_dir(spark, "token-store")
    return read_tokens(write_tokens(documents(spark, data_dir), folder, vocabulary_path(VOCABULARY, tokenizer_dir)), folder)
