"""Small helpers shared by the text operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import fresh_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def with_fields(df: DataFrame, result: Column, names: Sequence[str]) -> DataFrame:
    """``df`` and the struct fields ``names`` of ``result``.

    An input column that has one of these names (in any case) gives way to
    the new one.
    """
    taken = {n.lower() for n in names}
    kept = [c for c in df.columns if c.lower() not in taken]
    hold = "_result"
    while hold in {c.lower() for c in df.columns}:
        hold += "_"
    return df.withColumn(hold, result).select(*[_quoted(c) for c in kept], *[F.col(hold)[n].alias(n) for n in names])


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def crc_bucket(doc_id: str | Column, buckets: int) -> Column:
    """crc32 of the id's decimal text modulo ``buckets``: a fixed split of documents into folds."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(col.cast("string").cast("binary")) % F.lit(buckets)


def per_worker(key: tuple, make: Callable[[], Any]) -> Any:
    """A value made once per Python worker process.

    Functions travel to the workers with their code, so their module's own
    globals end with the task; what is kept here lasts as long as the process.
    """
    kept = sys.modules.setdefault("_streamlens_worker", types.ModuleType("_streamlens_worker")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read from there.

    What follows starts from these files: a lost executor costs no more than
    its own tasks, and several uses cost one computation.
    """
    path = f"{fresh_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(table: DataFrame, rows: int = 500_000, size: int = 64 << 20) -> DataFrame:
    """A stored table marked for broadcast if it has at most ``rows`` rows, which take at most ``size`` bytes as JSON text.

    A larger one joins by shuffle.
    """
    length = F.octet_length(F.to_json(F.struct("*")))
    found, taken = table.agg(F.count("*"), F.sum(length)).first()
    return F.broadcast(table) if found <= rows and (taken or 0) <= size else table
