"""Indexing readings as JSON documents through the bulk API format."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "sensor"
DOC_TYPE = "readingdata"
DOC_FIELDS = ("sensor_id", "temperature", "ts")


def bulk_lines(
    docs: DataFrame,
    index: str = INDEX,
    doc_type: str = DOC_TYPE,
    id_col: str | None = None,
    fields: tuple[str, ...] = DOC_FIELDS,
) -> DataFrame:
    """One ``value`` per document: the action line and the source line.

    Without ``id_col`` documents are appended and a replay adds copies; with
    it each action names the id, so a replay overwrites the same documents.
    """
    meta = [F.lit(index).alias("_index"), F.lit(doc_type).alias("_type")]
    if id_col is not None:
        meta.append(F.col(id_col).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    source = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in fields]))
    return docs.select(F.concat_ws("\n", action, source).alias("value"))


def write_bulk_files(docs: DataFrame, path: str, **kwargs: Any) -> None:
    """Write bulk request bodies as text files, ready to post."""
    bulk_lines(docs, **kwargs).write.mode("overwrite").text(path)


def search_index_sink(docs: DataFrame, client_factory: Callable[[], Any], chunk: int = 500, **kwargs: Any) -> None:
    """Send bulk bodies from the executors; ``client_factory`` returns an
    object with ``bulk(body: str)``."""

    def send(rows: Iterable[Any]) -> None:
        client = client_factory()
        buf: list[str] = []
        for row in rows:
            buf.append(row["value"])
            if len(buf) >= chunk:
                client.bulk("\n".join(buf) + "\n")
                buf = []
        if buf:
            client.bulk("\n".join(buf) + "\n")

    bulk_lines(docs, **kwargs).foreachPartition(send)
