"""Writing a key-value hash (``HSET hash field value``) from a DataFrame.

The entries are reduced to the last-arrived value per field in Spark
before any write, so each field is written once per batch and a replay
writes the same values again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.aggregates import latest_per_key

HASH_NAME = "sensor_temp"


def hash_entries(df: DataFrame, field: Column, value: Column, order: str = "seq") -> DataFrame:
    """``field, value``: the value of the last-arrived row for each field."""
    rows = df.select(F.col(order).alias("_order"), field.alias("field"), value.alias("value"))
    return latest_per_key(rows, keys=("field",), order=("_order",), values=("value",))


def redis_hash_sink(entries: DataFrame, client_factory: Callable[[], Any], hash_name: str = HASH_NAME, chunk: int = 1000) -> None:
    """HSET every entry from the executors, pipelined in chunks.

    ``client_factory`` builds a client with ``pipeline()`` (as redis-py's
    ``Redis`` does) inside each task.
    """

    def write_partition(rows: Iterable[Any]) -> None:
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(hash_name, row["field"], row["value"])
            pending += 1
            if pending >= chunk:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    entries.select("field", "value").foreachPartition(write_partition)
