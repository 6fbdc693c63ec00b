"""Stored parquet tables in partitions, and replacing single rows of them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from streamlens.session import fresh_dir

# Rows that one task sorts and writes.
ROWS_PER_FILE = 1 << 20


def write_parts(rows: DataFrame, table: str, keys: Sequence[str], part: str, mode: str = "errorifexists") -> None:
    """Write ``rows`` to the folder ``table``, partitioned by ``part``; with ``overwrite`` only the partitions they have are replaced.

    Ranges of ``part`` and ``keys`` are written by one task each, so a large
    partition is shared by many tasks and small ones have one file.  ``rows``
    are read three times: they should be stored ones.
    """
    files = max(1, math.ceil(rows.count() / ROWS_PER_FILE))
    ranges = rows.repartitionByRange(files, part, *keys)
    ranges.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table)


def replace_rows(table: str, rows: DataFrame, keys: Sequence[str], part: str) -> None:
    """Put ``rows`` into the table in the folder ``table``, each in place of the stored row with its ``keys``.

    The table is partitioned by ``part``.  Only partitions with a new row are
    written anew; doing the same again changes nothing.
    """
    spark, keys = rows.sparkSession, list(keys)
    touched = spark.read.parquet(table).join(rows.select(part).distinct(), part, "left_semi")
    merged = touched.join(rows.select(*keys, part), [*keys, part], "left_anti").unionByName(rows)
    # The partitions are read and written: their new content is complete before the old one goes.
    staged = f"{fresh_dir(spark, 'replaced-rows')}/rows"
    merged.write.parquet(staged)
    write_parts(spark.read.schema(merged.schema).parquet(staged), table, keys, part, "overwrite")
