"""Landing folders read as streams: files arrive, each is read once.

A landing folder holds files of one schema.  ``landing_stream`` reads
columnar files (the collectors' parquet drops); ``line_stream_source`` reads
plain text files and numbers their lines.  Both keep the order files
arrive in and bound each micro-batch with ``max_files_per_trigger``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

READING_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no int, value string, received_at timestamp, file_time timestamp"
)
WORD_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, value string"
MESSAGES_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, msg_time timestamp, msg_key binary, msg_value binary, topic string"
)
READINGS_SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"


def landing_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the files of ``path`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def split_file_lines(files: DataFrame, text: str = "value", path: str = "file_name") -> DataFrame:
    """``file_name, line_no (1-based), value`` from whole-file rows.

    Lines end at LF; a final LF does not start another line.
    """
    parts = F.split(F.col(text), "\n", -1)
    lines = F.when(F.col(text).endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = files.select(path, F.posexplode(lines).alias("_i", "value"))
    return exploded.select(path, (F.col("_i") + 1).cast("int").alias("line_no"), "value")


def line_stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``file_name, line_no, value`` from text files in ``path``.

    Each file is read whole (so it must fit in one task) to number its lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), "value")
    return split_file_lines(files)


def split_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of text files, read in splits: ``value`` and where its split lies (see :func:`number_lines`)."""
    places = {"_file": "file_path", "_start": "file_block_start", "_size": "file_size"}
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select("value", *[F.col(f"_metadata.{field}").alias(name) for name, field in places.items()])


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """``line_id, file_name, line_no, value`` of :func:`split_lines`, however the files were divided for reading.

    A row's place in its split is known where it is read.  Only the number of
    lines of each split is gathered, and running sums of those give the rest.
    ``line_id`` runs through all files in order of their names, which are
    relative to ``folder``.  A line ends at LF, and one CR before it belongs to the end.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    splits = placed.groupBy("_file", "_start").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("value") + 1).alias("_bytes"), F.max("_size").alias("_size")
    )
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("_file")
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    # With one byte more than the file has, its last line has no LF.
    open_end = F.sum("_bytes").over(in_file) == F.col("_size") + 1
    splits = splits.select("_file", "_start", "_first", before.alias("_before"), F.sum("_lines").over(in_file).alias("_total"), open_end.alias("_open"))
    splits = splits.withColumn("_before_file", F.min("_before").over(in_file))
    joined = placed.drop("_size").join(splits, ["_file", "_start"])
    line_id = F.col("_before") + F.col("_at") - F.col("_first") + 1
    line_no = line_id - F.col("_before_file")
    path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    root = re.sub("^[a-z0-9]+:/+", "/", folder).rstrip("/") + "/"
    name = F.when(F.contains(path, F.lit(root)), F.substring_index(path, root, -1)).otherwise(F.substring_index(path, "/", -1))
    value = F.when((line_no == F.col("_total")) & F.col("_open"), F.col("value")).otherwise(F.regexp_replace("value", "\r\\z", ""))
    return joined.select(line_id.alias("line_id"), name.alias("file_name"), line_no.cast("int").alias("line_no"), value.alias("value"))


def text_file_source(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, file_name, line_no, value`` of the text files below the folder ``path``."""
    return number_lines(split_lines(spark.read, path), path)
