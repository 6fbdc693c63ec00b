"""Word-count jobs over lines of text files and over documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import sketches, words
from streamlens.session import fresh_dir
from streamlens.sources.tables import read_table

LINES = "word_lines"


def tokens_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, pos, word`` for every token of the text lines."""
    return words.tokenize(read_table(spark, data_dir, LINES), keep=("line_id",))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return tokens_of(spark, data_dir)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every distinct word."""
    return words.word_count(tokens_of(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its word's running count ``n``."""
    return running_word_count_of_lines(read_table(spark, data_dir, LINES))


def running_word_count_of_lines(lines: DataFrame) -> DataFrame:
    """The running count over stored text lines (``line_id, value``)."""
    lines = lines.select("line_id", "value")
    return words.running_count_of_texts(lines, lambda texts, keep: words.tokenize(texts, keep=("line_id", *keep)), ("line_id", "pos"), "value")


def word_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Index the text files by word, write the index and return it.

    Per file and word: occurrences ``n``, the number of ``files`` with the
    word, and its weight in the file, ``n * ln(all files / files)``.
    """
    lines = read_table(spark, data_dir, LINES)
    total = lines.agg(F.count_distinct("file_name")).first()[0]
    counts = words.tokenize(lines, keep=("file_name",)).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("n") * F.log(F.lit(total) / F.col("files"))
    output = output or fresh_dir(spark, "word-index") + "/rows"
    counts.join(files, "word").select("file_name", "word", "n", "files", weight.alias("weight")).write.parquet(output)
    return spark.read.parquet(output)


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word."""
    return words.top_words(word_count(spark, data_dir), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (one HyperLogLog sketch)."""
    return tokens_of(spark, data_dir).agg(sketches.approx_distinct("word").alias("words"))


def approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word with its count read from a count-min sketch."""
    tokens = tokens_of(spark, data_dir).select("word")
    sketch = sketches.count_min_sketch(tokens)
    return sketches.count_min_estimates(tokens.distinct(), sketch)


def approx_heavy_words(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words of at least ``share`` of all tokens, from Misra-Gries summaries."""
    return sketches.heavy_hitters(tokens_of(spark, data_dir).select("word"), share)


def document_tokens(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, line_no``, the ``keep`` columns, ``pos, word`` over the lines of every document."""
    return words.tokenize(words.document_lines(documents, keep=keep), keep=("doc_id", "line_no", *keep))


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every word over all document lines."""
    return words.word_count(document_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text")))


def documents_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word occurrence in document, line and position order."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return words.running_count_of_texts(documents, document_tokens, ("doc_id", "line_no", "pos"), "text")


# ---------------------------------------------------------------------------
# DuckDB SQL of the same results, over the tables as views of their names.
# ---------------------------------------------------------------------------

TOKENS_SQL = """WITH toks AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM word_lines
),
tokens AS (
  SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word
  FROM (SELECT line_id, parts, generate_subscripts(parts, 1) AS i FROM toks)
)"""

TOKENIZE_WORDS_SQL = TOKENS_SQL + " SELECT line_id, pos, word FROM tokens"

WORD_COUNT_SQL = TOKENS_SQL + " SELECT word, count(*) AS n FROM tokens GROUP BY word"

RUNNING_WORD_COUNT_SQL = (
    TOKENS_SQL + " SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM tokens"
)

WORD_INDEX_SQL = """WITH lines AS (
  SELECT file_name, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM word_lines
),
counts AS (SELECT file_name, word, count(*) AS n FROM (SELECT file_name, unnest(parts) AS word FROM lines) GROUP BY ALL)
SELECT file_name, word, n, count(*) OVER (PARTITION BY word) AS files,
  n * ln((SELECT count(DISTINCT file_name) FROM word_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts"""

WORD_COUNT_TOP_K_SQL = (
    TOKENS_SQL
    + ", counts AS (SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word)"
    " SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM counts"
    " ORDER BY n DESC, word LIMIT 20"
)

DOCUMENT_TOKENS_SQL = """WITH parts AS (
  SELECT doc_id, string_split(text, chr(10)) AS p, ends_with(text, chr(10)) AS lf FROM documents WHERE text IS NOT NULL
),
doc_lines AS (
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS line_no,
         CASE WHEN lf OR i < len(p) THEN regexp_replace(p[i], '\\r$', '') ELSE p[i] END AS value
  FROM (SELECT doc_id, p, lf, generate_subscripts(p, 1) AS i FROM parts)
  WHERE NOT (lf AND i = len(p))
),
toks AS (
  SELECT doc_id, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM doc_lines
),
tokens AS (
  SELECT doc_id, line_no, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word
  FROM (SELECT doc_id, line_no, parts, generate_subscripts(parts, 1) AS i FROM toks)
)"""

DOCUMENTS_WORD_COUNT_SQL = DOCUMENT_TOKENS_SQL + " SELECT word, count(*) AS n FROM tokens GROUP BY word"

DOCUMENTS_RUNNING_WORD_COUNT_SQL = (
    DOCUMENT_TOKENS_SQL
    + " SELECT doc_id, line_no, pos, word,"
    " row_number() OVER (PARTITION BY word ORDER BY doc_id, line_no, pos) AS n FROM tokens"
)
