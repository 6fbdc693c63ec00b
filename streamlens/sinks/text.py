"""Labelled text lines, the file form of printing a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(text: Column, label: str | None = None) -> Column:
    """``label> text``, or the text alone without a label."""
    if not label:
        return text
    return F.concat(F.lit(f"{label}> "), text)


def pair_text(first: Column, second: Column) -> Column:
    """``(first,second)`` as a tuple prints."""
    return F.concat(F.lit("("), first.cast("string"), F.lit(","), second.cast("string"), F.lit(")"))


def tagged_text_sink(df: DataFrame, text: Column, path: str, label: str | None = None, mode: str = "overwrite") -> None:
    """Write one line per row to text files under ``path``."""
    df.select(labelled(text, label).alias("value")).write.mode(mode).text(path)
