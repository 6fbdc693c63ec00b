"""Parsing raw ``id, epoch seconds, temperature`` lines into typed readings.

A line is split at every comma.  It is good when it has at least three
fields and, after stripping U+0000..U+0020 from both ends of each field,
the second is a base-10 64-bit integer and the third a decimal number, NaN
or Infinity.  Fields after the third are ignored.  Everything else is a bad
line, kept aside with where it came from rather than silently lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import is_decimal_text, is_long_text, strip_controls

READING_SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"
READING_COLUMNS = ["seq", "id", "timestamp", "temperature"]
GOOD = "_good"


def reading_fields(value: Column, guard: bool = True) -> tuple[Column, Column, Column, Column]:
    """(good, id, timestamp, temperature) expressions for one raw line.

    With ``guard`` the fields are null on bad lines; without it they are
    meant for rows already filtered on ``good``.
    """
    parts = F.split(value, ",", -1)
    f1 = strip_controls(F.get(parts, 0))
    f2 = strip_controls(F.get(parts, 1))
    f3 = strip_controls(F.get(parts, 2))
    good = F.coalesce(
        (F.size(parts) >= 3) & is_long_text(f2) & is_decimal_text(f3),
        F.lit(False),
    )
    if not guard:
        return good, f1, f2.try_cast("bigint"), f3.try_cast("double")
    timestamp = F.when(good, f2.try_cast("bigint"))
    temperature = F.when(good, f3.try_cast("double"))
    identity = F.when(good, f1)
    return good, identity, timestamp, temperature


def tag_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_good``, ``id``, ``timestamp`` and ``temperature`` to raw lines."""
    good, identity, timestamp, temperature = reading_fields(F.col(value))
    return lines.select(
        "*",
        good.alias(GOOD),
        identity.alias("id"),
        timestamp.alias("timestamp"),
        temperature.alias("temperature"),
    )


def parse_readings(
    lines: DataFrame,
    value: str = "value",
    seq: str = "line_id",
    on_error: str = "drop",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed readings ``seq, id, timestamp, temperature`` from raw lines.

    ``seq`` names the arrival-order column carried as ``seq``.  With
    ``on_error="fail"`` the job stops at the first bad line; with ``"drop"``
    bad lines are skipped (see :func:`bad_lines` for the quarantine).
    ``keep`` carries further input columns along.

    The field rules are Column expressions, so the filter and the
    projection run in one generated code stage per partition.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    good, identity, timestamp, temperature = reading_fields(F.col(value), guard=False)
    if on_error == "fail":
        missing = F.raise_error(F.concat(F.lit("unparsable sensor line: "), F.coalesce(F.col(value), F.lit("<null>"))))
        check = F.when(good, F.lit(True)).otherwise(missing.isNull())
    else:
        check = good
    return lines.filter(check).select(
        F.col(seq).cast("bigint").alias("seq"),
        identity.alias("id"),
        timestamp.alias("timestamp"),
        temperature.alias("temperature"),
        *keep,
    )


def bad_lines(lines: DataFrame, value: str = "value", columns: Sequence[str] = ("line_id", "file_name", "line_no", "value")) -> DataFrame:
    """The quarantine: every line that does not parse, unchanged."""
    good, _, _, _ = reading_fields(F.col(value))
    return lines.filter(~good).select(*columns)


def readings_from_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings of a ``reading_lines``-shaped table, bad lines skipped."""
    return parse_readings(lines, value="value", seq="line_id", keep=keep)
