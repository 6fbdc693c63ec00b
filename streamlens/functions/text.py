"""Text expressions: field stripping, number syntax, tokens, double text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which the JVM's String.trim removes from both
# ends of a field (Spark's one-argument trim removes only the space).
_CONTROLS_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A base-10 64-bit integer: optional sign and ASCII digits only.
LONG_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number with optional sign, point and exponent, or NaN / Infinity
# with an optional sign.
DECIMAL_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"


def strip_controls(col: Column) -> Column:
    """Remove U+0000..U+0020 from both ends of a string."""
    return F.trim(col, F.lit(_CONTROLS_AND_SPACE))


def is_long_text(col: Column) -> Column:
    """True when the text is a base-10 integer that fits in 64 bits."""
    return F.coalesce(col.rlike(LONG_PATTERN) & col.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(col: Column) -> Column:
    """True when the text is a decimal number, NaN or Infinity."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN) & col.try_cast("double").isNotNull(), F.lit(False))


def jvm_double_text(col: Column) -> Column:
    """A double in the JVM's layout with the fewest digits that give it back: ``25.0``, ``1.0E7``, ``NaN``, ``-Infinity``.

    Spark's string cast calls the JVM's own ``Double.toString``, which before
    Java 19 prints some values with more digits than they need.  Only texts of
    16 digits or more can be such; for them the shorter roundings are tried.
    """
    text = col.cast("string")
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)", 1)
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    exponent = F.coalesce(F.nullif(F.regexp_extract(text, "E(-?[0-9]+)$", 1), F.lit("")).cast("int"), F.lit(0))
    last_place = exponent - F.char_length(F.substring_index(mantissa, ".", -1))
    number, size = digits.cast("decimal(20,0)"), F.abs(col)

    def rounded(dropped: int) -> Column:
        """The number without its last digits, and its place, if that is still the same double."""
        short = F.round(number / F.lit(10**dropped), 0).cast("decimal(20,0)").cast("string")
        place = last_place + dropped
        same = F.concat(short, F.lit("E"), place.cast("string")).cast("double") == size
        return F.when(same, F.struct(F.rtrim(short, F.lit("0")).alias("digits"), (place + F.char_length(short) - 1).alias("power")))

    def or_zero(part: Column) -> Column:
        return F.when(part == "", F.lit("0")).otherwise(part)

    def layout(found: Column) -> Column:
        shown, power = found["digits"], found["power"]
        whole = F.concat(F.rpad(F.substring(shown, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."), or_zero(F.substring(shown, power + 2, F.lit(99))))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), shown)
        scientific = F.concat(F.left(shown, F.lit(1)), F.lit("."), or_zero(F.substring(shown, 2, 99)), F.lit("E"), power.cast("string"))
        return F.when(~power.between(-3, 6), scientific).when(power < 0, small).otherwise(whole)

    # The array functions keep this rare path out of the generated code.
    shorter = F.get(F.transform(F.filter(F.array(*[rounded(d) for d in (3, 2, 1)]), lambda found: found.isNotNull()), layout), F.lit(0))
    sign = F.when(F.startswith(text, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    return F.when(F.char_length(text) < 17, text).otherwise(F.coalesce(F.concat(sign, shorter), text))


def word_tokens(line: Column) -> Column:
    """Tokens of a line split at single spaces.

    An empty line has one empty token; trailing spaces are dropped first and
    a line of spaces only has none; leading and doubled spaces give empty
    tokens.  Tabs, punctuation, case and Unicode form stay in the tokens.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def decode_utf8(binary: Column) -> Column:
    """UTF-8 bytes to text; each maximal ill-formed subpart becomes U+FFFD."""
    return F.call_function("make_valid_utf8", binary.cast("string"))


def is_utf8(binary: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (false for null)."""
    return F.coalesce(F.call_function("is_valid_utf8", binary.cast("string")), F.lit(False))


# The same double text in DuckDB SQL, for checking results outside Spark.
# ``{x}`` is the double expression.  DuckDB prints the shortest round-trip
# digits, plainly below 1e16 and as ``1.5e+300`` above; this rewrites them in
# the JVM layout (plain within [1e-3, 1e7), otherwise ``d.dddE[-]n``).
JVM_DOUBLE_TEXT_SQL = """(CASE
  WHEN isnan({x}) THEN 'NaN'
  WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity'
  WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity'
  WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR)
  WHEN contains(CAST({x} AS VARCHAR), 'e') THEN
    regexp_replace(regexp_replace(regexp_extract(CAST({x} AS VARCHAR), '^(-?[0-9.]+)e', 1), '^(-?[0-9])$', '\\1.0'), '^(-?[0-9])([0-9])', '\\1.\\2')
    || 'E' || CAST(CAST(regexp_extract(CAST({x} AS VARCHAR), 'e([+-][0-9]+)$', 1) AS INTEGER) AS VARCHAR)
  WHEN abs({x}) >= 10000000 THEN
    (CASE WHEN {x} < 0 THEN '-' ELSE '' END)
    || substr(regexp_replace(regexp_replace(CAST(abs({x}) AS VARCHAR), '\\.', ''), '0+$', ''), 1, 1) || '.'
    || coalesce(nullif(substr(regexp_replace(regexp_replace(CAST(abs({x}) AS VARCHAR), '\\.', ''), '0+$', ''), 2), ''), '0')
    || 'E' || CAST(length(regexp_extract(CAST(abs({x}) AS VARCHAR), '^([0-9]+)', 1)) - 1 AS VARCHAR)
  ELSE
    (CASE WHEN {x} < 0 THEN '-' ELSE '' END)
    || substr(regexp_extract(CAST(abs({x}) AS VARCHAR), '^0\\.0*([0-9]+)$', 1), 1, 1) || '.'
    || coalesce(nullif(substr(regexp_extract(CAST(abs({x}) AS VARCHAR), '^0\\.0*([0-9]+)$', 1), 2), ''), '0')
    || 'E-' || CAST(length(regexp_extract(CAST(abs({x}) AS VARCHAR), '^0\\.(0*)', 1)) + 1 AS VARCHAR)
END)"""
