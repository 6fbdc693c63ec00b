"""Column expressions shared by the operators; all run inside the JVM."""

from streamlens.functions.text import (
    decode_utf8,
    is_utf8,
    is_decimal_text,
    is_long_text,
    jvm_double_text,
    strip_controls,
    word_tokens,
)
from streamlens.functions.time import epoch_seconds_of_ntz, window_start

__all__ = [
    "decode_utf8",
    "is_utf8",
    "epoch_seconds_of_ntz",
    "is_decimal_text",
    "is_long_text",
    "jvm_double_text",
    "strip_controls",
    "window_start",
    "word_tokens",
]
