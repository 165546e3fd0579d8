"""Column expressions shared by all jobs."""

from tessera.functions.numeric import NUMERIC_PATTERN, is_numeric, parse_numeric
from tessera.functions.random import keyed_normal, keyed_uniform
from tessera.functions.text import (
    letter_tokens,
    strip_tags,
    trim_chars,
    trimmed_tokens,
    wordlike_tokens,
)

__all__ = [
    "NUMERIC_PATTERN",
    "is_numeric",
    "parse_numeric",
    "keyed_normal",
    "keyed_uniform",
    "letter_tokens",
    "strip_tags",
    "trim_chars",
    "trimmed_tokens",
    "wordlike_tokens",
]
